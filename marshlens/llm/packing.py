"""Pack tokenised documents into training sequences of a fixed length.

Every document becomes token ids and an end token.  Documents longer than a sequence are cut into full pieces and one
shorter first piece; full pieces are sequences of their own.  The rest is packed longest first by the sum-of-squares
rule: a piece goes to the open sequence that leaves the smallest sum of squared counts of open sequences per gap, and
a new sequence is opened only when no open one has room.  Spark deals the pieces into groups of equal size, and each
group is packed by itself, so no task holds more than one group however many documents there are.

A null text counts as empty.  Repeated rows are packed once each, and an empty table gives no pieces.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marshlens.llm.storage import stored
from marshlens.llm.words import batches_of_text

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
GROUP_ROWS = 50_000

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()), T.StructField("token_ids", T.ArrayType(T.IntegerType())),
])
PLACES = T.StructType([T.StructField("row", T.LongType()), T.StructField("sequence_id", T.LongType()),
                       T.StructField("offset", T.LongType())])


class Vocabulary(NamedTuple):
    ranks: dict[bytes, int]
    added: dict[str, int]  # tokens that are found in a text before it is split, such as <|endoftext|>


def read_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary file, which has a token in base64 and its id on each line.

    The added tokens are those of the tokenizer file of the same name with the ending .json, if there is one.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokenizer = os.path.splitext(path)[0] + ".json"
    if not os.path.exists(tokenizer):
        return Vocabulary(ranks, {})
    with open(tokenizer, encoding="utf-8") as file:
        added = json.load(file)["added_tokens"]
    if odd := [t["content"] for t in added if t["single_word"] or t["lstrip"] or t["rstrip"]]:
        raise ValueError(f"added tokens that depend on the text around them are not supported: {odd}")
    return Vocabulary(ranks, {t["content"]: t["id"] for t in added})


def encoder(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """A function that gives a text's token ids, without any that mark its start or end."""
    import tiktoken

    ranks = {token: rank for token, rank in vocabulary.ranks.items() if rank not in vocabulary.added.values()}
    encode = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    longest_first = sorted(vocabulary.added, key=len, reverse=True)
    split = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split

    def ids(text: str | None) -> list[int]:
        if not text:
            return []
        if not any(token in text for token in longest_first):
            return encode(text)
        parts = split(text)  # every second one is an added token
        return [i for k, part in enumerate(parts) for i in ([vocabulary.added[part]] if k % 2 else encode(part))]

    return ids


def cuts(length: int, capacity: int) -> list[tuple[int, int]]:
    """Where the pieces of a document start and stop: full pieces at the end, a shorter first one if needed."""
    stops = [*([first] if (first := length % capacity) else []), *range(first + capacity, length + 1, capacity)]
    return list(zip([0, *stops], stops))


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length by the sum-of-squares rule, longest first."""
    counts = np.zeros(capacity + 1, dtype=np.int64)  # open sequences per gap; gap 0 is closed and never counts
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gaps = counts[size:]
        # Moving a sequence from gap g to gap g - size changes the sum by 2 * (counts[g - size] - counts[g]) + 2.
        change = np.where(gaps > 0, 2 * (counts[:len(gaps)] - gaps) + 2, np.iinfo(np.int64).max)
        if gaps[0] > 0:
            change[0] = 1 - 2 * gaps[0]
        best = int(change.argmin())
        if gaps[best] > 0:
            gap = size + best
            chosen = by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, chosen = capacity, opened
            opened += 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            by_gap[gap - size].append(chosen)
    return sequence, offset


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2,
                     keep_ids: bool = False) -> DataFrame:
    """Pieces of every document of `docs` (doc_id, text), with their ids if asked for."""
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    known = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(known.value)
        for batch in batches:
            doc_ids, texts = (batch.column(k).to_pylist() for k in ("doc_id", "text"))
            for part in batches_of_text(texts):
                rows = []
                for doc_id, text in zip(doc_ids[part], texts[part]):
                    ids = np.array([*encode(text), end_id], dtype="<u4")
                    for number, (start, stop) in enumerate(cuts(len(ids), capacity)):
                        piece = ids[start:stop]
                        rows.append((doc_id, number, start, stop - start, zlib.crc32(piece.tobytes()),
                                     piece.tolist() if keep_ids else None))
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                      names=PIECES.names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end_id: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """One row per piece of every document with its sequence and its place there.

    `vocabulary` is a rank file; by default the byte-level one in the folder that TOKENIZER_DIR names.  With
    `keep_ids` the pieces carry their token ids, so that sorting a sequence by offset gives its content.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = tokenised_pieces(docs, vocabulary, capacity, end_id, keep_ids)
    if not keep_ids:
        pieces = pieces.drop("token_ids")
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    short = pieces.where(F.col("length") < capacity).select("row", "length")
    groups = max(1, -(-short.count() // GROUP_ROWS))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        sequence, offset = pack_lengths(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"row": group["row"], "sequence_id": (sequence * groups + group["part"]) * 2,
                             "offset": offset})

    places = (short.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
              .groupBy("part").applyInPandas(pack, PLACES))
    full = pieces.where(F.col("length") == capacity).select(
        "*", (F.col("row") * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    packed = pieces.where(F.col("length") < capacity).join(places, "row").select(*full.columns)
    return packed.unionByName(full).drop("row")
