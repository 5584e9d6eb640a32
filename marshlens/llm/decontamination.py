"""Find and remove passages of benchmark items in training documents.

An item's windows are its runs of ten consecutive words; a shorter item is one window.  A hash set of all windows is
broadcast, every word of every document is looked up in it, and each hit is confirmed on the words themselves.  The
set is built from parts of bounded size: a benchmark larger than one part is scanned part by part, each pass adding
to the hits of the one before, so that nothing unbounded is broadcast.

Null texts have no words and null items no windows.  Repeated documents are judged once each, repeated items count
once, and an item without an id can hit words but isn't listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marshlens.llm.storage import stored
from marshlens.llm.words import ALPHANUMERIC, batches_of_text, split_words, window_hashes

PART_BYTES = 16 << 20
_FILTER_BITS = np.uint64(22)


class WindowSet:
    """Windows of benchmark items by length and hash, with the items that hold each one."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.windows: dict[int, dict[int, dict[bytes, set]]] = {}
        words = split_words([text for _, text in items], ALPHANUMERIC)
        for (item, _), start, stop in zip(items, words.first[:-1], words.first[1:]):
            length = min(size, stop - start)
            if length:
                known = self.windows.setdefault(int(length), {})
                for at, value in enumerate(window_hashes(words.hashes[start:stop], length).tolist(), int(start)):
                    holders = known.setdefault(value, {}).setdefault(words.join(at, at + length), set())
                    if item is not None:
                        holders.add(item)
        self.filters = {}
        for length, known in self.windows.items():
            bits = np.zeros(1 << int(_FILTER_BITS), dtype=bool)
            bits[np.fromiter(known, np.uint64, len(known)) >> (np.uint64(64) - _FILTER_BITS)] = True
            self.filters[length] = np.packbits(bits, bitorder="little")

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int]], set]]:
        """For each text: how many words it has, the runs of words that are hit, and the items found."""
        words = split_words(texts, ALPHANUMERIC)
        delta = np.zeros(len(words.starts) + 1, dtype=np.int64)
        found: dict[int, set] = {}
        for length, known in self.windows.items():
            values = window_hashes(words.hashes, length)
            slots = values >> (np.uint64(64) - _FILTER_BITS)
            maybe = self.filters[length][slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1
            at = np.flatnonzero(maybe)
            texts_at = np.searchsorted(words.first, at, "right") - 1
            for place, text in zip(at.tolist(), texts_at.tolist()):
                exact = known.get(int(values[place]))
                if exact and place + length <= words.first[text + 1]:
                    holders = exact.get(words.join(place, place + length))
                    if holders is not None:
                        delta[place] += 1
                        delta[place + length] -= 1
                        found.setdefault(text, set()).update(holders)
        hit = np.concatenate(([False], np.cumsum(delta[:-1]) > 0, [False]))
        for text, (start, stop) in enumerate(zip(words.first[:-1], words.first[1:])):
            inside = hit[start + 1:stop + 1]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
            yield int(stop - start), list(zip(edges[::2].tolist(), edges[1::2].tolist())), found.get(text, set())


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """`docs` with n_words, hit_from and hit_to (runs of hit words) and hit_items (sorted ids as strings).

    docs needs a column text; others pass through, except for those of the four names, which are replaced.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item"), F.col("text")).where("text is not null").distinct()
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes))
    added = {"n_words": T.LongType(), "hit_from": T.ArrayType(T.IntegerType()), "hit_to": T.ArrayType(T.IntegerType()),
             "hit_items": T.ArrayType(T.StringType())}
    found = docs.drop(*added)
    schema = T.StructType([*found.schema.fields, *(T.StructField(k, v) for k, v in added.items())])
    found = found.select("*", *(F.lit(None).cast(v).alias(k) for k, v in added.items()))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        windows = spark.sparkContext.broadcast(WindowSet([(r["item"], r["text"]) for r in rows], size))

        def scan(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text").to_pylist()
                for piece in batches_of_text(texts):
                    rows = batch.slice(piece.start, piece.stop - piece.start)
                    out = []
                    for (n, spans, held), starts, stops, items_before in zip(
                            windows.value.search(texts[piece]), *(rows.column(k).to_pylist() for k in list(added)[1:])):
                        if starts:
                            spans, held = _merged(spans + list(zip(starts, stops))), held | set(items_before)
                        out.append((n, [a for a, _ in spans], [b for _, b in spans], sorted(held)))
                    for column, name in zip(zip(*out), added):
                        at = rows.schema.get_field_index(name)
                        rows = rows.set_column(at, name, pa.array(column, rows.schema.field(at).type))
                    yield rows

        if part:
            found = stored(found, "benchmark-hits")
        found = found.mapInArrow(scan, schema)
    return found


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given runs of words; what stood around them stays."""
    raw = text.encode("utf-8", "replace")
    words = split_words([text], ALPHANUMERIC)
    kept, at = [], 0
    for start, stop in spans:
        kept.append(raw[at:words.starts[start]])
        at = words.ends[stop - 1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "replace")


def remove_passages(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """`docs` with benchmark passages cut out of their texts; documents without hits stay as they are.

    A document of which no word is left is dropped.  n_chars, if there, follows the new text.
    """
    found = find_passages(docs, items, size)

    @F.pandas_udf("string")
    def cut(text: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_words(t, list(zip(a, b)))
                          for t, a, b in zip(text, starts, stops)], dtype=object)

    hit = F.size("hit_from") > 0
    hit_words = F.aggregate(F.arrays_zip("hit_from", "hit_to"), F.lit(0).cast("long"),
                            lambda n, run: n + run["hit_to"] - run["hit_from"])
    kept = found.where(~hit | (F.col("n_words") > hit_words))
    kept = kept.withColumn("cut", cut(F.when(hit, F.col("text")), "hit_from", "hit_to"))
    changed = {"text": F.coalesce("cut", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length("cut").cast(docs.schema["n_chars"].dataType), "n_chars")
    return kept.withColumns(changed).select(*docs.columns)
