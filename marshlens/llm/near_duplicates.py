"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every text becomes a set of hashed shingles, and texts with equal sets are taken together, so a hot group of
   copies is one candidate.
2. SuperMinHash signatures are cut into bands; sets that agree in a band are candidates.
3. In a small bucket every pair is compared.  In a crowded one, each set is compared with the most copied member.
   Members that stay apart from it are matched by their rarest shingles (prefix filtering), which misses no pair at the
   threshold, so a crowded bucket needs neither a cap nor all its pairs.
4. Each candidate pair is verified on the full sets, and the links that hold are joined to groups by union-find: every
   set points to the smallest id that it reaches.

With the default bands, two sets at the threshold fail to meet with a probability below one in a million.

A null text or one without words has an empty set and is linked with nothing.  A text of fewer words than a shingle
has one shingle, its whole sequence.  Repeated rows are copies of one another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marshlens.llm.storage import stored
from marshlens.llm.words import SPACED, batches_of_text, mix, split_words, window_hashes

CROWDED = 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POOL_BITS = 14


def shingle_sets(texts: Sequence[str | None], size: int) -> list[np.ndarray]:
    """The distinct shingles of each whole text, as sorted hashes."""
    words = split_words(texts, SPACED)
    hashes = window_hashes(words.hashes, size)
    return [np.unique(hashes[a:b - size + 1]) if b - a >= size else window_hashes(words.hashes[a:b], b - a)
            for a, b in zip(words.first[:-1], words.first[1:])]


class SuperMinHash:
    """Signatures in which slot i of two sets agrees with the probability of their Jaccard similarity.

    Each element visits all slots in an order of its own and leaves rank plus a random fraction, of which a slot keeps
    the smallest.  The ranks of one element are correlated, which lowers the variance, and a set is done as soon as no
    later rank can win a slot.  The orders come from a fixed pool of permutations.
    """

    def __init__(self, slots: int):
        self.slots = slots
        random = np.random.default_rng(7)
        self.orders = random.permuted(np.tile(np.arange(slots, dtype=np.uint16), (1 << _POOL_BITS, 1)), axis=1)

    def __call__(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """One row per set, which must not be empty."""
        out = np.full(len(sets) * self.slots, np.iinfo(np.uint64).max, dtype=np.uint64)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        elements = mix(np.concatenate(sets)) if len(sets) else np.empty(0, dtype=np.uint64)
        for rank in range(self.slots):
            order = (elements >> np.uint64(64 - _POOL_BITS)).astype(np.int64)
            fraction = mix(elements + np.uint64((rank + 1) * int(_STEP) & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(16)
            np.minimum.at(out, owner * self.slots + self.orders[order, rank], np.uint64(rank << 48) | fraction)
            open_sets = out.reshape(-1, self.slots).max(axis=1) >= np.uint64((rank + 1) << 48)
            going = open_sets[owner]
            if not going.any():
                break
            elements, owner = elements[going], owner[going]
        return out.reshape(-1, self.slots)


def band_plan(similarity: float, miss: float = 1e-6, most: int = 30) -> tuple[int, int]:
    """Bands and rows: the most rows with which at most `most` bands miss a pair at the threshold that rarely."""
    plans = [(math.ceil(math.log(miss) / math.log1p(-similarity ** rows)), rows) for rows in range(1, 12)]
    return max((p for p in plans if p[0] <= most), key=lambda p: p[1], default=plans[0])


SIGNED = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("n_shingles", T.LongType()),
    T.StructField("set_key", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())),
])


def signed_sets(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Per document the size and a 128-bit digest of its shingle set, and a hash of each band of its signature."""
    bands, rows = band_plan(similarity)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = SuperMinHash(bands * rows)
        for batch in batches:
            ids, texts = (batch.column(k).to_pylist() for k in ("doc_id", "text"))
            for part in batches_of_text(texts):
                sets = shingle_sets(texts[part], words)
                full = [s for s in sets if len(s)]
                hashed = band_hashes(signatures(full), rows).view(np.int64).tolist()
                keys = [np.array([s.sum(), np.bitwise_xor.reduce(mix(s))], dtype=np.uint64).tobytes() for s in full]
                found = iter(zip(keys, hashed))
                found = [next(found) if len(s) else (None, None) for s in sets]
                yield pa.record_batch([
                    pa.array(ids[part], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([k for k, _ in found], pa.binary()),
                    pa.array([b for _, b in found], pa.list_(pa.int64()))], names=SIGNED.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNED)


def band_hashes(signatures: np.ndarray, rows: int) -> np.ndarray:
    """A hash of each band, different for equal values in different bands."""
    bands = signatures.reshape(len(signatures), -1, rows)
    out = np.tile(np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * _STEP, (len(signatures), 1))
    for row in range(rows):
        out = mix(out ^ bands[:, :, row])
    return out


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of ids whose full shingle sets reach the similarity.  texts: id, text."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(k).to_pylist() for k in ("text_a", "text_b"))
            kept = []
            for part in batches_of_text(right):
                known = {}  # a crowded bucket's chosen member comes again and again
                new = list(dict.fromkeys(left[part]))
                for piece in batches_of_text(new):
                    known.update(zip(new[piece], shingle_sets(new[piece], words)))
                for x, b in zip(left[part], shingle_sets(right[part], words)):
                    a = known[x]
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    kept.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(kept))

    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Union-find over a table of links (a, b): id and root for every linked id that isn't a root itself.

    Each round hooks every id's larger neighbours, then its smaller ones, to the smallest neighbour, until every link
    leads straight to a root.
    """

    def distinct(edges: DataFrame) -> DataFrame:
        return stored(edges.where("id <> root").distinct(), "groups")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root")),
                               F.bit_xor(F.xxhash64("root", "id"))).first())

    edges = distinct(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")))
    before, now = None, state(edges)
    while now != before:
        around = edges.union(edges.select("root", "id")).toDF("id", "next")
        least = around.groupBy("id").agg(F.least(F.min("next"), F.col("id")).alias("root"))
        edges = distinct(around.join(least, "id").where("next > id").select(F.col("next").alias("id"), "root"))
        least = edges.groupBy("id").agg(F.min("root").alias("least"))
        edges = distinct(edges.join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root"))
                         .union(least))
        before, now = now, state(edges)
    return edges


def rare_shingle_pairs(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Candidate pairs between groups of `members` (id, root), none at the threshold left out.

    Two sets at the threshold share one of the rarest shingles of each, in a place that leaves room for the shared
    rest.  Shingles are ordered by how many members hold them.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts_ = (batch.column(k).to_pylist() for k in ("id", "text"))
            for part in batches_of_text(texts_, 1 << 18):
                sets = shingle_sets(texts_[part], words)
                sizes = [len(s) for s in sets]
                yield pa.record_batch([
                    pa.array(np.repeat(np.array(ids[part], dtype=np.int64), sizes)),
                    pa.array(np.repeat(np.array(sizes, dtype=np.int64), sizes)),
                    pa.array(np.concatenate(sets).view(np.int64))], names=["id", "size", "shingle"])

    held = texts.join(members.select("id"), "id").select("id", "text").mapInArrow(
        shingles, "id long, size long, shingle long")
    held = stored(held, "crowded-shingles")
    often = held.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    ranked = held.join(often, "shingle").groupBy("id", "size").agg(
        F.array_sort(F.collect_list(F.struct("often", "shingle"))).alias("shared"))
    # Shingles that nobody else holds come first in the order, and are no place to meet.
    ranked = ranked.select("id", "size", F.posexplode("shared").alias("at", "held"),
                           (F.col("size") - F.size("shared")).alias("own")).select(
        "id", "size", F.col("held.shingle").alias("shingle"), (F.col("at") + F.col("own")).alias("place"))
    posts = ranked.where(f"100 * (size - place) >= {percent} * size").join(members, "id")
    room = f"(size - place) * {100 + percent} >= {percent} * (size + {{}})"
    shortest = posts.groupBy("shingle").agg(F.min("size").alias("shortest"))
    posts = stored(posts.join(shortest, "shingle").where(room.format("shortest")).drop("shortest"), "rare-shingles")
    mixed = posts.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    posts = posts.join(mixed.select("shingle"), "shingle")
    a, b = posts.alias("a"), posts.alias("b")
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") < F.col("b.root"))
                  & F.expr(f"least(a.size - a.place, b.size - b.place) * {100 + percent} "
                           f">= {percent} * (a.size + b.size)")).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document of `docs` (doc_id, text): n_shingles, component_id (the smallest id of its group) and kept.

    Two documents are linked if their sets of `words`-word shingles share `percent` hundredths of their union.  kept
    marks the one document of each group that stays, that with the smallest id.
    """
    signed = stored(signed_sets(docs, words, percent / 100), "signed-sets")
    keys = ["n_shingles", "set_key"]
    sets = signed.where("set_key is not null").groupBy(*keys).agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    sets = stored(sets, "distinct-sets")
    entries = sets.select("id", "copies", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.max(F.struct("copies", (-F.col("id")).alias("order"))).alias("most"))
    shared = shared.where("members > 1").select("bucket", "members", (-F.col("most.order")).alias("chosen"))
    entries = stored(entries.select("id", "bucket").join(shared, "bucket"), "shared-buckets")

    together = entries.where(F.col("members") <= CROWDED).groupBy("bucket").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).select("ids").distinct()
    together = together.select(F.posexplode("ids").alias("at", "a"), "ids").select(
        "a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b"))
    to_chosen = entries.where((F.col("members") > CROWDED) & (F.col("id") != F.col("chosen"))).select(
        F.col("chosen").alias("a"), F.col("id").alias("b"))
    pairs = stored(together.union(to_chosen).distinct(), "candidate-pairs")

    ends = entries.select("id").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ends, "id", "left_semi")
    texts = stored(texts.groupBy("id").agg(F.first("text").alias("text")), "candidate-texts")
    links = stored(verified(pairs, texts, words, percent), "links")
    roots = smallest_reachable(links)

    crowded = entries.where(F.col("members") > CROWDED).join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id"))
    apart = crowded.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    members = stored(crowded.join(apart.select("bucket"), "bucket", "left_semi").select("id", "root").distinct(),
                     "crowded-members")
    if not members.isEmpty():
        found = verified(rare_shingle_pairs(members, texts, words, percent), texts, words, percent)
        roots = smallest_reachable(links.union(stored(found, "links")))

    grouped = sets.select(*keys, "id").join(roots, "id", "left").select(
        *keys, F.coalesce("root", "id").alias("group"))
    out = signed.select("doc_id", *keys).join(grouped, keys, "left")
    component = F.coalesce("group", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
