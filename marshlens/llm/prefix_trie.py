"""The trie of conversation beginnings, with totals over every subtree.

A node stands for a sequence of first turns; the conversations that start with it are its members.  The root stands for
no turns.  Nodes are found with one window and one aggregate over all turns.  Subtree totals then go up by time-forward
processing: nodes are sorted by reverse level order, and each leaves its totals in a priority queue for its parent, which
comes later.  Sorting and queue spill to disk, so memory stays bounded.

The work is split at nodes with many members.  A node with few members whose parent has many is a shard root; its subtree
is a shard.  Shards are processed side by side, and then the nodes above the shard roots, of which there are few: at most
one for each `shard_members` turns of all conversations.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marshlens.llm.storage import stored

ROOT = b""
TOTALS = "key binary, n_children long, n_leaves long, saved_tokens long, parent binary, top boolean"


class SpillingQueue:
    """A priority queue of tuples that keeps the smallest entry in reach and full loads on the task's own disk."""

    def __init__(self, most: int = 200_000):
        self.most, self.heap, self.loads = most, [], []

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.heap, entry)
        if len(self.heap) >= self.most:
            load = tempfile.TemporaryFile()  # has no name, and goes when the task does
            for item in sorted(self.heap):
                pickle.dump(item, load)
            load.seek(0)
            self.heap = []
            self._next(load)

    def _next(self, load) -> None:
        try:
            heapq.heappush(self.loads, (pickle.load(load), id(load), load))
        except EOFError:
            load.close()

    def pop_up_to(self, limit: tuple) -> Iterator[tuple]:
        """Take out all entries that don't exceed the limit, the smallest first."""
        while True:
            if self.loads and (not self.heap or self.loads[0][0] <= self.heap[0]):
                if self.loads[0][0] > limit:
                    return
                entry, _, load = heapq.heappop(self.loads)
                self._next(load)
                yield entry
            elif self.heap and self.heap[0] <= limit:
                yield heapq.heappop(self.heap)
            else:
                return


def pass_up(nodes: DataFrame) -> DataFrame:
    """Subtree totals of nodes whose subtrees lie in one shard each, but for what the columns already hold.

    nodes: shard, depth, key, parent, own (tokens saved at the node), top (whether the parent is elsewhere) and what
    children from elsewhere gave: children, leaves and saved.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, shard = SpillingQueue(), None
        for batch in batches:
            out = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                at, depth, key, parent, own, top, children, leaves, saved = row
                if at != shard:
                    queue, shard = SpillingQueue(), at
                for entry in queue.pop_up_to((-depth, key, float("inf"))):
                    children += 1
                    leaves += entry[2]
                    saved += entry[3]
                leaves, saved = leaves if children else 1, saved + own
                if not top:
                    queue.push((1 - depth, parent, leaves, saved))
                out.append((key, children, leaves, saved, parent, top))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)],
                                  names=["key", "n_children", "n_leaves", "saved_tokens", "parent", "top"])

    columns = ["shard", "depth", "key", "parent", "own", "top", "children", "leaves", "saved"]
    sorted_ = nodes.select(*columns).sortWithinPartitions("shard", F.desc("depth"), "key")
    return sorted_.mapInArrow(totals, TOTALS)


def id_list_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of each key's ids in ascending order, joined by commas, in lowercase hex.  ends: key and id.

    The ids are sorted by Spark and fed to the hash one by one, so a key may have any number of them.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for new, id_ in zip(batch.column("key").to_pylist(), batch.column("id").to_pylist()):
                if new == key:
                    digest.update(b",%d" % id_)
                    continue
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = new, hashlib.sha256(b"%d" % id_)
            yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                  names=["key", "ends_sha256"])
        if key is not None:
            yield pa.record_batch([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])

    return ends.repartition("key").sortWithinPartitions("key", "id").select("key", "id").mapInArrow(
        hashed, "key binary, ends_sha256 string")


def prefixes(turns: DataFrame) -> DataFrame:
    """Per turn the key of the beginning that it completes, its parent's key, and whether the conversation ends there.

    A key is made of two running sums of hashes of the turns with their numbers, 128 bits in all.
    """
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text_hash", "text_hash_2")
    narrow = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    narrow = narrow.select("conv_id", "turn", "role", F.octet_length("text").cast("long").alias("tokens"),
                           F.xxhash64("text").alias("text_hash"), F.xxhash64(F.lit(1), "text").alias("text_hash_2"))
    numbered = narrow.withColumn("depth", F.row_number().over(ordered).cast("long")).withColumn(
        "last", F.lead("conv_id").over(ordered).isNull())
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)

    def running(*of: Column | str) -> Column:
        # Sums of 32-bit halves can't overflow; their low halves make up the key.
        hashed = F.xxhash64(*of)
        halves = [F.shiftrightunsigned(hashed, 32), hashed.bitwiseAND(F.lit(0xFFFFFFFF))]
        return F.concat(*(F.unhex(F.lpad(F.hex(F.sum(half).over(so_far).bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")) for half in halves))

    keyed = numbered.withColumn("key", F.concat(running("depth", "role", "text_hash"), running("text_hash_2", "role", "depth")))
    return keyed.select("conv_id", "depth", "tokens", "last", "key",
                        F.coalesce(F.lag("key").over(ordered), F.lit(ROOT)).alias("parent"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_members: int = 2000) -> DataFrame:
    """Per node of the trie of `turns` (conv_id, turn, role, text): its place, members and subtree totals.

    conv_id (the smallest member) and depth name a node, and parent_conv_id its parent, which is null for the root.
    n_convs counts members, n_children children and n_leaves the childless nodes of the subtree, the node itself
    included.  saved_tokens is what a shared beginning saves when it is read once: over the subtree, the bytes of each
    node's last text times its members but one.  ends_sha256 is the hash of the ids of conversations that end at the
    node.

    Turns are ordered by `turn`, null first, and then by role and a hash of the text; equal turns are one after the
    other.  Null roles and texts count as empty.  `conversations` (conv_id) names further ones that may have no turns
    and end at the root.  Without any conversation there is no node.  Other columns are not looked at.
    """
    placed = stored(prefixes(turns), "conversation-prefixes")
    ids = placed.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id")).distinct()
    ids = stored(ids, "conversations")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")

    crowded = placed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > shard_members).select("key")
    crowded = stored(crowded.withColumn("crowded", F.lit(True)), "crowded-prefixes")
    path = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    sharded = placed.join(crowded, "key", "left").withColumn(
        "shard", F.first(F.when(F.col("crowded").isNull(), F.col("key")), ignorenulls=True).over(path))
    nodes = sharded.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("tokens").alias("tokens"), F.first("shard").alias("shard"))
    nodes = stored(nodes.unionByName(root.select(
        F.lit(ROOT).alias("key"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("tokens"), F.lit(None).cast("binary").alias("shard"))), "trie-nodes")

    own = nodes.withColumn("own", (F.col("n_convs") - 1) * F.col("tokens"))
    none = [F.lit(0).cast("long").alias(name) for name in ("children", "leaves", "saved")]
    below = own.where("shard is not null").withColumn("top", F.col("key") == F.col("shard")).select("*", *none)
    below = stored(pass_up(below.repartition("shard")), "shard-totals")
    given = below.where("top").groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    above = own.where("shard is null").drop("shard").join(given, "key", "left").fillna(0, ["children", "leaves", "saved"])
    above = above.withColumn("top", F.col("depth") == 0).withColumn("shard", F.lit(ROOT))
    totals = below.unionByName(pass_up(above.repartition(1))).drop("parent", "top")

    turnless = ids.join(placed.where("depth = 1").select("conv_id"), "conv_id", "left_anti").select(F.lit(ROOT).alias("key"), "conv_id")
    ends = id_list_hashes(placed.where("last").select("key", "conv_id").union(turnless).withColumnRenamed("conv_id", "id"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "key").join(ends, "key", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
