"""Nearest vectors by inner product with a permutation index.

A vector is represented by the order in which a fixed set of pivots is near to it.  Each pivot has an inverted file with
its place in the order of every vector.  A query adds up, file by file, how far its own places are from those (the
footrule distance), which tells how alike their directions are.  The vectors that are best by that and their length are
reranked by their exact inner product in double precision.

Rows are dealt into blocks of bounded size, and each block of queries meets each block of vectors once, so no task or
broadcast grows with the table.  Only the pivots, a fixed number of sampled vectors, are sent to every task.

Null vectors, those that are all zero or hold a null or non-finite component, and those of an unusual length take no
part.  An id that comes more than once counts once.  Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 128
BLOCK = 1 << 14
QUERY_BLOCK = 1 << 12
#: Vectors of a block that are reranked at least.
FEWEST = 100


def pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot, its inverted file: the place it takes in the order of every vector, nearest first."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, dtype=np.int8)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int8)[None, :], axis=1)
    return np.ascontiguousarray(places.T)


def cosine_by_distance(vectors: np.ndarray, queries: np.ndarray, files: np.ndarray, wanted: np.ndarray) -> tuple[float, float]:
    """The line that best gives the cosine of two vectors from their footrule distance, over some pairs of a block."""
    some, asked = slice(None, None, -(-len(vectors) // 512)), slice(None, None, -(-len(queries) // 64))
    cosines = vectors[some] @ queries[asked].T / np.outer(
        np.linalg.norm(vectors[some], axis=1), np.linalg.norm(queries[asked], axis=1))
    distances = np.abs(files[:, some, None].astype(np.int16) - wanted[:, None, asked]).sum(axis=0)
    spread = distances - distances.mean()
    slope = min((spread * cosines).sum() / max((spread ** 2).sum(), 1.0), -1e-9)
    return float(cosines.mean() - slope * distances.mean()), float(slope)


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray,
                 k: int, share: float) -> list[tuple[int, int, float]]:
    """(query id, id, score) of the k nearest per query among the `share` of the vectors that the index ranks first."""
    files, wanted = pivot_places(vectors, pivots), pivot_places(queries, pivots)
    count = min(len(ids), max(FEWEST, 5 * k, int(share * len(ids))))
    lengths = np.linalg.norm(vectors, axis=1)
    level, slope = cosine_by_distance(vectors, queries, files, wanted)
    out = []
    for i, query in enumerate(queries):
        near = slice(None)
        if count < len(ids):
            distance = np.zeros(len(ids), dtype=np.int16)
            for file, place in zip(files, wanted[:, i]):
                distance += np.abs(file - place)
            # The inner product grows with a vector's length too; among equal lengths, the distance alone decides.
            near = np.argpartition(-lengths * (level + slope * distance), count - 1)[:count]
        scores, found = vectors[near] @ query, ids[near]
        scores[found == query_ids[i]] = -np.inf
        if len(scores) > k:
            # A little room below the k-th score, since equal vectors may differ in the last bit here.
            edge = np.partition(scores, len(scores) - k)[len(scores) - k]
            top = np.flatnonzero(scores >= edge - 1e-9 * max(1.0, abs(edge)))
        else:
            top = np.flatnonzero(scores > -np.inf)
        exact = (vectors[near][top] * query).sum(axis=1)
        best = np.lexsort((found[top], -exact))[:k]
        out += [(int(query_ids[i]), int(found[top[b]]), float(exact[b])) for b in best if scores[top[b]] > -np.inf]
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.3) -> DataFrame:
    """Per query its k nearest other vectors: query_id, rank from 1, vec_id and score.

    Both tables hold vec_id and embedding.  share: the part of each block that is reranked.
    """

    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return df.select("vec_id", x.alias("vector")).where(
            F.col("vec_id").isNotNull() & fine & F.exists("vector", lambda v: v != 0)).dropDuplicates(["vec_id"])

    vectors, queries = usable(vectors), usable(queries)
    sample = [r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * PIVOTS).collect()]
    sizes = [len(x) for x in sample]
    size = max(set(sizes), key=lambda n: (sizes.count(n), n), default=0)
    distinct = list(dict.fromkeys(tuple(x) for x in sample if len(x) == size))[:PIVOTS]
    pivots = np.array(distinct, dtype=np.float64).reshape(len(distinct), size)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    vectors, queries = (df.where(F.size("vector") == size) for df in (vectors, queries))
    blocks, parts = max(1, -(-vectors.count() // BLOCK)), max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = search_block(np.stack(right["vector"]), right["vec_id"].to_numpy(), np.stack(left["vector"]),
                             left["vec_id"].to_numpy(), pivots, k, share) if len(left) and len(right) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["block", "part"]
    found = dealt(vectors, "block", blocks, "part", parts).groupBy(*keys).cogroup(
        dealt(queries, "part", parts, "block", blocks).groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
