"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[list[str | None], list, dict]:
    """Up to `most` texts with their labels, as many of each label as there are, and each label's count in all rows.

    labels: doc_id and label.  Rows are taken in the order of a hash of their id, so the choice is stable and doesn't
    depend on how rows are stored.  Held-out documents and null labels take no part.
    """
    known = labels.where(F.col("label").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "label")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return [], [], {}
    each = -(-most // len(counts))
    near = known.withColumn("order", F.xxhash64("doc_id"))
    # About twice the rows that are needed pass the first cut, so the ranking below sorts few rows.
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 2 * each / n)))),
                         F.col("label"))
    near = near.where(F.col("order") / 2.0 ** 64 + 0.5 <= share + (share >= 1).cast("int"))
    chosen = near.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("order", "doc_id")))
    chosen = chosen.where(F.col("rank") <= each).select("doc_id", "label")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = rows.collect()
    return [r["text"] for r in rows], [r["label"] for r in rows], counts
