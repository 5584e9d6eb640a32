"""Exact quantiles of large groups without buffering a group in one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, which is fine for station-sized groups but not for a group holding
millions of grid cells.  Here an approximate pass (``percentile_approx``,
bounded memory) brackets each target rank; a second pass counts the values
below the bracket and the distinct values inside it, whose number is bounded
by the approximation's rank error.  The order statistics are then read off
exactly and interpolated linearly, as ``percentile`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _attach(rows: DataFrame, few: DataFrame, groups: list[str]) -> DataFrame:
    """Rows with their group's row of ``few``, a table of one row per group; without groups it has one row in all."""
    if groups:
        return rows.join(F.broadcast(few), groups)
    return rows.withColumn("_one", few.select(F.struct("*")).scalar()).select(*rows.columns, "_one.*")


def exact_quantiles(
    df: DataFrame, groups: list[str], value: str, probs: list[float], accuracy: int = 100_000
) -> DataFrame:
    """One row per group, or one in all without ``groups``: ``n`` and ``q0``, ``q1``... the interpolated quantiles of non-null ``value``.

    Groups with no non-null value are absent.  Meant for a few large groups: one row per group is broadcast.
    """
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    k = len(probs)
    eps = 2.0 / accuracy
    approx = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, p - eps) for p in probs] + [min(1.0, p + eps) for p in probs], accuracy).alias("_a"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    )
    # The approximate ranks are off by at most n / accuracy, so the bracket p -+ 2 / accuracy holds the
    # wanted order statistics once n / accuracy exceeds the rounding of the target rank; smaller groups
    # (at most 4 * accuracy values) are bracketed by their exact extremes instead.
    bounds = approx.select(
        *groups, "_n",
        F.array(*[F.when(F.col("_n") <= 4 * accuracy, F.col("_min")).otherwise(F.col("_a")[i]) for i in range(k)]).alias("_lo"),
        F.array(*[F.when(F.col("_n") <= 4 * accuracy, F.col("_max")).otherwise(F.col("_a")[k + i]) for i in range(k)]).alias("_hi"),
    )
    ranks = [(F.floor((F.col("_n") - 1) * p), F.ceil((F.col("_n") - 1) * p)) for p in probs]
    joined = _attach(vals, bounds, groups)
    below = joined.groupBy(*groups).agg(
        *[F.count_if(F.col("_v") < F.col("_lo")[i]).alias(f"_b{i}") for i in range(k)]
    )
    inside = joined.select(
        *groups, "_v",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: (F.col("_v") >= F.col("_lo")[i]) & (F.col("_v") <= F.col("_hi")[i]))).alias("_q"),
    ).groupBy(*groups, "_q", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.sum("_c").over(w))
    per_q = _attach(inside, _attach(below, bounds.select(*groups, "_n"), groups), groups)
    b_of_q = F.element_at(F.array(*[F.col(f"_b{i}") for i in range(k)]), F.col("_q") + 1)
    start = b_of_q + F.col("_cum") - F.col("_c")
    end = b_of_q + F.col("_cum")
    lo_rank = F.element_at(F.array(*[r[0] for r in ranks]), F.col("_q") + 1)
    hi_rank = F.element_at(F.array(*[r[1] for r in ranks]), F.col("_q") + 1)
    picked = per_q.select(
        *groups, "_n", "_q",
        F.when((start <= lo_rank) & (lo_rank < end), F.col("_v")).alias("_vl"),
        F.when((start <= hi_rank) & (hi_rank < end), F.col("_v")).alias("_vh"),
    ).groupBy(*groups, "_n", "_q").agg(F.max("_vl").alias("_vl"), F.max("_vh").alias("_vh"))
    pos = F.element_at(F.array(*[(F.col("_n") - 1) * F.lit(p) for p in probs]), F.col("_q") + 1)
    frac = pos - F.floor(pos)
    picked = picked.select(*groups, "_n", "_q", (F.col("_vl") + frac * (F.col("_vh") - F.col("_vl"))).alias("_x"))
    wide = picked.groupBy(*groups, "_n").agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_x"))).alias(f"q{i}") for i in range(k)]
    )
    return wide.withColumnRenamed("_n", "n")
