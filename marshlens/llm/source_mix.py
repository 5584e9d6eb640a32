"""Mix documents of several sources into a training order whose shares change over time.

Each source has a weight schedule over the training.  Its integral decides how much of the whole the source gives; a
small source is repeated, up to a limit, and what it can't give goes to the others by their weights.  The schedule's
shape decides when: a source's documents are laid end to end in an order drawn from their ids, and the place where a
document starts, inverted through the source's cumulative demand, is the time at which it is read.  Sorting by that
time gives the training order.

The running totals have two levels.  Documents fall into 4096 buckets of each source by a hash of their id; totals run
over the documents of a bucket and over the buckets of a source, so that no task holds a large source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marshlens.llm.storage import stored

BUCKET_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key that null sources share with one another and with nothing else."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def water_level(sources: DataFrame, total: int) -> float | None:
    """The level at which the smaller of `most` and `level * weight`, summed over all sources, is the total.

    None if all sources together can't give the total.  Each round takes out the sources that the last level exhausts;
    the level only rises, so it ends when no source is added.
    """
    level, exhausted = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("most")
        n, given, weight = sources.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if weight == 0:
            return None
        if n == exhausted:
            return level
        level, exhausted = max(level, (total - given) / weight), n


def source_targets(sizes: DataFrame, schedules: DataFrame, repeats: int, total: int | None) -> DataFrame:
    """Per source: source_size, target, and its demand up to each knot of its schedule.  sizes: key and size."""
    held = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    knots = F.col("weights")
    middles = F.transform(F.sequence(F.lit(1), F.size(knots) - 1), lambda k: (F.get(knots, k - 1) + F.get(knots, k)) / 2)
    demand = F.aggregate(middles, F.array(F.lit(0.0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))
    planned = schedules.select(source_key(F.col("source")).alias("key"), F.col("weights").cast("array<double>"))
    planned = planned.withColumn("demand", demand).withColumn(
        "weight", F.element_at("demand", -1) / (F.size("weights") - 1))
    sources = stored(held.join(planned, "key", "left").withColumn("most", repeats * F.col("source_size")).fillna(0.0, ["weight"]),
                     "mixed-sources")
    if total is None:
        total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level = water_level(sources, total)
    target = F.col("most") if level is None else F.least(F.col("most"), F.col("weight") * level)
    return sources.withColumn("target", F.when(F.col("weight") > 0, target).otherwise(0).cast("double"))


def time_of(share: Column) -> Column:
    """When a source's demand reaches that share of its whole; weights are linear between the knots of a schedule."""
    due = share * F.element_at("demand", -1)
    steps = F.size("weights") - 1
    knot = F.least(F.size(F.filter("demand", lambda reached: reached <= due)), steps) - 1
    left, here = due - F.get("demand", knot), F.get("weights", knot)
    rise = F.get("weights", knot + 1) - here
    # Where the weight grows from `here` by `rise`, the demand after a part x of the step is here * x + rise * x * x / 2.
    root = here + F.sqrt(F.greatest(here * here + 2 * rise * left, F.lit(0.0)))
    return (knot + F.when(root > 0, F.least(2 * left / root, F.lit(1.0))).otherwise(0.0)) / steps


def mix_sources(docs: DataFrame, schedules: DataFrame, repeats: int = 3, total: int | None = None,
                size: Column | None = None) -> DataFrame:
    """Per row of `docs` (doc_id, source, text): what the mix takes of it and when, in the order of first reading.

    schedules: source and weights, two or more at equal steps from the start to the end of the training; a source
    without one is not taken.  Sources give `total` together, by default as much as all documents hold, and none gives
    more than `repeats` times its size.  Sizes are words unless another column is named.

    Returned are doc_id, source, size, source_size, target (what the source shall give), taken (repeats counted) and
    readings: for each time the document is read, `time` from 0 to 1 and `taken`.  Only the last reading of a source may
    be cut short, so that each source gives its target to the word.  Documents that are not taken come last, with no
    readings.  A null source is a source, a null text has no words, repeated rows count each, an empty table gives no
    rows, and other columns are not returned.
    """
    order = F.xxhash64("doc_id")
    sized = stored(docs.select(
        "doc_id", "source", source_key(F.col("source")).alias("key"), order.alias("order"),
        F.shiftrightunsigned(order, 64 - BUCKET_BITS).alias("bucket"),
        (word_count(F.col("text")) if size is None else size.cast("long")).alias("size")), "document-sizes")
    sources = source_targets(sized, schedules, repeats, total)

    buckets = sized.groupBy("key", "bucket").agg(F.sum("size").alias("held"))
    before = F.sum("held").over(Window.partitionBy("key").orderBy("bucket")) - F.col("held")
    within = F.sum("size").over(Window.partitionBy("key", "bucket").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("size")
    placed = sized.withColumn("within", within).join(buckets.withColumn("before", before), ["key", "bucket"])
    placed = placed.join(sources, "key").withColumn("start", F.col("before") + F.col("within"))

    goal = F.round("target").cast("long")
    starts = [F.col("start") + k * F.col("source_size") for k in range(repeats)]
    readings = F.array(*(F.struct(time_of(start / goal).alias("time"),
                                  F.least(F.col("size"), goal - start).alias("taken")) for start in starts))
    # The time is only worked out for readings within the goal.
    readings = F.when((goal > F.col("start")) & (F.col("size") > 0), F.filter(readings, lambda r: r["taken"] > 0))
    readings = F.coalesce(readings, F.array().cast("array<struct<time:double,taken:bigint>>"))
    taken = F.aggregate("readings", F.lit(0).cast("long"), lambda sum_, r: sum_ + r["taken"])
    mixed = placed.withColumn("readings", readings).select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "readings", "order")
    mixed = stored(mixed, "mixed-documents")
    return mixed.orderBy(F.get("readings", F.lit(0))["time"].asc_nulls_last(), "order", "doc_id").drop("order")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per reading of each document of a mix, in the order of the training: doc_id, time and taken."""
    return mixed.select("doc_id", F.explode("readings").alias("reading")).select("doc_id", "reading.*").orderBy(
        "time", F.xxhash64("doc_id"), "doc_id")
