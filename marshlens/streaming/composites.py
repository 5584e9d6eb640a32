"""Monthly composites kept current as scene files arrive.

Scenes come in any order, some of them years late.  A delivery's clear rows that no earlier one held are stored by month;
the pixels and months that they touch are composed anew from all their rows, and no others are read or written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marshlens.functions.spectral import BANDS, INDICES
from marshlens.functions.timeparts import utc_month, utc_year
from marshlens.operators.imagery import clear_scene_rows, in_years, pixel_month_medians
from marshlens.streaming.jobs import SCENE_SCHEMA
from marshlens.streaming.keyed import add_versions, read_current, read_if_there

KEYS = ["row", "col", "year", "month"]
COMPOSITES = T.StructType([*(T.StructField(k, T.IntegerType()) for k in KEYS),
                           *(T.StructField(c, T.DoubleType()) for c in [*BANDS, *INDICES]), T.StructField("n_obs", T.LongType())])
STORED = T.StructType([*SCENE_SCHEMA.fields, *(T.StructField(k, T.IntegerType()) for k in ("batch", "year", "month"))])


def _any_of(months: list[tuple[int, int]]) -> Column:
    """A condition on year and month that prunes the stored partitions; there are at most twelve a year."""
    return reduce(lambda a, b: a | b, ((F.col("year") == y) & (F.col("month") == m) for y, m in months), F.lit(False))


def touched_composites(held: DataFrame, batch_id: int) -> DataFrame:
    """Composites of the pixels and months of which a batch brought rows, from all their stored rows.

    Stored rows are clear and distinct, so they are shuffled once, by pixel and month, for both the join and the medians.
    """
    if not held.filter(F.col("batch") < batch_id).isEmpty():
        held = held.join(held.filter(F.col("batch") == batch_id).select(*KEYS), KEYS, "left_semi")
    return pixel_month_medians(held).select(*COMPOSITES.names)


def stream_composites(spark: SparkSession, source: str, base: str, max_files_per_trigger: int | None = None,
                      first_year: int = 2017, last_year: int = 2024) -> None:
    """Bring the composites under ``base`` up to date with the scene files that have arrived in ``source``."""
    reader = spark.readStream.schema(SCENE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    columns = SCENE_SCHEMA.names

    def compose(batch: DataFrame, batch_id: int) -> None:
        clear = clear_scene_rows(batch.filter(in_years(first_year, last_year))).withColumns(
            {"year": utc_year(F.col("sensed_at")), "month": utc_month(F.col("sensed_at"))}).persist()
        months = [(r["year"], r["month"]) for r in clear.select("year", "month").distinct().collect()]
        held = read_if_there(spark, f"{base}/rows", STORED).filter((F.col("batch") < batch_id) & _any_of(months))
        # Both sides of the join are shuffled, so a first delivery goes without.
        new = clear if held.isEmpty() else clear.join(held, [clear[c].eqNullSafe(held[c]) for c in columns], "left_anti")
        # A small delivery gives one file a month, and a large one up to sixteen.
        new = new.repartition("year", "month", F.col("row") % 16)
        new.write.mode("overwrite").partitionBy("year", "month").parquet(f"{base}/rows/batch={batch_id}")
        clear.unpersist()

        held = read_if_there(spark, f"{base}/rows", STORED).filter((F.col("batch") <= batch_id) & _any_of(months))
        add_versions(touched_composites(held, batch_id), f"{base}/composites", batch_id, KEYS)

    reader.parquet(source).writeStream.foreachBatch(compose).option("checkpointLocation", f"{base}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()


def read_composites(spark: SparkSession, base: str) -> DataFrame:
    """One row per pixel and month, as `monthly_composite` gives over all scenes that have arrived."""
    return read_current(spark, f"{base}/composites", COMPOSITES, KEYS)
