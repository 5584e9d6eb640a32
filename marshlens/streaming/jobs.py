"""Structured Streaming jobs: files land in a folder, tables stay current.

Every job reads its source folder with a declared schema, keeps its progress
in a checkpoint folder, and writes each micro-batch to a folder named by the
batch id with ``overwrite``.  A batch that is re-run after a failure therefore
replaces its own earlier output instead of adding to it, and a restart from
the checkpoint never counts a row twice.  Readers resolve the current state
from the batch folders with an aggregate (newest batch wins per key), so no
job rewrites a whole table per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marshlens.functions.timeparts import utc_month, utc_year
from marshlens.operators.ground import HYDRO_MEANS, hydro_rows
from marshlens.functions.keys import strip_ws
from marshlens.streaming.keyed import add_versions, read_current, read_if_there

HYDRO_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("avg_salinity_ppt", T.DoubleType()),
    T.StructField("avg_water_elev_to_marsh_ft", T.DoubleType()),
    T.StructField("min_water_elev_datum_ft", T.DoubleType()),
    T.StructField("max_water_elev_datum_ft", T.DoubleType()),
    T.StructField("avg_temperature_c", T.DoubleType()),
    T.StructField("pct_salinity_complete", T.DoubleType()),
    T.StructField("pct_water_level_complete", T.DoubleType()),
    T.StructField("geoid", T.StringType()),
    T.StructField("mean_water_elev_navd88_ft", T.DoubleType()),
    T.StructField("pct_time_flooded", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

SCENE_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("tile_id", T.StringType()),
    T.StructField("sensed_at", T.TimestampType()),
    T.StructField("cloudy_pixel_percentage", T.DoubleType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("scl", T.ShortType()),
    *[T.StructField(b, T.ShortType()) for b in ["b2", "b3", "b4", "b5", "b6", "b7", "b8", "b8a", "b11", "b12"]],
])


SENSOR_YEAR = ["station_id", "year"]


def _run(writer, trigger_once: bool = True):
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()
    return query


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id}"


# --------------------------------------------------------------------------- hydrology station-years


def stream_station_year(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Keep yearly hydrology means per station current as sensor files arrive.

    The stream keeps per-(station, year) sums and counts as state (no
    watermark: a row received years late still revises its year).  Each batch
    writes the revised years to ``target/batch=<id>``.
    """
    reader = spark.readStream.schema(HYDRO_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = hydro_rows(reader.parquet(source))
    sums = []
    for name, src in HYDRO_MEANS.items():
        sums += [F.sum(src).alias(f"{name}__s"), F.count(src).alias(f"{name}__n")]
    state = rows.groupBy("station_id", "year").agg(*sums)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(target, batch_id))

    writer = state.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer)


def read_station_year(spark: SparkSession, target: str) -> DataFrame:
    """Current yearly means: for each station-year, the totals of its newest batch."""
    updates = spark.read.parquet(target)
    cols = [c for c in updates.columns if c not in ("station_id", "year", "batch")]
    latest = updates.groupBy("station_id", "year").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch")).alias("t")
    )
    return latest.select(
        "station_id", "year",
        *[(F.col(f"t.{n}__s") / F.col(f"t.{n}__n")).alias(n) for n in HYDRO_MEANS],
    )


# --------------------------------------------------------------------------- latest record upsert


def stream_latest_upsert(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Keep a table of the latest received row per (sensor, year) as hydrology rows arrive.

    A batch adds its own latest rows and rewrites nothing that is stored, so no crash can lose a row, and re-applying
    rows changes nothing.
    """
    reader = spark.readStream.schema(HYDRO_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source).withColumn("station_id", strip_ws(F.col("station_id")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_versions(newest_per_key(batch), target, batch_id, SENSOR_YEAR, F.col("received_at"))

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer)


def newest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (station_id, year): the whole row with the latest ``received_at``."""
    cols = HYDRO_SCHEMA.names
    return (
        rows.groupBy("station_id", "year")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("received_at")).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """The maintained table; no rows if nothing has been merged yet."""
    return read_current(spark, target, HYDRO_SCHEMA, SENSOR_YEAR, F.col("received_at"))


# --------------------------------------------------------------------------- scene ingestion

def scene_rules() -> list:
    """(reason, failing condition) pairs of the scene-row checks, in reporting order."""
    return [
        ("missing scene_id", F.col("scene_id").isNull()),
        ("missing sensed_at", F.col("sensed_at").isNull()),
        ("row out of range", F.col("row").isNull() | ~F.col("row").between(0, 6599)),
        ("col out of range", F.col("col").isNull() | ~F.col("col").between(0, 16895)),
        ("scl out of range", F.col("scl").isNull() | ~F.col("scl").between(0, 11)),
    ]


def _reason():
    expr = None
    for label, bad in scene_rules():
        expr = F.when(bad, F.lit(label)) if expr is None else expr.when(bad, F.lit(label))
    return expr


def stream_scene_ingest(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Validate arriving scene rows, quarantine bad ones, and append new distinct rows.

    A batch removes repeats within itself, then removes rows already stored by
    earlier batches, comparing only against the (year, month) partitions the
    batch touches.  Output goes to ``table/batch=<id>/year=/month=``.
    """
    reader = spark.readStream.schema(SCENE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source).withColumn("reason", _reason())
    cols = [f.name for f in SCENE_SCHEMA.fields]

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        good = batch.filter(F.col("reason").isNull()).select(*cols).distinct()
        good = good.withColumn("year", utc_year(F.col("sensed_at"))).withColumn("month", utc_month(F.col("sensed_at")))
        # The months a batch touches are few; naming them prunes the stored table's partitions statically.
        months = [(r["year"], r["month"]) for r in good.select("year", "month").distinct().collect()]
        touched = F.lit(False)
        for y, m in months:
            touched = touched | ((F.col("year") == y) & (F.col("month") == m))
        seen = read_if_there(spark, table, STORED_SCENES).filter((F.col("batch") < batch_id) & touched)
        cond = [good[c].eqNullSafe(seen[c]) for c in cols]
        good = good.join(seen, cond, "left_anti")
        good.write.mode("overwrite").partitionBy("year", "month").parquet(_batch_path(table, batch_id))
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return _run(writer)


STORED_SCENES = T.StructType([*SCENE_SCHEMA.fields, *(T.StructField(k, T.IntegerType()) for k in ("year", "month", "batch"))])


def read_scenes(spark: SparkSession, table: str) -> DataFrame:
    return read_if_there(spark, table, STORED_SCENES).drop("batch")
