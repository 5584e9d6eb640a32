"""Keyed tables that streams keep current by adding to them, never by rewriting what is stored.

Each micro-batch writes its new versions of rows to a folder of its own, ``<table>/batches/batch=<id>``; a batch that runs
again replaces just that folder.  Readers take the newest version of each key.  Every so many batches, the current rows
are written to a fresh folder, and a record in ``<table>/bases`` makes readers start from there.  The record is written
last, so a crash at any point loses no row.  Batches before the base are no longer read and may be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASES = T.StructType([T.StructField("upto", T.LongType()), T.StructField("path", T.StringType())])
COMPACT_EVERY = 50


def read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or no rows if its folder doesn't exist.  Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _base(spark: SparkSession, table: str) -> tuple[int, str | None]:
    newest = read_if_there(spark, f"{table}/bases", BASES).orderBy(F.desc("upto"), "path").first()
    return (-1, None) if newest is None else (newest["upto"], newest["path"])


def read_versions(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All versions that may be current, with the batch that wrote each."""
    upto, path = _base(spark, table)
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    rows = read_if_there(spark, f"{table}/batches", stored).filter(F.col("batch") > upto)
    if path is not None:
        rows = rows.unionByName(spark.read.schema(schema).parquet(path).withColumn("batch", F.lit(upto).cast("long")))
    return rows


def read_current(spark: SparkSession, table: str, schema: T.StructType, keys: list[str], newest: Column | None = None) -> DataFrame:
    """One row per key: that with the largest ``newest``, by default the one written last."""
    versions = read_versions(spark, table, schema)
    if len(versions.select("batch").distinct().take(2)) < 2:  # a batch holds each key at most once
        return versions.select(*schema.names)
    order = F.col("batch") if newest is None else F.struct(newest, F.col("batch"))
    row = F.max_by(F.struct(*schema.names), order).alias("row")
    return versions.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(row).select("row.*")


def add_versions(rows: DataFrame, table: str, batch_id: int, keys: list[str], newest: Column | None = None,
                 compact_every: int = COMPACT_EVERY) -> None:
    """Store a batch's rows, which hold each key at most once."""
    spark, schema = rows.sparkSession, rows.schema
    rows.write.mode("overwrite").parquet(f"{table}/batches/batch={batch_id}")
    if batch_id - _base(spark, table)[0] >= compact_every:
        path = f"{table}/compacted/{uuid.uuid4().hex}"
        read_current(spark, table, schema, keys, newest).write.parquet(path)
        spark.createDataFrame([(batch_id, path)], BASES).write.mode("append").parquet(f"{table}/bases")
