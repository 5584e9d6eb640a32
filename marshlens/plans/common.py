"""Helpers shared by the query plans: table access and output folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marshlens.session import checkpoint_dir, cut_lineage, has_checkpoint_dir
from marshlens.sources.tables import read_table, table_path

OUTPUT_CONF = "marshlens.output.dir"

# Tables that the shared inputs read.
STATION_TABLES = ("station_registry", "veg_surveys", "accretion_plots", "soil_samples", "land_water", "hydro_yearly",
                  "core_increments", "storm_tracks", "scene_pixels")
CELL_TABLES = ("grid_strips", "landcover_points")
SCORED_CELL_TABLES = (*CELL_TABLES, "station_registry", "veg_surveys", "soil_samples", "land_water", "scene_pixels")


def table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, name, columns)


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables.

    Lives under ``marshlens.output.dir`` if set, else under the cluster's
    shared ``spark.checkpoint.dir``, else under the SQL warehouse folder; each
    call gets its own sub-folder so a re-run never overwrites another run.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    if not base and has_checkpoint_dir(spark):
        base = checkpoint_dir(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/marshlens/{name}/{uuid.uuid4().hex}"


_KEPT: dict = {}


def release_shared() -> None:
    """Let go of all stored shared inputs and models; the next job that needs one builds it anew."""
    for _, value in _KEPT.values():
        _let_go(value)
    _KEPT.clear()


def _let_go(value) -> None:
    if isinstance(value, DataFrame):
        value.unpersist()


def tables_version(spark: SparkSession, root: str, tables: Iterable[str]) -> tuple:
    """Changes whenever a Parquet file of these tables is added, removed or rewritten.  Reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.parquet").load([table_path(root, name) for name in tables])
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first())


def written(df: DataFrame, path: str, partition_by: list[str], mode: str = "errorifexists") -> DataFrame:
    """Write a partitioned table and read it back with the columns it was written with, even if it has no rows."""
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(spark: SparkSession, root: str, name: str, tables: Iterable[str], build: Callable[[], Any]) -> Any:
    """``build()`` computed once per state of the tables that it reads, such as the folder of a trained model."""
    key, version = (spark.sparkContext.applicationId, root.rstrip("/"), name), tables_version(spark, root, tables)
    known = _KEPT.get(key)
    if known is None or known[0] != version:
        if known is not None:
            _let_go(known[1])
        _KEPT[key] = known = (version, build())
    return known[1]


def materialised(spark: SparkSession, root: str, name: str, tables: Iterable[str], build: Callable[[], DataFrame]) -> DataFrame:
    """``build()`` computed once per state of the tables that it reads, with its lineage cut.

    Shared inputs of several jobs (the fused table, the scored grid) are stored once instead of being recomputed by
    every job that reads them.  When a file of these tables changes, they are built anew and the old copy is let go.
    """
    return kept(spark, root, name, tables, lambda: cut_lineage(build()))
