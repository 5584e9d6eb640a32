"""Streaming queries: each runs its stream over the files present, then reads the maintained table.

The source is the table's own Parquet path (files landing there are picked up
on the next run); checkpoints and outputs live under the job's output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marshlens.plans.common import output_dir
from marshlens.sources.tables import stream_path
from marshlens.streaming import composites, jobs


def _folders(spark: SparkSession, name: str, base: str | None) -> str:
    return base or output_dir(spark, name)


def hydro_stream_station_year(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Yearly hydrology means kept current by a stateful stream over arriving sensor rows."""
    base = _folders(spark, "hydro_stream_station_year", base)
    jobs.stream_station_year(spark, stream_path(root, "hydro_yearly"), f"{base}/table", f"{base}/checkpoint")
    return jobs.read_station_year(spark, f"{base}/table")


def hydro_latest_upsert(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Latest received hydrology record per sensor and year, merged batch by batch."""
    base = _folders(spark, "hydro_latest_upsert", base)
    jobs.stream_latest_upsert(spark, stream_path(root, "hydro_yearly"), f"{base}/table", f"{base}/checkpoint")
    return jobs.read_latest(spark, f"{base}/table")


def scene_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Validated, de-duplicated scene rows in a table partitioned by year and month."""
    base = _folders(spark, "scene_ingest", base)
    jobs.stream_scene_ingest(
        spark, stream_path(root, "scene_pixels"), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"
    )
    return jobs.read_scenes(spark, f"{base}/table")


def incremental_composites(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Monthly composites, of which each delivery of scene files recomputes only those that it touches."""
    base = _folders(spark, "incremental_composites", base)
    composites.stream_composites(spark, stream_path(root, "scene_pixels"), base)
    return composites.read_composites(spark, base)
