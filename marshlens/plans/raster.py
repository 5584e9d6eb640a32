"""Prediction-grid queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marshlens.functions.geo import STUDY_BOX
from marshlens.operators import raster as r
from marshlens.plans.common import output_dir, table


def raster_to_pixels(spark: SparkSession, root: str) -> DataFrame:
    return r.raster_to_pixels(table(spark, root, "grid_strips"))


def carbon_map_clip(spark: SparkSession, root: str) -> DataFrame:
    """Positive cells of the independent soil-carbon map inside the study box, as points in degrees."""
    return r.carbon_map_clip(table(spark, root, "carbon_raster"), STUDY_BOX)


def pixels_to_raster(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cells written back as a strip table; returns the written table."""
    strips = r.pixels_to_raster(raster_to_pixels(spark, root))
    path = out or output_dir(spark, "pixels_to_raster")
    strips.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
