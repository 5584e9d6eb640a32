"""Satellite imagery queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marshlens.functions.geo import scene_cell
from marshlens.operators import imagery as im
from marshlens.plans.common import table
from marshlens.plans.ground import station_registry_clean
from marshlens.plans.raster import raster_to_pixels


def cloud_masked_pixels(spark: SparkSession, root: str) -> DataFrame:
    return im.cloud_masked_pixels(table(spark, root, "scene_pixels"))


def monthly_composite(spark: SparkSession, root: str) -> DataFrame:
    return im.monthly_composite(table(spark, root, "scene_pixels"))


def tile_month_ndvi_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return im.tile_month_ndvi_quantiles(table(spark, root, "scene_pixels"))


def station_month_spectra(spark: SparkSession, root: str) -> DataFrame:
    return im.station_month_spectra(table(spark, root, "scene_pixels"), station_registry_clean(spark, root))


def band_stack(spark: SparkSession, root: str, year: int = 2023, month: int = 7) -> DataFrame:
    """One month's composite bands resampled onto the 100 m grid (source pixel holding each centre)."""
    cells = raster_to_pixels(spark, root)
    srow, scol = scene_cell(F.col("lat"), F.col("lon"))
    # Three scene pixels fit along a grid cell and the centre lies in the middle one, so the others are never read.
    middle = (F.col("row") % 3 == 1) & (F.col("col") % 3 == 1)
    comp = im.composite_for_month(table(spark, root, "scene_pixels").filter(middle), year, month).select(
        F.col("row").alias("srow"), F.col("col").alias("scol"), "ndvi", "ndwi", "evi", "b8", "b11", "b12"
    )
    target = cells.select("row", "col", srow.alias("srow"), scol.alias("scol"), "elevation")
    return target.join(comp, ["srow", "scol"], "left").select(
        "row", "col", "ndvi", "ndwi", "evi", "b8", "b11", "b12", "elevation"
    )
