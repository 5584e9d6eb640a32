"""Queries over the yearly mosaics of the coast: lost wetland, high-risk patches and sites for new stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marshlens.functions.geo import pred_cell_center
from marshlens.operators import patches, raster
from marshlens.operators.reports import HIGH_RISK
from marshlens.operators.spatial import beyond, pixel_marsh_type
from marshlens.plans.common import SCORED_CELL_TABLES, materialised, table
from marshlens.plans.models import score_cells
from marshlens.plans.spatial import landcover_reclass, located_stations


def wetland_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Cells that were land once and have been open water since, with the year in which they turned."""
    return raster.wetland_conversion(table(spark, root, "coast_mosaics", ["mosaic_year", "row", "col0", "ndwi"]))


def _high_risk_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the latest mosaic with a loss probability above 0.6, and their predicted carbon."""
    def build() -> DataFrame:
        mosaics = table(spark, root, "coast_mosaics")
        latest = mosaics.filter(F.col("mosaic_year") == mosaics.agg(F.max("mosaic_year")).scalar())
        cells = pixel_marsh_type(raster.raster_to_pixels(latest), landcover_reclass(spark, root))
        return score_cells(spark, root, cells).filter(F.col("loss_probability") > HIGH_RISK).select(
            F.col("row").cast("long"), F.col("col").cast("long"), "lat", "lon", "loss_probability", "carbon_predicted")

    return materialised(spark, root, "high_risk_coast", ["coast_mosaics", *SCORED_CELL_TABLES[1:]], build)


def high_risk_patches(spark: SparkSession, root: str) -> DataFrame:
    """High-risk coastal cells with the contiguous patch that they belong to, its hectares and its soil carbon."""
    cells = patches.contiguous_patches(
        _high_risk_cells(spark, root).select("row", "col", "loss_probability", "carbon_predicted"))
    totals = cells.groupBy("patch_id").agg(
        F.count("*").alias("patch_ha"), (F.sum("carbon_predicted") * 10_000).alias("patch_carbon_mg"))
    return cells.join(totals, "patch_id").select(
        "row", "col", "loss_probability", "carbon_predicted", "patch_id", "patch_ha", "patch_carbon_mg")


def new_station_sites(spark: SparkSession, root: str, sites: int = 10, radius_km: float = 5.0) -> DataFrame:
    """Places for new stations, best first, that bring the most high-risk coast without a station within their radius."""
    unmonitored = beyond(_high_risk_cells(spark, root).select("row", "col", "lat", "lon"),
                         located_stations(spark, root).select("lat", "lon"), radius_km)
    lat, lon = pred_cell_center(F.col("row"), F.col("col"))
    return patches.covering_sites(unmonitored, sites, radius_km).select(
        "site_rank", "row", "col", lat.alias("lat"), lon.alias("lon"), "new_cells", "covered_share")
