"""Nearest-neighbour and land-cover queries over the prediction grid and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marshlens.operators import spatial as sp
from marshlens.plans.common import table
from marshlens.plans.ground import land_loss_events, latest_marsh, station_registry_clean
from marshlens.plans.raster import raster_to_pixels


def landcover_reclass(spark: SparkSession, root: str) -> DataFrame:
    return sp.landcover_reclass(table(spark, root, "landcover_points"))


def typed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every prediction cell with its bands and marsh type, from one pass over the grid."""
    return sp.pixel_marsh_type(raster_to_pixels(spark, root), landcover_reclass(spark, root))


def pixel_marsh_type(spark: SparkSession, root: str) -> DataFrame:
    return typed_cells(spark, root).select("row", "col", "marsh_type", "ccap_distance_deg")


def marsh_type_refresh(spark: SparkSession, root: str, survey_year: int = 2016) -> DataFrame:
    """Every cell's marsh type, updated where a newer land-cover survey has a marsh point within 0.001 degrees."""
    survey = table(spark, root, "landcover_surveys").filter(F.col("survey_year") == survey_year)
    return sp.refresh_marsh_type(typed_cells(spark, root).select("row", "col", "lat", "lon", "marsh_type"), survey)


def landcover_change(spark: SparkSession, root: str) -> DataFrame:
    """Each land-cover point's class in the 2010 and 2016 surveys and whether it changed."""
    return sp.landcover_change(table(spark, root, "landcover_surveys"), 2010, 2016)


def located_stations(spark: SparkSession, root: str) -> DataFrame:
    return station_registry_clean(spark, root).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def loss_propagation(spark: SparkSession, root: str) -> DataFrame:
    """How land loss spreads: each station that lost land and the nearest one that had lost land before it."""
    first = land_loss_events(spark, root).filter(F.col("land_loss") == 1).groupBy("station_id").agg(
        F.min("map_year").alias("first_loss_year"))
    return sp.loss_propagation(located_stations(spark, root).join(first, "station_id"))


def nearest_station_to_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Nearest station (planar km, unbounded, ties to the smallest id) of every grid cell."""
    return sp.nearest(
        raster_to_pixels(spark, root).select("row", "col", "lat", "lon"),
        located_stations(spark, root).select("station_id", "lat", "lon"),
        ["row", "col"], ("lat", "lon"), ("lat", "lon"),
        payload=["station_id"], order=["station_id"], metric="planar_km", max_dist=None, dist_col="dist_km",
    ).select("row", "col", "station_id", "dist_km")


def landcover_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether each located station's surveyed marsh type equals its nearest land-cover class."""
    stations = latest_marsh(spark, root).join(located_stations(spark, root), "station_id", "inner")
    points = landcover_reclass(spark, root).select(
        "lat", "lon", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), F.col("marsh_type").alias("ccap_marsh_type")
    )
    near = sp.nearest(
        stations.select("station_id", "marsh_type", "lat", "lon"), points, ["station_id"], ("lat", "lon"), ("lat", "lon"),
        payload=["ccap_marsh_type"], order=["p_lat", "p_lon", "ccap_marsh_type"], metric="planar_deg",
        max_dist=None, dist_col="ccap_distance_deg",
    )
    return near.select(
        "station_id", "marsh_type", "ccap_marsh_type", "ccap_distance_deg",
        F.coalesce(F.col("marsh_type") == F.col("ccap_marsh_type"), F.lit(False)).alias("marsh_match"),
    )
