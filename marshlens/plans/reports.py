"""Report queries over stations, scored stations and scored grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marshlens.operators import reports as rp
from marshlens.plans.cores import station_carbon
from marshlens.plans.ground import latest_marsh, station_registry_clean
from marshlens.plans.spatial import typed_cells
from marshlens.session import cut_lineage


def carbon_by_marsh(spark: SparkSession, root: str) -> DataFrame:
    return rp.carbon_by_marsh(station_carbon(spark, root), latest_marsh(spark, root))


def carbon_color_layer(spark: SparkSession, root: str) -> DataFrame:
    return rp.carbon_color_layer(station_carbon(spark, root), station_registry_clean(spark, root))


def ndvi_distribution(spark: SparkSession, root: str) -> DataFrame:
    # Stored once: the quartiles read the cells several times, and each would search the land-cover points again.
    return rp.ndvi_distribution(cut_lineage(typed_cells(spark, root).select("marsh_type", "ndvi")))


# --------------------------------------------------------------------------- stations


def _stations(spark: SparkSession, root: str) -> DataFrame:
    from marshlens.plans.common import STATION_TABLES, materialised
    from marshlens.plans.models import station_scores

    return materialised(spark, root, "station_scores", STATION_TABLES, lambda: station_scores(spark, root))


def station_filter(spark: SparkSession, root: str, marsh_types: list[str] | None = None,
                   basins: list[str] | None = None, min_probability: float = 0.0) -> DataFrame:
    types = marsh_types if marsh_types is not None else ["Fresh", "Intermediate", "Brackish", "Saline"]
    return rp.station_filter(_stations(spark, root), types, basins, min_probability)


def basin_risk_share(spark: SparkSession, root: str) -> DataFrame:
    return rp.basin_risk_share(_stations(spark, root))


def basin_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.basin_summary(_stations(spark, root))


def key_findings(spark: SparkSession, root: str) -> DataFrame:
    return rp.key_findings(_stations(spark, root))


def risk_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rp.risk_histogram(_stations(spark, root))


def station_kpis(spark: SparkSession, root: str) -> DataFrame:
    return rp.station_kpis(_stations(spark, root))


def station_priorities(spark: SparkSession, root: str) -> DataFrame:
    return rp.station_priorities(_stations(spark, root))


def verification_queue(spark: SparkSession, root: str) -> DataFrame:
    return rp.verification_queue(_stations(spark, root))


def storm_impact_summary(spark: SparkSession, root: str) -> DataFrame:
    from marshlens.plans.storms import storm_footprint

    return rp.storm_impact_summary(storm_footprint(spark, root), _stations(spark, root))


# --------------------------------------------------------------------------- grid cells


def scored_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every grid cell with its loss risk and carbon prediction (stored once per session)."""
    from marshlens.plans.common import SCORED_CELL_TABLES, materialised
    from marshlens.plans.models import scored_grid

    return materialised(spark, root, "scored_cells", SCORED_CELL_TABLES, lambda: scored_grid(spark, root))


def parcel_metrics(spark: SparkSession, root: str) -> DataFrame:
    return rp.parcel_metrics(scored_cells(spark, root))


def parcel_kpis(spark: SparkSession, root: str) -> DataFrame:
    return rp.parcel_kpis(parcel_metrics(spark, root))


def top_risk_parcels(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_risk_parcels(parcel_metrics(spark, root))


def parcel_priorities(spark: SparkSession, root: str) -> DataFrame:
    return rp.parcel_priorities(parcel_metrics(spark, root))


def coastal_pixels(spark: SparkSession, root: str) -> DataFrame:
    return rp.coastal_pixels(scored_cells(spark, root))


def stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    return rp.stratified_sample(coastal_pixels(spark, root))


def display_sample(spark: SparkSession, root: str) -> DataFrame:
    return rp.display_sample(stratified_sample(spark, root))


def capped_sample(spark: SparkSession, root: str) -> DataFrame:
    return rp.capped_sample(scored_cells(spark, root))


def geojson_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All high-risk cells written as GeoJSON features, one per line; returns the written lines."""
    from marshlens.plans.common import output_dir

    features = rp.geojson_features(scored_cells(spark, root).filter(F.col("loss_probability") > rp.HIGH_RISK))
    path = out or output_dir(spark, "geojson_export")
    features.select("feature").write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "feature")


def prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.prediction_summary(scored_cells(spark, root))


def unmonitored_high_risk(spark: SparkSession, root: str, min_km: float = 5.0, metric: str = "planar_km") -> DataFrame:
    """High-risk parcels farther than ``min_km`` from every station, with the nearest distance.

    Distances are planar (degrees times 111 km) by default; ``metric="haversine_km"`` gives great-circle km.
    """
    from marshlens.operators.spatial import beyond, nearest
    from marshlens.plans.spatial import located_stations

    stations = located_stations(spark, root).select(F.col("station_id").alias("nearest_station_id"), "lat", "lon")
    high = parcel_metrics(spark, root).filter(F.col("loss_probability") > rp.HIGH_RISK)
    near = nearest(
        beyond(high, stations, min_km, metric), stations,
        ["row", "col"], ("lat", "lon"), ("lat", "lon"), payload=["nearest_station_id"], order=["nearest_station_id"],
        metric=metric, max_dist=None, dist_col="dist_to_nearest_station_km",
    )
    return near.orderBy(
        F.col("loss_probability").desc(), "row", "col"
    )


def unmonitored_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.unmonitored_summary(unmonitored_high_risk(spark, root))


def monitoring_gap(spark: SparkSession, root: str) -> DataFrame:
    return rp.monitoring_gap(_stations(spark, root), parcel_metrics(spark, root), unmonitored_high_risk(spark, root))


def marsh_comparison(spark: SparkSession, root: str) -> DataFrame:
    return rp.marsh_comparison(_stations(spark, root), unmonitored_high_risk(spark, root))
