"""Pattern-mining queries over station-year condition baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marshlens.operators import patterns as pt
from marshlens.plans.ground import (
    accretion_summary, flooded_summary, hydro_station_summary, hydro_station_year, latest_marsh, loss_severity,
    station_registry_clean,
)
from marshlens.plans.imagery import station_month_spectra
from marshlens.plans.storms import storm_footprint
from marshlens.session import cut_lineage


def station_year_baskets(spark: SparkSession, root: str) -> DataFrame:
    return pt.station_year_baskets(hydro_station_year(spark, root), latest_marsh(spark, root), loss_severity(spark, root))


def station_month_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One basket per station and month of all nine conditions, for monthly land-loss patterns."""
    return pt.station_month_baskets(station_month_spectra(spark, root), [
        hydro_station_summary(spark, root).select(
            "station_id", "flood_depth_annual_mean", "salinity_annual_mean", "tidal_amplitude_annual_mean"),
        latest_marsh(spark, root).select("station_id", "marsh_type"),
        loss_severity(spark, root).select("station_id", "loss_severity"),
        accretion_summary(spark, root).select("station_id", "accretion_median"),
        station_registry_clean(spark, root).select("station_id", "elevation_m"),
        flooded_summary(spark, root).select("station_id", "percent_flooded"),
    ])


def item_matrix(spark: SparkSession, root: str) -> DataFrame:
    return pt.item_matrix(station_year_baskets(spark, root))


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.10) -> DataFrame:
    return pt.frequent_itemsets(station_year_baskets(spark, root), min_support)


def apriori_itemsets(spark: SparkSession, root: str, min_support: float = 0.10) -> DataFrame:
    return pt.apriori_itemsets(station_year_baskets(spark, root), min_support)


def association_rules(spark: SparkSession, root: str, min_confidence: float = 0.35, min_lift: float = 1.0) -> DataFrame:
    return pt.association_rules(frequent_itemsets(spark, root), min_confidence, min_lift)


def loss_rules(spark: SparkSession, root: str) -> DataFrame:
    return pt.loss_rules(association_rules(spark, root))


def storm_chronic_rules(spark: SparkSession, root: str) -> DataFrame:
    """What goes with land loss in years when a storm hit the station, and in years without one, each against the other."""
    hit = storm_footprint(spark, root).select("station_id", "year", F.lit("storm").alias("regime")).distinct()
    baskets = cut_lineage(station_year_baskets(spark, root).join(hit, ["station_id", "year"], "left").select(
        "items", F.coalesce("regime", F.lit("chronic")).alias("regime")))
    storm, chronic = (baskets.filter(F.col("regime") == r).select("items") for r in ("storm", "chronic"))
    return pt.regime_rules(storm, chronic).select(F.lit("storm").alias("regime"), "*").union(
        pt.regime_rules(chronic, storm).select(F.lit("chronic").alias("regime"), "*"))


def loss_precursors(spark: SparkSession, root: str) -> DataFrame:
    """Vegetation-decline and flooding-rise precursors among land-loss stations."""
    spectra = station_month_spectra(spark, root).select("station_id", "year", "month", "ndvi")
    flood = hydro_station_year(spark, root).select("station_id", "year", F.col("flood_depth_annual_mean").alias("flood_depth"))
    monthly = spectra.join(flood, ["station_id", "year"], "left")
    return pt.loss_precursors(monthly, loss_severity(spark, root))
