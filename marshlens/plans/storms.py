"""Storm queries: registry, exposure, footprints, scenarios and analogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marshlens.operators import storms as s
from marshlens.plans.common import table
from marshlens.plans.ground import soil_means, station_registry_clean


def storm_registry(spark: SparkSession, root: str) -> DataFrame:
    return s.storm_registry(table(spark, root, "storm_tracks"))


def storm_exposure(spark: SparkSession, root: str) -> DataFrame:
    return s.storm_exposure(station_registry_clean(spark, root), table(spark, root, "storm_tracks"))


def storm_footprint(spark: SparkSession, root: str) -> DataFrame:
    return s.storm_footprint(station_registry_clean(spark, root), table(spark, root, "storm_tracks"))


def storm_scenario(spark: SparkSession, root: str) -> DataFrame:
    return s.storm_scenario(station_registry_clean(spark, root))


def scenario_summary(spark: SparkSession, root: str) -> DataFrame:
    return s.scenario_summary(storm_scenario(spark, root), soil_means(spark, root))


def storm_analogs(spark: SparkSession, root: str) -> DataFrame:
    return s.storm_analogs(table(spark, root, "storm_tracks"))
