"""Core-study and field-soil queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marshlens.operators import cores as c
from marshlens.plans.common import output_dir, table, written
from marshlens.plans.ground import soil_means, station_registry_clean


def core_carbon(spark: SparkSession, root: str) -> DataFrame:
    return c.core_carbon(table(spark, root, "core_increments"))


def radionuclide_summary(spark: SparkSession, root: str) -> DataFrame:
    return c.radionuclide_summary(table(spark, root, "core_increments"))


def habitat_changes(spark: SparkSession, root: str) -> DataFrame:
    return c.habitat_changes(table(spark, root, "habitat_history"))


def field_soil_sites(spark: SparkSession, root: str) -> DataFrame:
    return c.field_soil_sites(table(spark, root, "core_increments"), station_registry_clean(spark, root))


def station_carbon(spark: SparkSession, root: str) -> DataFrame:
    return c.station_carbon(soil_means(spark, root), core_carbon(spark, root))


def carbon_label_sets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training and validation carbon labels, written as one folder per label set."""
    labels = c.carbon_label_sets(
        core_carbon(spark, root), radionuclide_summary(spark, root), habitat_changes(spark, root),
        station_registry_clean(spark, root), field_soil_sites(spark, root),
    )
    path = out or output_dir(spark, "carbon_label_sets")
    return written(labels, path, ["label_set"], "overwrite").select(*c.LABEL_COLUMNS)
