"""Ground-source queries over a folder of monitoring tables.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marshlens.functions.keys import hydro_station, sensor_type, station_key
from marshlens.operators import ground as g
from marshlens.plans.common import output_dir, table, written
from marshlens.session import cut_lineage
from marshlens.sources.exports import typed_hydrology
from marshlens.sources.files import write_table


def station_registry_clean(spark: SparkSession, root: str) -> DataFrame:
    return g.registry_clean(table(spark, root, "station_registry"))


def station_search(spark: SparkSession, root: str, q: str = "crms00") -> DataFrame:
    return g.station_search(station_registry_clean(spark, root), q)


def spatial_folds(spark: SparkSession, root: str, n_blocks: int = 5) -> DataFrame:
    return g.spatial_folds(station_registry_clean(spark, root), n_blocks)


def marsh_by_year(spark: SparkSession, root: str) -> DataFrame:
    return g.marsh_by_year(table(spark, root, "veg_surveys"))


def latest_marsh(spark: SparkSession, root: str) -> DataFrame:
    return g.latest_marsh(marsh_by_year(spark, root))


def habitat_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stations by habitat group, written as one folder per group; returns the written table."""
    groups = g.habitat_groups(latest_marsh(spark, root))
    path = out or output_dir(spark, "habitat_split")
    return written(groups, path, ["habitat"], "overwrite").select("station_id", "marsh_type", "habitat")


def accretion_summary(spark: SparkSession, root: str) -> DataFrame:
    return g.accretion_summary(table(spark, root, "accretion_plots"))


def accretion_outliers_removed(spark: SparkSession, root: str) -> DataFrame:
    return g.accretion_outliers_removed(accretion_summary(spark, root))


def soil_means(spark: SparkSession, root: str) -> DataFrame:
    return g.soil_means(table(spark, root, "soil_samples"))


def land_loss_events(spark: SparkSession, root: str) -> DataFrame:
    return g.land_loss_events(table(spark, root, "land_water"))


def loss_history(spark: SparkSession, root: str) -> DataFrame:
    return g.loss_history(table(spark, root, "land_water"))


def loss_severity(spark: SparkSession, root: str) -> DataFrame:
    return g.loss_severity(table(spark, root, "land_water"))


def loss_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    return g.loss_severity_counts(loss_severity(spark, root))


def loss_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return g.loss_cohorts(loss_severity(spark, root))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return g.class_weights(loss_severity(spark, root)).select("loss_severity", "n_class", "weight")


def hydro_station_year(spark: SparkSession, root: str) -> DataFrame:
    return g.hydro_station_year(table(spark, root, "hydro_yearly"))


def hydro_station_summary(spark: SparkSession, root: str) -> DataFrame:
    return g.hydro_station_summary(hydro_station_year(spark, root))


def flooded_summary(spark: SparkSession, root: str) -> DataFrame:
    return g.flooded_summary(table(spark, root, "hydro_yearly"))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return g.standardize_features(hydro_station_year(spark, root))


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    hydro = table(spark, root, "hydro_yearly", ["station_id"])
    sources = {
        "veg_surveys": table(spark, root, "veg_surveys", ["station_id"]).select(
            station_key(F.col("station_id")).alias("station_id")
        ),
        "accretion_plots": table(spark, root, "accretion_plots", ["site_id"]).select(
            station_key(F.col("site_id")).alias("station_id")
        ),
        "soil_samples": table(spark, root, "soil_samples", ["site_id"]).select(
            station_key(F.col("site_id")).alias("station_id")
        ),
        "land_water": table(spark, root, "land_water", ["crms_site"]).select(
            station_key(F.col("crms_site")).alias("station_id")
        ),
        "hydro_yearly": hydro.filter(sensor_type(F.col("station_id")) == "H").select(
            hydro_station(F.col("station_id")).alias("station_id")
        ),
    }
    return g.station_coverage(station_registry_clean(spark, root), sources)


def hydro_export_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """CSV downloads of yearly hydrology as a typed table; unusable records are written apart with the reason."""
    rows = cut_lineage(typed_hydrology(table(spark, root, "hydro_exports")))
    path = out or output_dir(spark, "hydro_export_load")
    write_table(rows.filter(F.col("reason").isNotNull()), f"{path}/quarantine")
    good = rows.filter(F.col("reason").isNull()).drop("reason")
    write_table(good, f"{path}/hydrology")
    return spark.read.schema(good.schema).parquet(f"{path}/hydrology")


def elevation_balance(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose water rises faster than their marsh builds up have a balance below zero."""
    return g.elevation_balance(table(spark, root, "hydro_yearly"), accretion_summary(spark, root))


def hydro_download_update(spark: SparkSession, root: str, records: str | None = None, out: str | None = None) -> DataFrame:
    """Station-year hydrology after new downloads were added to the yearly records.

    ``records`` is the folder of records to extend, such as ``<out>/records`` of the last update; by default the table
    hydro_yearly.  The extended records are written to ``<out>/records``, unusable ones to ``<out>/loaded/quarantine``.
    An update with files that were added before adds nothing.
    """
    path = out or output_dir(spark, "hydro_download_update")
    loaded = hydro_export_load(spark, root, f"{path}/loaded").drop("export_id")
    stored = spark.read.parquet(records).drop("is_new") if records else table(spark, root, "hydro_yearly")
    extended = g.with_new_records(stored, loaded)
    extended.write.parquet(f"{path}/records")
    extended = spark.read.schema(extended.schema).parquet(f"{path}/records")
    added = g.hydro_rows(extended.filter("is_new")).groupBy("station_id", "year").agg(F.count("*").alias("new_records"))
    return g.hydro_station_year(extended).join(added, ["station_id", "year"], "left").na.fill(0, ["new_records"])
