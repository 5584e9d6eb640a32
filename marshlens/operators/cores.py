"""Soil-core and field-study jobs: surface carbon, radionuclides, habitat history, labels."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshlens.functions.classify import HABITAT_CODES, lookup
from marshlens.functions.keys import core_site_key, strip_ws
from marshlens.operators.spatial import nearest
from marshlens.sources.tables import nan_to_null

YEAR_COLUMN = re.compile(r"^y(\d{4})$")


def core_carbon(cores: DataFrame, surface_top_cm: float = 10.0) -> DataFrame:
    """Per core site: surface means, carbon stock (mean of per-sample products), modal habitat.

    A site without any surface increment uses all its increments.  Both
    variants are aggregated in the same pass and the right one is picked per
    site, so no join is needed.
    """
    rows = cores.filter(F.col("study") == "core").select(
        core_site_key(F.col("site")).alias("station_id"),
        F.regexp_extract(F.col("depth_increment"), r"(\d+)-(\d+)", 1).try_cast("double").alias("top"),
        nan_to_null(F.col("bulk_density_g_cm3")).alias("bd"),
        nan_to_null(F.col("organic_matter_pct")).alias("om"),
        F.col("habitat_2014").alias("hab"),
    )
    surface = F.coalesce(F.col("top") < surface_top_cm, F.lit(False))
    product = F.col("bd") * F.col("om") / 100

    def both(agg, c: Column, name: str):
        return agg(F.when(surface, c)).alias(f"s_{name}"), agg(c).alias(f"a_{name}")

    per = rows.groupBy("station_id").agg(
        F.count_if(surface).alias("s_n"), F.count(F.lit(1)).alias("a_n"),
        *both(F.avg, F.col("bd"), "bd"), *both(F.avg, F.col("om"), "om"), *both(F.avg, product, "cs"),
        F.mode(F.when(surface, F.col("hab")), True).alias("s_hab"), F.mode(F.col("hab"), True).alias("a_hab"),
    )

    def pick(name: str) -> Column:
        return F.when(F.col("s_n") > 0, F.col(f"s_{name}")).otherwise(F.col(f"a_{name}"))

    return per.select(
        "station_id",
        pick("bd").alias("bulk_density"),
        pick("om").alias("organic_matter"),
        pick("cs").alias("carbon_stock"),
        lookup(HABITAT_CODES, pick("hab")).alias("habitat"),
        pick("n").alias("n_samples"),
    )


def radionuclide_summary(cores: DataFrame) -> DataFrame:
    return (
        cores.filter(F.col("study") == "core")
        .groupBy(core_site_key(F.col("site")).alias("station_id"))
        .agg(
            F.max(nan_to_null(F.col("cs137_bq_kg"))).alias("cs137_max"),
            F.avg(nan_to_null(F.col("pb210_excess_bq_kg"))).alias("pb210_excess_mean"),
        )
    )


def habitat_changes(history: DataFrame) -> DataFrame:
    """Changes between adjacent mapped years (pairs with a NULL ignored) and the last mapped type."""
    years = sorted(
        (int(m.group(1)), c) for c in history.columns if (m := YEAR_COLUMN.match(c)) and 1940 <= int(m.group(1)) <= 2030
    )
    cols = [F.col(c) for _, c in years]
    changes = F.lit(0)
    for a, b in zip(cols, cols[1:]):
        changes = changes + F.when(a.isNotNull() & b.isNotNull() & (a != b), 1).otherwise(0)
    last = lookup(HABITAT_CODES, cols[-1]) if cols else F.lit(None).cast("string")
    return history.select(
        core_site_key(F.col("site")).alias("station_id"), changes.cast("int").alias("n_changes"),
        last.alias("marsh_type_2014"),
    )


def field_soil_sites(cores: DataFrame, stations: DataFrame, max_top_cm: int = 10, max_km: float = 50.0) -> DataFrame:
    """Field sites summarised over surface increments and linked to the nearest station within ``max_km``."""
    rows = cores.filter(F.col("study") == "field").select(
        strip_ws(F.col("site")).alias("site"),
        F.regexp_extract(F.col("depth_increment"), r"(\d+)", 1).try_cast("int").alias("top"),
        nan_to_null(F.col("latitude")).alias("lat"), nan_to_null(F.col("longitude")).alias("lon"),
        nan_to_null(F.col("carbon_density_g_cm3")).alias("cd"),
        nan_to_null(F.col("bulk_density_g_cm3")).alias("bd"),
        nan_to_null(F.col("organic_matter_pct")).alias("om"),
    ).filter(F.col("top") <= max_top_cm)
    has_pos = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    sites = rows.groupBy("site").agg(
        F.avg("cd").alias("carbon_density"), F.avg("bd").alias("bulk_density"), F.avg("om").alias("organic_matter"),
        F.min_by(F.struct("lat", "lon"), F.when(has_pos, F.struct("top", "lat", "lon"))).alias("pos"),
    ).select("site", "carbon_density", "bulk_density", "organic_matter", "pos.lat", "pos.lon")
    located = stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return nearest(
        sites, located.select("station_id", "lat", "lon"), ["site"], ("lat", "lon"), ("lat", "lon"),
        payload=["station_id"], order=["station_id"], metric="haversine_km", max_dist=max_km, dist_col="dist_km",
    )


def station_carbon(soil: DataFrame, core: DataFrame) -> DataFrame:
    """Soil-based carbon stock per station and the core-validated value where a core exists."""
    cc = core.select("station_id", F.col("carbon_stock").alias("core_carbon_stock"))
    return soil.select("station_id", "carbon_stock").join(cc, "station_id", "left").withColumn(
        "carbon_stock_validated", F.coalesce(F.col("core_carbon_stock"), F.col("carbon_stock"))
    )


LABEL_COLUMNS = [
    "station_id", "label_set", "carbon_stock", "bulk_density", "organic_matter", "habitat", "cs137_max",
    "pb210_excess_mean", "n_changes", "marsh_type_2014", "carbon_density", "lat", "lon",
]


def carbon_label_sets(core: DataFrame, radio: DataFrame, changes: DataFrame, stations: DataFrame,
                      field: DataFrame) -> DataFrame:
    """Core-study labels merged by station: CRMS sites train, others and every field site validate."""
    merged = (
        core.drop("n_samples")
        .join(radio, "station_id", "full")
        .join(changes, "station_id", "full")
        .join(stations.select("station_id", "lat", "lon"), "station_id", "left")
        .withColumn("label_set", F.when(F.col("station_id").startswith("CRMS"), "training").otherwise("validation"))
        .withColumn("carbon_density", F.lit(None).cast("double"))
    )
    extra = field.select(
        F.col("site").alias("station_id"), F.lit("validation").alias("label_set"), "lat", "lon", "bulk_density",
        "organic_matter", "carbon_density",
    )
    return merged.select(*LABEL_COLUMNS).unionByName(extra, allowMissingColumns=True).select(*LABEL_COLUMNS)


def site_validation(sites: DataFrame, predicted: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Measured carbon of sites beside the prediction at the nearest station, at most ``max_km`` away.

    sites: site, observed, lat, lon.  predicted: station_id, lat, lon, carbon_predicted, carbon_lower, carbon_upper.
    Repeated sites all stay, so the search runs once per position.
    """
    found = nearest(
        sites.select("lat", "lon").filter("lat is not null and lon is not null").distinct(), predicted, ["lat", "lon"],
        ("lat", "lon"), ("lat", "lon"), payload=["station_id", "carbon_predicted", "carbon_lower", "carbon_upper"],
        order=["station_id"], metric="haversine_km", max_dist=max_km, dist_col="dist_km")
    observed = F.col("observed")
    return sites.join(found, ["lat", "lon"], "left").select(
        "site", "observed", "station_id", "dist_km", "carbon_predicted", "carbon_lower", "carbon_upper",
        (F.col("carbon_predicted") - observed).alias("error"),
        observed.between(F.col("carbon_lower"), F.col("carbon_upper")).alias("covered"))
