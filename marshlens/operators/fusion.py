"""The station master and the fused station-month table.

Every ground source is reduced to one row per station before it is joined
(aggregate before join), so the master is a chain of key-preserving left
joins on ``station_id``; Spark broadcasts the small sides or shuffles once on
the key.  The fused table adds station spectra per month, yearly hydrology by
(station, year) and the land-loss label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marshlens.functions.classify import MARSH_TYPES
from marshlens.session import cut_lineage

LOSS_LABELS = ["LOW", "MODERATE", "HIGH"]
# Rows back (months of record) of the lag features.
LAG_ROWS = (3, 12)


def station_profile(
    registry: DataFrame,
    accretion: DataFrame,
    latest: DataFrame,
    soil: DataFrame,
    history: DataFrame,
    carbon: DataFrame,
    exposure: DataFrame,
    severity: DataFrame,
    fence: DataFrame,
) -> DataFrame:
    """One row per registry station with everything but its hydrology.

    Swamp marsh types are dropped (NULL types stay).  ``accretion_outlier`` marks stations whose accretion median is
    above the upper fence of ``fence`` (the accretion outlier table); models don't learn from them but score them.

    Half of the joins are stored before the rest: in one long chain, a task would sort every source at the same time.
    """
    ground = cut_lineage(
        registry.select("station_id", "lat", "lon", "elevation_m")
        .join(accretion.select("station_id", "accretion_median", "accretion_n"), "station_id", "left")
        .join(latest.select("station_id", "marsh_type", "basin"), "station_id", "left")
        .join(soil.select("station_id", "bulk_density", "percent_organic", "carbon_stock"), "station_id", "left")
    )
    m = (
        ground.join(carbon.select("station_id", "core_carbon_stock", "carbon_stock_validated"), "station_id", "left")
        .join(history, "station_id", "left")
        .join(exposure, "station_id", "left")
        .join(severity.select("station_id", "loss_fraction", "loss_severity"), "station_id", "left")
    )
    m = m.filter(~F.coalesce(F.col("marsh_type").isin("Swamp", "swamp"), F.lit(False)))
    upper = fence.agg(F.max("upper_fence")).scalar()
    return m.withColumn("accretion_outlier", F.coalesce(F.col("accretion_median") > upper, F.lit(False)))


def station_master(profile: DataFrame, hydro_summary: DataFrame, flooded: DataFrame) -> DataFrame:
    """One wide row per registry station: its profile and the medians of its hydrology."""
    return profile.join(hydro_summary.drop("n_years"), "station_id", "left").join(
        flooded.select("station_id", "percent_flooded"), "station_id", "left")


def training_rows(rows: DataFrame) -> DataFrame:
    """Rows that models may learn from: those of stations whose accretion is no outlier."""
    return rows.filter(~F.col("accretion_outlier"))


def fused_dataset(master: DataFrame, spectra: DataFrame, station_year: DataFrame) -> DataFrame:
    """Station-month rows: master INNER JOIN monthly spectra, LEFT JOIN yearly hydrology.

    Yearly hydrology is kept under short names (``salinity``, ``flood_depth``,
    ``tidal_amplitude``, ``water_temp``) beside the station medians.
    """
    yearly = station_year.select(
        "station_id", "year",
        F.col("salinity_annual_mean").alias("salinity"),
        F.col("flood_depth_annual_mean").alias("flood_depth"),
        F.col("tidal_amplitude_annual_mean").alias("tidal_amplitude"),
        F.col("water_temp_annual_mean").alias("water_temp"),
    )
    spec = spectra.select(
        "station_id", "year", "month",
        *[F.col(c).alias(c.upper() if c in ("ndvi", "ndwi", "evi") else c) for c in spectra.columns
          if c not in ("station_id", "year", "month")],
    )
    return drop_system_columns(
        master.join(spec, "station_id", "inner").join(yearly, ["station_id", "year"], "left")
    )


def with_model_features(fused: DataFrame) -> DataFrame:
    """Marsh indicators, lags of 3 and 12 rows per station, and the storm flag as a number.

    Lags are taken of NDVI, and of yearly flood depth and salinity where the
    table has them.  They follow each station's rows in (year, month) order;
    a station's rows are bounded by its months, so the window partitions stay
    small, and all lags share one window (one sort).
    """
    w = Window.partitionBy("station_id").orderBy("year", "month")
    out = fused
    for t in MARSH_TYPES:
        out = out.withColumn(f"marsh_{t}", F.col("marsh_type").eqNullSafe(t).cast("int"))
    lags = [
        F.lag(c, k).over(w).alias(f"{c}_lag{k}")
        for c in ("NDVI", "flood_depth", "salinity") if c in fused.columns for k in LAG_ROWS
    ]
    return out.select("*", *lags).withColumn("storm_flag", F.coalesce(F.col("storm_year").cast("int"), F.lit(0)))


def latest_record(rows: DataFrame) -> DataFrame:
    """The most recent whole row of each station by (year, month), as an aggregate (no window)."""
    cols = [c for c in rows.columns if c != "station_id"]
    return rows.groupBy("station_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("year", "month")).alias("r")
    ).select("station_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def complete_cases(rows: DataFrame, columns: list[str]) -> DataFrame:
    present = [c for c in columns if c in rows.columns]
    cond = F.lit(True)
    for c in present:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return rows.filter(cond)


def drop_system_columns(df: DataFrame) -> DataFrame:
    """Drop export bookkeeping columns: ``*_hydro`` join leftovers, ``system:*`` and ``.geo``."""
    drop = [c for c in df.columns if c.endswith("_hydro") or c.startswith("system:") or c == ".geo"]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])
