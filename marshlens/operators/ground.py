"""Ground-station sources reduced to stations and station-years.

Every job here aggregates before it joins: a source is reduced to one row per
station (or station-year) with partial aggregation on the map side, so a hot
station key never lands whole in one task.  Windows are used only on
pre-aggregated rows whose count per station is bounded by distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshlens.functions.classify import HABITAT_GROUPS, lookup
from marshlens.functions.keys import hydro_station, sensor_type, station_key, strip_ws
from marshlens.functions.values import harmonized_level, old_geoid
from marshlens.operators.quantiles import exact_quantiles
from marshlens.sources.tables import nan_to_null

PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def _nulls_first_key(c: Column) -> Column:
    """Struct that orders NULL before any value, then by value."""
    return F.struct(c.isNotNull().alias("present"), c.alias("value"))


# --------------------------------------------------------------------------- registry


def registry_clean(registry: DataFrame) -> DataFrame:
    """One row per station key with the preferred listing's coordinates and elevation.

    The kept listing has both coordinates first, then the smallest source file,
    latitude and longitude.  Elevation outside [-10, 10] m (sentinels) is NULL.
    """
    lat, lon = nan_to_null(F.col("latitude")), nan_to_null(F.col("longitude"))
    order = F.struct(
        (lat.isNull() | lon.isNull()).alias("missing"),
        F.col("source_file").alias("source_file"),
        _nulls_last(lat).alias("lat"),
        _nulls_last(lon).alias("lon"),
    )
    elev = nan_to_null(F.col("elevation_m"))
    kept = F.struct(lat.alias("lat"), lon.alias("lon"), F.when(elev.between(-10, 10), elev).alias("elevation_m"))
    return (
        registry.groupBy(station_key(F.col("site_id")).alias("station_id"))
        .agg(F.min_by(kept, order).alias("k"))
        .select("station_id", "k.lat", "k.lon", "k.elevation_m")
    )


def _nulls_last(c: Column) -> Column:
    return F.struct(c.isNull().alias("missing"), c.alias("value"))


def station_search(registry_keys: DataFrame, q: str) -> DataFrame:
    """Exact (case-insensitive) key matches if any, else every literal substring match."""
    text = (q or "").strip().upper()
    if not text:
        return registry_keys.select("station_id", F.lit(None).cast("string").alias("tier")).limit(0)
    keys = registry_keys.select("station_id").distinct()
    up = F.upper(F.col("station_id"))
    exact_count = keys.filter(up == F.lit(text)).agg(F.count(F.lit(1))).scalar()
    exact = up == F.lit(text)
    partial = F.instr(up, F.lit(text)) > 0
    return keys.filter(F.when(exact_count > 0, exact).otherwise(partial)).select(
        "station_id", F.when(exact_count > 0, F.lit("exact")).otherwise(F.lit("partial")).alias("tier")
    )


def spatial_folds(stations: DataFrame, n_blocks: int = 5, diagonal: bool = False) -> DataFrame:
    """Equal-width, right-closed latitude and longitude bins and the fold they give.

    The fold is ``(lat_bin * n + lon_bin) % n``, which reduces to the longitude
    strip; ``diagonal`` uses ``(lat_bin + lon_bin) % n`` so folds mix both axes.
    """
    located = stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    bounds = located.agg(
        F.struct(
            F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
            F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
        )
    ).scalar()

    def bin_of(x: str) -> Column:
        lo, hi = bounds.getField(f"{x}_min"), bounds.getField(f"{x}_max")
        raw = F.ceil(n_blocks * (F.col(x) - lo) / (hi - lo)) - 1
        clipped = F.least(F.greatest(raw, F.lit(0)), F.lit(n_blocks - 1))
        return F.when(hi == lo, F.lit(n_blocks // 2)).otherwise(clipped).cast("int")

    return located.select(
        "station_id", bin_of("lat").alias("lat_bin"), bin_of("lon").alias("lon_bin")
    ).withColumn("fold", F.pmod(F.col("lat_bin") * (1 if diagonal else n_blocks) + F.col("lon_bin"),
                                F.lit(n_blocks)).cast("int"))


# --------------------------------------------------------------------------- vegetation


def marsh_by_year(veg: DataFrame) -> DataFrame:
    """Modal marsh class and basin per station and survey year; swamp surveys dropped."""
    cls = F.col("marsh_class")
    kept = veg.filter(~F.coalesce(F.lower(cls).contains("swamp"), F.lit(False)))
    return kept.groupBy(
        station_key(F.col("station_id")).alias("station_id"), F.col("veg_year").alias("year")
    ).agg(F.mode("marsh_class", True).alias("marsh_type"), F.mode("basin", True).alias("basin"))


def latest_marsh(by_year: DataFrame) -> DataFrame:
    """Latest non-null marsh type and, separately, latest non-null basin per station."""
    def latest(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("year"))).alias(c)

    return by_year.groupBy("station_id").agg(latest("marsh_type"), latest("basin"))


def habitat_groups(latest: DataFrame) -> DataFrame:
    """Stations whose marsh type maps to a habitat-model group."""
    return latest.select(
        "station_id", "marsh_type", lookup(HABITAT_GROUPS, F.col("marsh_type")).alias("habitat")
    ).filter(F.col("habitat").isNotNull())


# --------------------------------------------------------------------------- accretion and soil


def accretion_summary(plots: DataFrame) -> DataFrame:
    """Median and count of long-term accretion per station (short-term only without a long-term column)."""
    value = "fullterm_mm_yr" if "fullterm_mm_yr" in plots.columns else "shortterm_mm_yr"
    x = nan_to_null(F.col(value))
    return plots.groupBy(station_key(F.col("site_id")).alias("station_id")).agg(
        F.median(x).alias("accretion_median"), F.count(x).alias("accretion_n")
    )


def accretion_outliers_removed(summary: DataFrame, k: float = 1.5, keep_nulls: bool = False) -> DataFrame:
    """Stations whose median lies at or below Q3 + k IQR of all station medians.

    Stations without a median fail the test and are dropped, unless ``keep_nulls``.
    """
    quartiles = exact_quantiles(summary, [], "accretion_median", [0.25, 0.75])
    q = quartiles.select(F.struct(F.col("q0").alias("q1"), F.col("q1").alias("q3"))).scalar()
    fence = q.getField("q3") + F.lit(k) * (q.getField("q3") - q.getField("q1"))
    passes = F.col("accretion_median") <= fence
    if keep_nulls:
        passes = passes | F.col("accretion_median").isNull()
    return summary.filter(passes).withColumn("upper_fence", fence)


def soil_means(samples: DataFrame, max_depth_cm: float = 10.0) -> DataFrame:
    """Mean surface bulk density and organic matter per station, and the carbon stock they imply."""
    depth = strip_ws(F.col("depth_cm"))
    surface = samples.filter(depth.rlike(PLAIN_NUMBER) & (depth.try_cast("double") <= max_depth_cm))
    return (
        surface.groupBy(station_key(F.col("site_id")).alias("station_id"))
        .agg(
            F.avg(nan_to_null(F.col("bulk_density_g_cm3"))).alias("bulk_density"),
            F.avg(nan_to_null(F.col("organic_matter_pct"))).alias("percent_organic"),
            F.count(F.lit(1)).alias("n_samples"),
        )
        .withColumn("carbon_stock", F.col("bulk_density") * F.col("percent_organic") / 100)
        .select("station_id", "bulk_density", "percent_organic", "carbon_stock", "n_samples")
    )


# --------------------------------------------------------------------------- land and water


def _land_water_distinct(land_water: DataFrame, jump: float) -> DataFrame:
    """Distinct land/water records per station with their multiplicity and loss flag.

    Repeated records are adjacent in the record order and never raise the
    water share, so the flag is computed once per distinct record (for its
    first copy) and every further copy gets 0.  This bounds the window's
    partition by distinct records, not by raw rows.
    """
    land, water = nan_to_null(F.col("land_acres")), nan_to_null(F.col("water_acres"))
    distinct = land_water.groupBy(
        station_key(F.col("crms_site")).alias("station_id"),
        F.col("map_year"),
        land.alias("land_acres"),
        water.alias("water_acres"),
    ).agg(F.count(F.lit(1)).alias("copies"))
    total = F.col("land_acres") + F.col("water_acres")
    wf = F.when(total != 0, F.col("water_acres") / total)
    from pyspark.sql import Window

    w = Window.partitionBy("station_id").orderBy(
        F.col("map_year"), F.col("land_acres").asc_nulls_first(), F.col("water_acres").asc_nulls_first()
    )
    return (
        distinct.withColumn("water_fraction", wf)
        .withColumn("prev_fraction", F.lag("water_fraction").over(w))
        .withColumn(
            "first_loss",
            F.coalesce((F.col("water_fraction") - F.col("prev_fraction") > jump).cast("int"), F.lit(0)),
        )
    )


def land_loss_events(land_water: DataFrame, jump: float = 0.05) -> DataFrame:
    """Water fraction per record and a flag for a rise above ``jump`` since the previous record."""
    d = _land_water_distinct(land_water, jump)
    return d.select(
        "station_id", "map_year", "land_acres", "water_acres", "water_fraction", "first_loss",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).select(
        "station_id", "map_year", "land_acres", "water_acres", "water_fraction",
        F.when(F.col("copy") == 1, F.col("first_loss")).otherwise(F.lit(0)).alias("land_loss"),
    )


def loss_history(land_water: DataFrame, jump: float = 0.05, recent_from: int = 2015) -> DataFrame:
    """Ever lost land, latest water share, and loss events since ``recent_from`` per station."""
    d = _land_water_distinct(land_water, jump)
    recent = F.col("map_year") >= recent_from
    order = F.struct(
        F.col("map_year"), _nulls_first_key(F.col("land_acres")), _nulls_first_key(F.col("water_acres"))
    )
    recent_rows = F.sum(F.when(recent, F.col("copies")).otherwise(0))
    recent_losses = F.sum(F.when(recent, F.col("first_loss")).otherwise(0))
    return d.groupBy("station_id").agg(
        F.max("first_loss").alias("ever_lost_land"),
        F.max_by(F.col("water_fraction"), F.when(F.col("water_fraction").isNotNull(), order)).alias(
            "water_fraction_latest"
        ),
        (recent_losses > 0).cast("int").alias("recent_land_loss_binary"),
        F.coalesce(F.try_divide(recent_losses.cast("double"), recent_rows), F.lit(0.0)).alias("recent_loss_rate"),
    )


def loss_severity(
    land_water: DataFrame, since: int = 2015, low: float = 0.05, moderate: float = 0.20
) -> DataFrame:
    """Share of land lost between the first and last year since ``since``, and its label."""
    land = nan_to_null(F.col("land_acres")).cast("decimal(38,12)")
    yearly = (
        land_water.filter(F.col("map_year") >= since)
        .groupBy(station_key(F.col("crms_site")).alias("station_id"), F.col("map_year"))
        .agg(F.avg(land).cast("double").alias("land"))
    )
    present = F.when(F.col("land").isNotNull(), F.col("map_year"))
    per = yearly.groupBy("station_id").agg(
        F.min_by("land", present).alias("first"),
        F.max_by("land", present).alias("last"),
        F.count("land").alias("n_years"),
    )
    first, last = F.col("first"), F.col("last")
    frac = (
        F.when(F.col("n_years") < 2, F.lit(0.0))
        .when(first == 0, F.when(last > 0, F.lit(0.0)))
        .otherwise(F.greatest((first - last) / first, F.lit(0.0)))
    )
    label = F.when(F.col("loss_fraction") <= low, "LOW").when(F.col("loss_fraction") <= moderate, "MODERATE").when(
        F.col("loss_fraction").isNotNull(), "HIGH"
    )
    return per.select("station_id", frac.alias("loss_fraction")).withColumn("loss_severity", label)


def loss_severity_counts(severity: DataFrame) -> DataFrame:
    return severity.groupBy("loss_severity").agg(F.count(F.lit(1)).alias("stations"))


def loss_cohorts(severity: DataFrame) -> DataFrame:
    return severity.filter(F.col("loss_severity").isNotNull()).select(
        "station_id", F.when(F.col("loss_severity") == "LOW", "no_loss").otherwise("loss").alias("cohort")
    )


def class_weights(labelled: DataFrame, label: str = "loss_severity") -> DataFrame:
    """Balanced weights n / (k * n_class) over the rows with a label."""
    counts = labelled.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    totals = counts.agg(F.struct(F.sum("n_class").alias("n"), F.count(F.lit(1)).alias("k"))).scalar()
    return counts.withColumn(
        "weight", totals.getField("n").cast("double") / (totals.getField("k") * F.col("n_class"))
    )


# --------------------------------------------------------------------------- hydrology

MM_PER_FOOT = 304.8

HYDRO_MEANS = {
    "salinity_annual_mean": "avg_salinity_ppt",
    "flood_depth_annual_mean": "avg_water_elev_to_marsh_ft",
    "tidal_amplitude_annual_mean": "tidal_amplitude",
    "water_temp_annual_mean": "avg_temperature_c",
}


def complete_hydrology(hydro: DataFrame, min_complete: float = 50.0) -> DataFrame:
    """Rows of hydrologic sensors whose salinity or water level is complete enough, or that don't state either."""
    sal_c, lvl_c = nan_to_null(F.col("pct_salinity_complete")), nan_to_null(F.col("pct_water_level_complete"))
    keep = (sal_c >= min_complete) | (lvl_c >= min_complete) | (sal_c.isNull() & lvl_c.isNull())
    return hydro.filter((sensor_type(F.col("station_id")) == "H") & F.coalesce(keep, F.lit(False)))


def hydro_rows(
    hydro: DataFrame, min_complete: float = 50.0, max_amplitude_ft: float = 10.0, datum: bool = False
) -> DataFrame:
    """Hydrologic-sensor rows with enough completeness, keyed by station, with tidal amplitude.

    With ``datum``, rows also carry ``old_geoid`` (level tied to GEOID99) and
    ``water_level_navd88_ft`` (the NAVD88 level; tables without it use the depth over the marsh).
    """
    amp = F.abs(nan_to_null(F.col("max_water_elev_datum_ft")) - nan_to_null(F.col("min_water_elev_datum_ft")))
    return complete_hydrology(hydro, min_complete).select(
        hydro_station(F.col("station_id")).alias("station_id"),
        F.col("year"),
        nan_to_null(F.col("avg_salinity_ppt")).alias("avg_salinity_ppt"),
        nan_to_null(F.col("avg_water_elev_to_marsh_ft")).alias("avg_water_elev_to_marsh_ft"),
        F.when(amp <= max_amplitude_ft, amp).alias("tidal_amplitude"),
        nan_to_null(F.col("avg_temperature_c")).alias("avg_temperature_c"),
        *(_datum_columns(hydro) if datum else []),
    )


def _datum_columns(hydro: DataFrame) -> list[Column]:
    geoid = F.col("geoid") if "geoid" in hydro.columns else None
    navd = nan_to_null(F.col("mean_water_elev_navd88_ft")) if "mean_water_elev_navd88_ft" in hydro.columns else None
    return [
        old_geoid(geoid, F.col("year")).alias("old_geoid"),
        harmonized_level(navd, nan_to_null(F.col("avg_water_elev_to_marsh_ft"))).alias("water_level_navd88_ft"),
    ]


def hydro_station_year(hydro: DataFrame, datum: bool = False) -> DataFrame:
    """Yearly means of salinity, flood depth, tidal amplitude and water temperature per station.

    With ``datum``, also the yearly mean NAVD88 water level and the number of
    the year's records still tied to GEOID99.
    """
    extra = [F.avg("water_level_navd88_ft").alias("water_level_navd88_annual_mean"),
             F.count_if("old_geoid").alias("old_geoid_records")] if datum else []
    return hydro_rows(hydro, datum=datum).groupBy("station_id", "year").agg(
        *[F.avg(src).alias(name) for name, src in HYDRO_MEANS.items()], *extra
    )


def hydro_station_summary(station_year: DataFrame) -> DataFrame:
    """Per-station median of each yearly mean, and the number of years."""
    return station_year.groupBy("station_id").agg(
        *[F.median(name).alias(name) for name in HYDRO_MEANS], F.count(F.lit(1)).alias("n_years")
    )


def elevation_balance(hydro: DataFrame, accretion: DataFrame) -> DataFrame:
    """Per station, how fast its marsh builds up against how fast its water rises, in mm per year.

    The rise is the least-squares slope of the yearly mean levels on the current datum.  ``old_datum_years`` counts the
    years with a level that was once surveyed on the superseded GEOID99 model.
    """
    level = nan_to_null(F.col("mean_water_elev_navd88_ft"))
    yearly = complete_hydrology(hydro).filter(level.isNotNull()).groupBy(
        station_key(F.col("station_id")).alias("station_id"), "year").agg(
        F.avg(level).alias("level"), F.max(F.coalesce(F.upper("geoid").contains("GEOID99"), F.lit(False))).alias("old"))
    rise = F.when(F.count("*") > 1, F.regr_slope("level", "year") * MM_PER_FOOT)
    stations = yearly.groupBy("station_id").agg(
        F.count("*").alias("n_years"), F.count_if("old").alias("old_datum_years"), rise.alias("water_rise_mm_yr"))
    return stations.join(accretion.select("station_id", "accretion_median"), "station_id", "left").withColumn(
        "balance_mm_yr", F.col("accretion_median") - F.col("water_rise_mm_yr"))


def with_new_records(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Stored hydrology rows and those loaded ones that equal none of them in all columns of ``loaded``, nulls being equal.

    ``is_new`` marks the added rows, each of which is added once.  Stored rows all stay, repeated ones too.
    """
    known = stored.select(F.trim("station_id").alias("station_id"), *[c for c in loaded.columns if c != "station_id"])
    new = loaded.select(*known.columns).subtract(known)
    return stored.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)), allowMissingColumns=True)


def flooded_summary(hydro: DataFrame) -> DataFrame:
    """Median over years of the yearly mean percent of time flooded, from valid records."""
    flooded, complete = nan_to_null(F.col("pct_time_flooded")), nan_to_null(F.col("pct_water_level_complete"))
    valid = flooded.isNotNull() & flooded.between(0, 100) & ((flooded > 0) | F.coalesce(complete > 0, F.lit(False)))
    yearly = (
        hydro.filter(valid)
        .groupBy(station_key(F.col("station_id")).alias("station_id"), F.col("year"))
        .agg(F.avg(flooded).alias("flooded"))
    )
    return yearly.groupBy("station_id").agg(
        F.median("flooded").alias("percent_flooded"), F.count(F.lit(1)).alias("n_years")
    )


def standardize_features(station_year: DataFrame) -> DataFrame:
    """Z-scores of the yearly hydrology means over all station-years (population sd, 0 -> 1)."""
    names = {
        "salinity_annual_mean": "z_salinity",
        "flood_depth_annual_mean": "z_flood_depth",
        "tidal_amplitude_annual_mean": "z_tidal_amplitude",
        "water_temp_annual_mean": "z_water_temp",
    }
    stats = station_year.agg(
        F.struct(
            *[F.avg(c).alias(f"m_{c}") for c in names], *[F.stddev_pop(c).alias(f"s_{c}") for c in names]
        )
    ).scalar()
    zs = []
    for c, z in names.items():
        sd = stats.getField(f"s_{c}")
        sd = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        zs.append(((F.col(c) - stats.getField(f"m_{c}")) / sd).alias(z))
    return station_year.select("station_id", "year", *zs)


# --------------------------------------------------------------------------- coverage


def station_coverage(registry_keys: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per source: distinct station keys, how many are registry keys, how many are not.

    ``sources`` maps a source name to a one-column DataFrame ``station_id`` of
    already-keyed identifiers.
    """
    keyed = None
    for name, df in sources.items():
        part = df.select(F.lit(name).alias("source"), "station_id").filter(F.col("station_id").isNotNull())
        keyed = part if keyed is None else keyed.unionByName(part)
    keyed = keyed.distinct()
    names = registry_keys.sparkSession.createDataFrame([(name,) for name in sources], "source string")
    reg = registry_keys.select("station_id").distinct().withColumn("in_registry", F.lit(True))
    joined = keyed.join(reg, "station_id", "left")
    counts = joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("in_registry").isNotNull()).alias("matched"),
        F.count_if(F.col("in_registry").isNull()).alias("unmatched"),
    )
    return names.join(F.broadcast(counts), "source", "left").na.fill(0)
