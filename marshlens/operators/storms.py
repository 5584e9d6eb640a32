"""Storm exposure, footprints and what-if scenarios.

Storm-to-station matching is a radius join.  Instead of a nested loop, storms
are placed in grid cells as wide as the largest impact radius and copied to
the 3 x 3 neighbouring cells; stations join on their own cell and keep pairs
within the storm's own radius.  Scenarios are a fixed four-row dimension and
are attached to each station by exploding a literal array (no join at all).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshlens.functions.geo import haversine_km, km_per_degree_lon
from marshlens.operators.spatial import KM_PER_DEGREE_LAT

# Storm scenarios: name, category, surge range low and high (ft), impact radius (km).
SCENARIOS = [
    ("Tropical Storm", 0.0, 3.0, 8.0, 150),
    ("Category 1-2", 1.5, 8.0, 14.0, 200),
    ("Category 3", 3.0, 12.0, 20.0, 280),
    ("Category 4-5", 4.5, 15.0, 28.0, 350),
]
DEFAULT_LANDFALL = (29.3, -90.3)
NO_POSITION_KM = 999.0


def scenario_array() -> Column:
    return F.array(*[
        F.struct(
            F.lit(n).alias("scenario"), F.lit(c).alias("category"), F.lit(lo).alias("surge_low"),
            F.lit(hi).alias("surge_high"), F.lit(r).alias("radius_km"),
        )
        for n, c, lo, hi, r in SCENARIOS
    ])


def storm_registry(storms: DataFrame) -> DataFrame:
    label = F.when(F.col("category") == 0, F.lit("Tropical Storm")).otherwise(
        F.concat(F.lit("Category "), F.col("category").cast("string"))
    )
    n_basins = F.when(F.col("basins_affected").isNull(), F.lit(0)).otherwise(F.size("basins_affected"))
    return storms.select(
        "name", "year", "category", label.alias("category_label"), "max_surge_ft", "impact_radius_km",
        n_basins.cast("int").alias("n_basins"),
    )


def storm_pairs(stations: DataFrame, storms: DataFrame) -> DataFrame:
    """(storm, station) pairs with the station within the storm's impact radius (haversine km)."""
    located = stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    # One small aggregate gives the widest radius and the highest latitude of storms and stations alike.
    none = F.lit(None).cast("double")
    bounds = (
        storms.select(F.col("impact_radius_km").cast("double").alias("r"), F.abs("landfall_lat").cast("double").alias("a"))
        .unionByName(located.select(none.alias("r"), F.abs("lat").cast("double").alias("a")))
        .agg(F.max("r").alias("r"), F.max("a").alias("a"))
        .first()
    )
    if bounds is None or bounds["r"] is None:
        return located.select(
            F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("year"), "station_id",
            F.lit(None).cast("double").alias("distance_from_landfall_km"),
        ).limit(0)
    radius = float(bounds["r"])
    lat_side = radius / KM_PER_DEGREE_LAT
    abs_lat = float(bounds["a"] or 0.0)
    lon_side = radius / km_per_degree_lon(abs_lat + lat_side)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    storm_cells = (
        storms.select(
            "name", "year", "category", "max_surge_ft", "landfall_lat", "landfall_lon", "impact_radius_km",
            F.floor(F.col("landfall_lat") / lat_side).alias("cy0"), F.floor(F.col("landfall_lon") / lon_side).alias("cx0"),
        )
        .select("*", F.explode(offsets).alias("dy"))
        .select("*", F.explode(offsets).alias("dx"))
        .select("*", (F.col("cy0") + F.col("dy")).alias("cy"), (F.col("cx0") + F.col("dx")).alias("cx"))
        .drop("cy0", "cx0", "dy", "dx")
    )
    station_cells = located.select(
        "station_id", "lat", "lon", F.floor(F.col("lat") / lat_side).alias("cy"), F.floor(F.col("lon") / lon_side).alias("cx")
    )
    d = haversine_km(F.col("landfall_lat"), F.col("landfall_lon"), F.col("lat"), F.col("lon"))
    return (
        station_cells.join(storm_cells, ["cy", "cx"], "inner")
        .withColumn("distance_from_landfall_km", d)
        .filter(F.col("distance_from_landfall_km") <= F.col("impact_radius_km"))
        .drop("cy", "cx")
    )


def storm_footprint(stations: DataFrame, storms: DataFrame) -> DataFrame:
    return storm_pairs(stations, storms).select("name", "year", "station_id", "distance_from_landfall_km")


def storm_exposure(stations: DataFrame, storms: DataFrame) -> DataFrame:
    """Per station: any hit, hit count, strongest category and surge, and the storms by year then name."""
    hits = storm_pairs(stations, storms).groupBy("station_id").agg(
        F.count(F.lit(1)).cast("int").alias("storm_count"),
        F.max("category").alias("max_category_hit"),
        F.max("max_surge_ft").alias("max_surge_experienced_ft"),
        F.array_sort(F.collect_list(F.struct("year", "name"))).alias("hit"),
    )
    joined = stations.select("station_id").join(hits, "station_id", "left")
    names = F.array_join(F.transform("hit", lambda s: F.concat_ws(" ", s["name"], s["year"].cast("string"))), "; ")
    return joined.select(
        "station_id",
        F.col("storm_count").isNotNull().alias("storm_year"),
        F.coalesce("storm_count", F.lit(0)).cast("int").alias("storm_count"),
        F.coalesce("max_category_hit", F.lit(0)).cast("int").alias("max_category_hit"),
        F.coalesce("max_surge_experienced_ft", F.lit(0.0)).cast("double").alias("max_surge_experienced_ft"),
        F.coalesce(names, F.lit("None")).alias("storms_hit_str"),
    )


def storm_scenario(
    stations: DataFrame,
    landfall: tuple[float, float] = DEFAULT_LANDFALL,
    surge_multiplier: float = 1.0,
    base_risk: float = 0.3,
    risk_col: str | None = None,
) -> DataFrame:
    """Every station under every scenario: distance, path, local surge and raised risk.

    ``risk_col`` names a station loss-probability column; without it every
    station starts from ``base_risk``.
    """
    lat0, lon0 = landfall
    d = haversine_km(F.lit(lat0), F.lit(lon0), F.col("lat"), F.col("lon"))
    d = F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit(NO_POSITION_KM)).otherwise(d)
    p = F.coalesce(F.col(risk_col), F.lit(base_risk)) if risk_col else F.lit(base_risk)
    rows = stations.select("station_id", d.alias("distance_km"), p.alias("_p"), F.explode(scenario_array()).alias("s"))
    surge = (F.col("s.surge_low") + F.col("s.surge_high")) / 2 * surge_multiplier
    decay = F.greatest(F.lit(0.0), 1 - F.col("distance_km") / F.col("s.radius_km"))
    p_new = F.least(F.lit(1.0), F.col("_p") + 0.5 * decay * decay * F.least(F.lit(1.0), surge / 20))
    return rows.select(
        F.col("s.scenario").alias("scenario"), "station_id", "distance_km",
        (F.col("distance_km") <= F.col("s.radius_km")).alias("in_path"),
        (surge * decay).alias("local_surge_ft"),
        p_new.alias("p_scenario"),
    )


def scenario_summary(scenario_rows: DataFrame, carbon: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Per scenario: stations in the path, how many turn high-risk, and their soil carbon."""
    high = F.col("p_scenario") > threshold
    return (
        scenario_rows.filter(F.col("in_path"))
        .join(carbon.select("station_id", "carbon_stock"), "station_id", "left")
        .groupBy("scenario")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.count_if(high).alias("high_risk"),
            F.coalesce(F.sum(F.when(high, F.col("carbon_stock"))), F.lit(0.0)).alias("carbon_at_risk"),
        )
    )


def storm_analogs(storms: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` historical storms within one category of each scenario, by year then name."""
    from pyspark.sql import Window

    pairs = storms.select("name", "year", "category", F.explode(scenario_array()).alias("s")).filter(
        F.abs(F.col("category") - F.col("s.category")) <= 1
    )
    return (
        pairs.select(F.col("s.scenario").alias("scenario"), "name", "year", "category")
        .withColumn("rank", F.row_number().over(Window.partitionBy("scenario").orderBy("year", "name")))
        .filter(F.col("rank") <= k)
        .select("scenario", F.col("rank").cast("int").alias("rank"), "name", "year", "category")
    )
