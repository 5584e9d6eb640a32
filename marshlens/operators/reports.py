"""Report tables behind the dashboard: KPIs, rankings, distributions and map layers.

Every figure is a DataFrame over the full scored tables (never a sample).
Global statistics are one-row aggregates attached as scalar subqueries;
rankings use ``orderBy().limit()``, which Spark runs as a per-partition top-k
followed by a merge (no full sort, no single-partition window).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshlens.operators.quantiles import exact_quantiles


def carbon_by_marsh(carbon: DataFrame, latest: DataFrame) -> DataFrame:
    """Stations and mean validated carbon per marsh type (NULL type is its own group)."""
    return carbon.join(latest.select("station_id", "marsh_type"), "station_id", "inner").groupBy("marsh_type").agg(
        F.count(F.lit(1)).alias("stations"), F.avg("carbon_stock_validated").alias("mean_carbon")
    )


def ramp_color(x: Column, lo: Column, hi: Column) -> Column:
    """Blue-green ramp: '#rrggbb' of x scaled into [lo, hi]."""
    n = F.least(F.greatest((x - lo) / (hi - lo + F.lit(1e-9)), F.lit(0.0)), F.lit(1.0))
    red = F.floor(20 + 10 * (1 - n)).cast("int")
    green = F.floor(80 + 120 * n).cast("int")
    blue = F.floor(160 + 90 * n).cast("int")
    return F.format_string("#%02x%02x%02x", red, green, blue)


def carbon_color_layer(carbon: DataFrame, stations: DataFrame) -> DataFrame:
    """Map colour of each located station's validated carbon."""
    rows = carbon.filter(F.col("carbon_stock_validated").isNotNull()).join(
        stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("station_id", "lat", "lon"),
        "station_id", "inner",
    ).select("station_id", "lat", "lon", F.col("carbon_stock_validated").alias("carbon"))
    rng = rows.agg(F.struct(F.min("carbon").alias("lo"), F.max("carbon").alias("hi"))).scalar()
    return rows.withColumn("color", ramp_color(F.col("carbon"), rng.getField("lo"), rng.getField("hi")))


def ndvi_distribution(cells: DataFrame) -> DataFrame:
    """Quartiles and 1.5 IQR whiskers of NDVI per marsh type (``cells``: marsh_type, ndvi)."""
    valid = cells.filter(F.col("ndvi").isNotNull()).select("marsh_type", "ndvi")
    q = exact_quantiles(valid, ["marsh_type"], "ndvi", [0.25, 0.5, 0.75]).select(
        "marsh_type", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("marsh_type", (F.col("q1") - 1.5 * iqr).alias("lf"), (F.col("q3") + 1.5 * iqr).alias("uf"))
    whiskers = valid.join(F.broadcast(fences), ["marsh_type"]).groupBy("marsh_type").agg(
        F.min(F.when(F.col("ndvi") >= F.col("lf"), F.col("ndvi"))).alias("lower_whisker"),
        F.max(F.when(F.col("ndvi") <= F.col("uf"), F.col("ndvi"))).alias("upper_whisker"),
    )
    return q.join(whiskers, ["marsh_type"], "left").select(
        "marsh_type", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n"
    )


# --------------------------------------------------------------------------- stations

HIGH_RISK = 0.6


def station_filter(stations: DataFrame, marsh_types: list[str], basins: list[str] | None = None,
                   min_probability: float = 0.0) -> DataFrame:
    """Stations of the given marsh types and basins (empty basin list: all) with p >= the minimum."""
    out = stations.filter(F.col("marsh_type").isin(marsh_types) & (F.col("loss_probability") >= min_probability))
    if basins:
        out = out.filter(F.col("basin").isin(basins))
    return out


def basin_risk_share(stations: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    return stations.filter(F.col("basin").isNotNull()).groupBy("basin").agg(
        F.count_if(F.col("loss_probability") > threshold).alias("high_risk"),
        F.count("loss_probability").alias("scored"),
    ).withColumn("high_risk_share", F.try_divide(F.col("high_risk"), F.col("scored")))


def basin_summary(stations: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    return stations.filter(F.col("basin").isNotNull()).groupBy("basin").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("loss_probability") > threshold).alias("high_risk_stations"),
        F.avg("loss_probability").alias("mean_loss_probability"),
        F.avg("carbon_stock_validated").alias("mean_carbon"),
        F.coalesce(F.sum("carbon_stock_validated"), F.lit(0.0)).alias("total_carbon"),
        F.avg("NDVI").alias("mean_ndvi"),
    ).orderBy(F.col("mean_loss_probability").desc_nulls_last(), "basin")


def key_findings(stations: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    """High-risk share, and the basin and marsh type with the highest mean risk (ties: first name)."""
    def top(col: str):
        per = stations.filter(F.col(col).isNotNull() & F.col("loss_probability").isNotNull()).groupBy(col).agg(
            F.avg("loss_probability").alias("m")
        )
        return per.agg(F.min(F.struct((-F.col("m")).alias("k"), F.col(col).alias("v"))).alias("t")).scalar()

    share = F.try_divide(F.count_if(F.col("loss_probability") > threshold), F.count("loss_probability"))
    return stations.agg(share.alias("high_risk_share"), F.count(F.lit(1)).alias("stations")).select(
        "high_risk_share", "stations",
        top("basin").getField("v").alias("riskiest_basin"), (-top("basin").getField("k")).alias("riskiest_basin_mean"),
        top("marsh_type").getField("v").alias("riskiest_marsh_type"),
        (-top("marsh_type").getField("k")).alias("riskiest_marsh_type_mean"),
    )


def risk_histogram(scores: DataFrame, col: str = "loss_probability", bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal bins on [0, 1] (the top edge belongs to the last bin)."""
    b = F.least(F.floor(F.col(col) * bins), F.lit(bins - 1)).cast("int")
    return scores.filter(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count")).select(
        "bin", (F.col("bin") / F.lit(bins)).alias("bin_lower"), ((F.col("bin") + 1) / F.lit(bins)).alias("bin_upper"), "count"
    )


def station_kpis(stations: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    high = F.col("loss_probability") > threshold
    return stations.agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(high).alias("high_risk_stations"),
        F.avg("carbon_stock_validated").alias("mean_carbon"),
        F.coalesce(F.sum(F.when(high, F.col("carbon_stock_validated"))), F.lit(0.0)).alias("carbon_at_risk"),
        F.coalesce(F.sum("ever_lost_land"), F.lit(0)).alias("stations_ever_lost_land"),
    )


def station_priorities(stations: DataFrame, k: int = 50) -> DataFrame:
    score = F.col("loss_probability") * F.col("carbon_stock_validated")
    return stations.withColumn("priority_score", score).orderBy(
        F.col("priority_score").desc_nulls_last(), "station_id"
    ).limit(k)


def verification_queue(stations: DataFrame, min_probability: float = 0.5, max_ndvi: float = 0.4) -> DataFrame:
    return stations.filter((F.col("loss_probability") > min_probability) & (F.col("NDVI") < max_ndvi)).orderBy(
        F.col("loss_probability").desc(), "station_id"
    )


def storm_impact_summary(footprint: DataFrame, stations: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    """Per historical storm: stations hit, mean risk, high-risk count, their carbon and marsh-type counts."""
    rows = footprint.join(stations, "station_id", "left")
    return rows.groupBy("name", "year").agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg("loss_probability").alias("mean_loss_probability"),
        F.count_if(F.col("loss_probability") > threshold).alias("high_risk_stations"),
        F.coalesce(F.sum("carbon_stock_validated"), F.lit(0.0)).alias("carbon"),
        *[F.count_if(F.col("marsh_type") == t).alias(f"n_{t.lower()}") for t in ["Fresh", "Intermediate", "Brackish", "Saline"]],
    )


# --------------------------------------------------------------------------- grid cells (parcels)

# Coastal box of the sampling stage and display box of the map stage, both inclusive.
COASTAL_BOX = {"lon": (-93.5, -88.8), "lat": (28.9, 30.2)}
DISPLAY_BOX = {"lon": (-93.8, -88.8), "lat": (28.9, 30.0)}
# One cell is 1 ha; carbon (g/cm3 over the surface layer) times 1e4 gives Mg C per hectare.
MG_C_PER_UNIT = 1e4


def parcel_metrics(cells: DataFrame) -> DataFrame:
    """Scored cells with area, carbon and uncertainty in Mg C, and a readable parcel id."""
    pid = F.concat(
        F.bround("lat", 4).cast("string"), F.lit("N_"), F.bround(F.abs(F.col("lon")), 4).cast("string"), F.lit("W")
    )
    return cells.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("loss_probability").isNotNull()).select(
        "*", pid.alias("parcel_id"), F.lit(1.0).alias("area_ha"),
        (F.col("carbon_predicted") * MG_C_PER_UNIT).alias("carbon_MgC"),
        (F.col("carbon_uncertainty") * MG_C_PER_UNIT).alias("uncertainty_MgC"),
    )


def parcel_kpis(parcels: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    high = F.col("loss_probability") > threshold
    n = F.count(F.lit(1))
    return parcels.agg(
        n.alias("parcels"), F.sum("area_ha").alias("hectares"),
        F.coalesce(F.sum("carbon_MgC"), F.lit(0.0)).alias("total_MgC"), F.avg("carbon_MgC").alias("mean_MgC"),
        F.count_if(high).alias("high_risk_parcels"), F.try_divide(F.count_if(high), n).alias("high_risk_share"),
        F.coalesce(F.sum(F.when(high, F.col("area_ha"))), F.lit(0.0)).alias("high_risk_hectares"),
        F.coalesce(F.sum(F.when(high, F.col("carbon_MgC"))), F.lit(0.0)).alias("high_risk_MgC"),
        F.avg("loss_probability").alias("mean_loss_probability"),
    )


def top_risk_parcels(parcels: DataFrame, k: int = 15, threshold: float = HIGH_RISK) -> DataFrame:
    return parcels.filter(F.col("loss_probability") > threshold).orderBy(
        F.col("carbon_MgC").desc_nulls_last(), "parcel_id"
    ).limit(k)


def parcel_priorities(parcels: DataFrame, k: int = 100) -> DataFrame:
    return parcels.withColumn("carbon_at_risk_MgC", F.col("carbon_MgC") * F.col("loss_probability")).orderBy(
        F.col("carbon_at_risk_MgC").desc_nulls_last(), "parcel_id"
    ).limit(k)


def in_box(box: dict) -> Column:
    return F.col("lon").between(*box["lon"]) & F.col("lat").between(*box["lat"])


def coastal_pixels(cells: DataFrame) -> DataFrame:
    return cells.filter(
        in_box(COASTAL_BOX) & F.col("marsh_type").isin("Fresh", "Intermediate", "Brackish", "Saline")
        & F.col("loss_probability").isNotNull() & F.col("carbon_predicted").isNotNull()
    )


def _seeded_rank_limit(df: DataFrame, band: Column, k: int, seed: int, key: list[str]) -> DataFrame:
    """Up to ``k`` rows per band, the ones with the smallest seeded hash of their key.

    ``row_number() <= k`` is planned as a window group limit if the session's
    ``spark.sql.optimizer.windowGroupLimitThreshold`` is at least k: each partition
    keeps only its k best rows per band before the shuffle, so a band's final
    task sees at most k rows per input partition.
    """
    from pyspark.sql import Window

    order = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key]))
    w = Window.partitionBy("_band").orderBy(order, *key)
    return df.withColumn("_band", band).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def stratified_sample(coastal: DataFrame, k: int = 5000, seed: int = 42) -> DataFrame:
    band = F.when(F.col("loss_probability") <= 0.3, "low").when(F.col("loss_probability") <= 0.6, "moderate").otherwise("high")
    return _seeded_rank_limit(coastal, band, k, seed, ["row", "col"]).withColumnRenamed("_band", "sample_band")


def display_sample(sample: DataFrame, k: int = 1000, seed: int = 7) -> DataFrame:
    from marshlens.functions.classify import DISPLAY_BANDS, risk_band

    shown = sample.filter(in_box(DISPLAY_BOX) & (F.col("carbon_predicted") > 0.01))
    band = risk_band(F.col("loss_probability"), DISPLAY_BANDS, strict=True)
    return _seeded_rank_limit(shown, band, k, seed, ["row", "col"]).withColumnRenamed("_band", "display_level")


def capped_sample(cells: DataFrame, k: int = 100_000, seed: int = 42, threshold: float = HIGH_RISK) -> DataFrame:
    """At most ``k`` high-risk cells in seeded random order (a per-partition top-k, then a merge)."""
    order = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("row").cast("string"), F.col("col").cast("string")))
    return cells.filter(F.col("loss_probability") > threshold).orderBy(order, "row", "col").limit(k)


def geojson_features(cells: DataFrame) -> DataFrame:
    """One GeoJSON Point feature per cell as a JSON string; missing values stay as JSON null."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(F.col("lon"), F.col("lat")).alias("coordinates")).alias("geometry"),
        F.struct(
            "loss_probability", "carbon_predicted", "carbon_uncertainty", "marsh_type", "risk_level", "high_uncertainty"
        ).alias("properties"),
    )
    return cells.select("row", "col", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def prediction_summary(cells: DataFrame) -> DataFrame:
    p = F.col("loss_probability")
    scored = F.count(p)
    return cells.agg(
        F.count(F.lit(1)).alias("cells"), scored.alias("scored_cells"),
        F.avg("carbon_predicted").alias("carbon_mean"), F.min("carbon_predicted").alias("carbon_min"),
        F.max("carbon_predicted").alias("carbon_max"),
        F.count_if(p > 0.6).alias("high_risk_cells"), F.count_if((p > 0.3) & (p <= 0.6)).alias("moderate_risk_cells"),
        F.try_divide(F.count_if(p > 0.6), scored).alias("high_risk_share"),
        F.try_divide(F.count_if((p > 0.3) & (p <= 0.6)), scored).alias("moderate_risk_share"),
        F.try_divide(F.count_if(F.col("high_uncertainty")), F.count(F.lit(1))).alias("uncertain_share"),
    )


def unmonitored_summary(gaps: DataFrame) -> DataFrame:
    """Count, distance and carbon statistics and marsh shares of unmonitored high-risk cells."""
    def median(value: str) -> Column:
        return exact_quantiles(gaps, [], value, [0.5]).select("q0").scalar()

    n = F.count(F.lit(1))
    base = gaps.agg(
        n.alias("cells"), F.avg("dist_to_nearest_station_km").alias("mean_distance_km"),
        F.avg("carbon_MgC").alias("mean_MgC"), F.coalesce(F.sum("carbon_MgC"), F.lit(0.0)).alias("total_MgC"),
        F.try_divide(F.count_if(F.col("marsh_type") == "Brackish"), n).alias("brackish_share"),
        F.try_divide(F.count_if(F.col("marsh_type") == "Intermediate"), n).alias("intermediate_share"),
        F.count_if(F.col("loss_probability") == 1.0).alias("certain_loss_cells"),
    )
    return base.filter("cells > 0").select(
        "*", median("dist_to_nearest_station_km").alias("median_distance_km"), median("carbon_MgC").alias("median_MgC"))


def monitoring_gap(stations: DataFrame, parcels: DataFrame, gaps: DataFrame) -> DataFrame:
    """Unmonitored cells per station, unmonitored share of parcel carbon, mean risk on each side."""
    total = parcels.agg(F.coalesce(F.sum("carbon_MgC"), F.lit(0.0))).scalar()
    g = gaps.agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("carbon_MgC"), F.lit(0.0)).alias("c"),
        F.avg("loss_probability").alias("p"),
    )).scalar()
    return stations.agg(F.count(F.lit(1)).alias("stations"), F.avg("loss_probability").alias("monitored_mean_p")).select(
        "stations", g.getField("n").alias("unmonitored_cells"),
        F.coalesce(F.try_divide(g.getField("n"), F.col("stations")), F.lit(0.0)).alias("cells_per_station"),
        F.try_divide(g.getField("c"), total).alias("unmonitored_carbon_share"),
        "monitored_mean_p", g.getField("p").alias("unmonitored_mean_p"),
    )


def marsh_comparison(stations: DataFrame, gaps: DataFrame) -> DataFrame:
    tagged = stations.select(F.lit("Monitored").alias("group"), "marsh_type").unionByName(
        gaps.select(F.lit("Unmonitored").alias("group"), "marsh_type")
    )
    return tagged.groupBy("group", "marsh_type").agg(F.count(F.lit(1)).alias("count"))
