"""Satellite scene pixels: cloud mask, indices and monthly median composites.

Scene pixels are the largest table.  Re-delivered rows are removed with a
full-row distinct (partial on the map side, so copies collapse before the
shuffle); composites then group the distinct rows by pixel and month.  When a
job needs only some pixels (stations) or one month, that restriction is
applied to the scan before the shuffle, so the aggregation never sees the rest.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshlens.functions.geo import scene_cell
from marshlens.functions.spectral import BANDS, CLOUD_CLASSES, INDICES, REFLECTANCE_SCALE, evi, ndvi, ndwi
from marshlens.functions.timeparts import utc_month, utc_year

SCENE_COLUMNS = ["scene_id", "tile_id", "sensed_at", "cloudy_pixel_percentage", "row", "col", "scl", *BANDS]


def clear_deliveries(scenes: DataFrame, max_cloud_pct: float = 20.0) -> DataFrame:
    """Rows as delivered, repeats included, of scenes under the cloud threshold whose pixel is not cloud or shadow."""
    return scenes.select(*SCENE_COLUMNS).filter(
        (F.col("cloudy_pixel_percentage") < max_cloud_pct) & ~F.col("scl").isin(CLOUD_CLASSES)
    )


def clear_scene_rows(scenes: DataFrame, max_cloud_pct: float = 20.0) -> DataFrame:
    """Distinct rows of scenes under the cloud threshold whose pixel is not cloud or shadow."""
    return clear_deliveries(scenes, max_cloud_pct).distinct()


def in_years(first_year: int, last_year: int):
    """A range on the raw timestamp (pushed to the scan) covering the calendar years in UTC."""
    start = F.lit(datetime(first_year, 1, 1, tzinfo=timezone.utc))
    end = F.lit(datetime(last_year + 1, 1, 1, tzinfo=timezone.utc))
    return (F.col("sensed_at") >= start) & (F.col("sensed_at") < end)


def with_indices(rows: DataFrame) -> DataFrame:
    """Bands scaled to reflectance, plus NDVI, NDWI and EVI per pixel."""
    scaled = rows.select(
        *[c for c in rows.columns if c not in BANDS],
        *[(F.col(b) / REFLECTANCE_SCALE).alias(b) for b in BANDS],
    )
    return scaled.select(
        "*",
        ndvi(F.col("b8"), F.col("b4")).alias("ndvi"),
        ndwi(F.col("b3"), F.col("b8")).alias("ndwi"),
        evi(F.col("b8"), F.col("b4"), F.col("b2")).alias("evi"),
    )


def cloud_masked_pixels(scenes: DataFrame, max_cloud_pct: float = 20.0) -> DataFrame:
    masked = with_indices(clear_scene_rows(scenes, max_cloud_pct))
    return masked.select("scene_id", "sensed_at", "row", "col", *BANDS, *INDICES)


def monthly_composite(
    scenes: DataFrame, first_year: int = 2017, last_year: int = 2024, max_cloud_pct: float = 20.0
) -> DataFrame:
    """Median of every band and index per pixel and calendar month (UTC), with the observation count.

    Copies are removed first with a distinct that is partial on the map side,
    so re-delivered rows collapse before any shuffle and never pile up in one
    task; the medians then group the distinct rows by pixel-month, which hold
    at most one observation per scene.  Indices are computed before the median.
    """
    rows = clear_scene_rows(scenes.filter(in_years(first_year, last_year)), max_cloud_pct)
    return pixel_month_medians(
        rows.select("*", utc_year(F.col("sensed_at")).alias("year"), utc_month(F.col("sensed_at")).alias("month")))


def pixel_month_medians(rows: DataFrame) -> DataFrame:
    """Medians and observation count per pixel and month of distinct clear scene rows that carry their year and month.

    A pixel-month's few observations are gathered once and sorted per column, which is much cheaper than a median
    aggregate per column.
    """
    keys, values = ["row", "col", "year", "month"], [*BANDS, *INDICES]
    gathered = with_indices(rows).groupBy(*keys).agg(F.collect_list(F.struct(*values)).alias("seen"))
    ordered = gathered.select(*keys, *[F.sort_array(F.array_compact(F.col("seen")[c])).alias(c) for c in values],
                              F.size("seen").cast("long").alias("n_obs"))
    return ordered.select(*keys, *[_middle(F.col(c)).alias(c) for c in values], "n_obs")


def _middle(ordered: Column) -> Column:
    """Median of a sorted array without nulls; NULL if it is empty."""
    n = F.size(ordered)
    return 0.5 * F.get(ordered, F.floor((n - 1) / 2).cast("int")) + 0.5 * F.get(ordered, F.floor(n / 2).cast("int"))


def tile_month_ndvi_quantiles(scenes: DataFrame, accuracy: int = 10000, max_cloud_pct: float = 20.0) -> DataFrame:
    """Approximate NDVI deciles (10th, 50th, 90th) per tile and month, with the exact count."""
    masked = with_indices(clear_scene_rows(scenes, max_cloud_pct)).filter(F.col("ndvi").isNotNull())
    q = F.percentile_approx("ndvi", [0.1, 0.5, 0.9], accuracy)
    return (
        masked.groupBy(
            "tile_id", utc_year(F.col("sensed_at")).alias("year"), utc_month(F.col("sensed_at")).alias("month")
        )
        .agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
        .select("tile_id", "year", "month", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p90"), "n")
    )


def station_pixels(stations: DataFrame) -> DataFrame:
    """Scene pixel (row, col) of each located station."""
    row, col = scene_cell(F.col("lat"), F.col("lon"))
    return stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "station_id", row.alias("row"), col.alias("col")
    )


def station_month_spectra(scenes: DataFrame, stations: DataFrame) -> DataFrame:
    """Monthly composite values at every station's pixel.

    Scene rows are first restricted to station pixels (a semi-join on the
    pixel), so only those pixels are shuffled and aggregated.
    """
    pix = station_pixels(stations)
    wanted = scenes.join(pix.select("row", "col").distinct(), ["row", "col"], "left_semi")
    comp = monthly_composite(wanted)
    return pix.join(comp, ["row", "col"], "inner").select("station_id", "year", "month", *BANDS, *INDICES)


def composite_for_month(scenes: DataFrame, year: int, month: int) -> DataFrame:
    """Monthly composite of one calendar month; the time range reaches the scan as a pushed filter."""
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    start = F.lit(datetime(year, month, 1, tzinfo=timezone.utc))
    end = F.lit(datetime(ny, nm, 1, tzinfo=timezone.utc))
    window = scenes.filter((F.col("sensed_at") >= start) & (F.col("sensed_at") < end))
    return monthly_composite(window, year, year).filter(F.col("month") == month)
