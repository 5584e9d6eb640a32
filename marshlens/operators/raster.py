"""Prediction-grid strips <-> one row per cell.

The grid is stored as strips of 256 cells (``row``, ``col0`` and one float
array per band).  Flattening is a row-local ``posexplode``; writing strips back
groups at most 256 cells per strip, so no group is unbounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshlens.functions.geo import STRIP_WIDTH, pred_cell_center
from marshlens.functions.projection import albers_box, from_albers, to_albers

GRID_BANDS = ["ndvi", "ndwi", "evi", "b8", "b11", "b12", "elevation"]
NODATA = -9999.0


def valid_value(c: Column) -> Column:
    """NULL for NaN and for nodata sentinels below -9000."""
    return F.when(~F.isnan(c) & (c >= -9000), c.cast("double"))


def raster_to_pixels(strips: DataFrame, bands: list[str] = GRID_BANDS) -> DataFrame:
    """One row per cell with at least one valid band, with its centre coordinates."""
    present = [b for b in bands if b in strips.columns]
    cells = strips.select(
        "row", "col0", F.posexplode(F.arrays_zip(*[F.col(b).alias(b) for b in present])).alias("i", "v")
    )
    lat, lon = pred_cell_center(F.col("row"), F.col("col"))
    flat = cells.select(
        F.col("row").cast("int").alias("row"),
        (F.col("col0") + F.col("i")).cast("int").alias("col"),
        *[valid_value(F.col("v")[b]).alias(b) for b in present],
    )
    any_valid = F.lit(False)
    for b in present:
        any_valid = any_valid | F.col(b).isNotNull()
    return flat.filter(any_valid).select("row", "col", lat.alias("lat"), lon.alias("lon"), *present)


def wetland_conversion(mosaics: DataFrame) -> DataFrame:
    """Cells that were land (NDWI at most 0) in some year and have been open water whenever seen since.

    A strip's few years meet in one row and are read in order, so cells are only unpacked once they have converted.
    """
    years = mosaics.groupBy("row", "col0").agg(F.array_sort(F.collect_list(F.struct("mosaic_year", "ndwi"))).alias("years"))
    state = "struct<last_land_year: int, conversion_year: int, water_years: bigint>"

    def next_state(cell: Column, ndwi: Column, year: Column) -> Column:
        seen, land = valid_value(ndwi), cell["last_land_year"]
        none = F.lit(None).cast("int")
        as_land = F.struct(year.alias("last_land_year"), none.alias("conversion_year"), F.lit(0).cast("long").alias("water_years"))
        as_water = F.struct(land.alias("last_land_year"), F.coalesce(cell["conversion_year"], year).alias("conversion_year"),
                            (F.coalesce(cell["water_years"], F.lit(0)) + 1).cast("long").alias("water_years"))
        return F.when(seen <= 0, as_land).when((seen > 0) & land.isNotNull(), as_water).otherwise(cell)

    history = F.aggregate("years", F.array().cast(f"array<{state}>"), lambda cells, y: F.zip_with(
        cells, F.coalesce(y["ndwi"], F.array().cast("array<float>")),
        lambda cell, ndwi: next_state(cell, ndwi, y["mosaic_year"].cast("int"))))
    cells = years.select("row", "col0", F.posexplode(history).alias("i", "cell")).filter(F.col("cell.water_years") > 0)
    lat, lon = pred_cell_center(F.col("row"), F.col("col"))
    return cells.select(F.col("row").cast("long"), (F.col("col0") + F.col("i")).cast("long").alias("col"), "cell").select(
        "row", "col", lat.alias("lat"), lon.alias("lon"), "cell.*")


def carbon_map_clip(strips: DataFrame, box: dict, x0: float = 200_000.0, y0: float = 860_000.0,
                    size: float = 100.0) -> DataFrame:
    """Cells of an EPSG:5070 strip map with a value above zero and a centre inside a lon/lat box, edges included.

    Strips wholly outside the box's envelope in metres are dropped before they are unpacked.
    """
    env = albers_box(box)
    y = F.lit(y0) - size * (F.col("row") + 0.5)
    left = F.lit(x0) + size * F.col("col0")
    near = strips.filter(y.between(env["y_min"] - size, env["y_max"] + size) & (left <= env["x_max"] + size)
                         & (left + size * F.size("carbon") >= env["x_min"] - size))
    cells = near.select("row", "col0", F.posexplode("carbon").alias("i", "carbon")).filter(
        F.col("carbon").isNotNull() & ~F.isnan("carbon") & (F.col("carbon") > 0))
    cells = cells.select(F.col("row").cast("int"), (F.col("col0") + F.col("i")).cast("int").alias("col"),
                         F.col("carbon").cast("double"))
    lon, lat = from_albers(F.lit(x0) + size * (F.col("col") + 0.5), y)
    # Unpacked from an array, so that the box filter reads the projected centre instead of projecting it again.
    placed = cells.select("row", "col", "carbon", F.inline(F.array(F.struct(lat.alias("lat"), lon.alias("lon")))))
    return placed.select("row", "col", "lat", "lon", "carbon").filter(
        F.col("lon").between(box["lon_min"], box["lon_max"]) & F.col("lat").between(box["lat_min"], box["lat_max"]))


def carbon_map_agreement(cells: DataFrame, strips: DataFrame, x0: float = 200_000.0, y0: float = 860_000.0,
                         size: float = 100.0) -> DataFrame:
    """Per marsh type, predicted carbon of cells against the EPSG:5070 map value at their centre.

    Cells look up their map strip by row and first column, so the map is joined strip by strip and never unpacked.
    """
    x, y = to_albers(F.col("lon"), F.col("lat"))
    col = F.floor((x - x0) / size)
    placed = cells.select("marsh_type", "carbon_predicted", "carbon_uncertainty",
                          F.inline(F.array(F.struct(F.floor((y0 - y) / size).cast("int").alias("row"), col.cast("int").alias("at")))))
    first = (F.floor(F.col("at") / STRIP_WIDTH) * STRIP_WIDTH).cast("int")
    value = F.get("carbon", F.col("at") - F.col("col0")).cast("double")
    seen = placed.withColumn("col0", first).join(strips, ["row", "col0"]).select(
        "marsh_type", "carbon_predicted", "carbon_uncertainty", value.alias("mapped")).filter(
        ~F.isnan("mapped") & (F.col("mapped") > 0))
    error = F.col("carbon_predicted") - F.col("mapped")
    scored = F.count("carbon_predicted")
    covered = F.avg((F.abs(error) <= 1.96 * F.col("carbon_uncertainty")).cast("double"))
    return seen.groupBy("marsh_type").agg(
        F.count("*").alias("n_cells"), F.avg("mapped").alias("map_mean"), scored.alias("n_scored"),
        F.avg("carbon_predicted").alias("predicted_mean"), F.avg(error).alias("bias"),
        F.sqrt(F.avg(error * error)).alias("rmse"), covered.alias("covered"))


def pixels_to_raster(cells: DataFrame, bands: list[str] = GRID_BANDS, width: int = STRIP_WIDTH) -> DataFrame:
    """Cells, each at most once, back to strips of ``width`` floats per band; missing cells and values are -9999.

    A strip's cells are sorted once, and the gaps between them filled up.
    """
    present = [b for b in bands if b in cells.columns]
    col0 = (F.floor(F.col("col") / width) * width).cast("int")
    cell = F.struct((F.col("col") - col0).cast("int").alias("at"), *[
        F.coalesce(F.col(b), F.lit(NODATA)).cast("float").alias(b) for b in present])
    strips = cells.groupBy(F.col("row").cast("int").alias("row"), col0.alias("col0")).agg(
        F.array_sort(F.collect_list(cell)).alias("cells"))
    ends = F.concat(F.array(F.lit(-1)), F.col("cells.at"))
    gaps = F.zip_with(F.concat("cells.at", F.array(F.lit(width))), ends, lambda at, end: at - end - 1)
    strips = strips.select("row", "col0", "cells", gaps.alias("gaps"))

    def band(b: str) -> Column:
        fill = F.lit(NODATA).cast("float")
        filled = F.zip_with(F.col("gaps"), F.col(f"cells.{b}"), lambda gap, value: F.concat(
            F.array_repeat(fill, gap), F.when(value.isNull(), F.array().cast("array<float>")).otherwise(F.array(value))))
        return F.flatten(filled).alias(b)

    return strips.select("row", "col0", *[band(b) for b in present])


def raster_clip(
    cells: DataFrame,
    box: dict,
    value: str,
    crs: str = "EPSG:4326",
    positive_only: bool = False,
    nodata: float | None = NODATA,
) -> DataFrame:
    """Cells of one band inside a lon/lat box, without nodata, with lon/lat centres.

    ``cells`` holds cell centres as ``lon``/``lat`` (EPSG:4326) or ``x``/``y``
    metres (EPSG:5070).  For EPSG:5070 the box is projected to its envelope in
    metres, cells are cropped to it, and centres are mapped back to degrees, so
    the output always joins with lon/lat tables; the crop is a row filter that
    Parquet statistics can prune.  NaN and ``nodata`` values are dropped; with
    ``positive_only`` only values above zero stay (carbon layers).
    """
    v = F.col(value)
    keep = v.isNotNull() & ~F.isnan(v)
    if nodata is not None:
        keep = keep & (v != F.lit(nodata))
    if positive_only:
        keep = keep & (v > 0)
    if crs == "EPSG:4326":
        inside = F.col("lon").between(box["lon_min"], box["lon_max"]) & F.col("lat").between(
            box["lat_min"], box["lat_max"])
        return cells.filter(inside & keep).select("lon", "lat", v.cast("double").alias(value))
    if crs == "EPSG:5070":
        env = albers_box(box)
        inside = F.col("x").between(env["x_min"], env["x_max"]) & F.col("y").between(env["y_min"], env["y_max"])
        lon, lat = from_albers(F.col("x"), F.col("y"))
        return cells.filter(inside & keep).select(lon.alias("lon"), lat.alias("lat"), v.cast("double").alias(value))
    raise ValueError(f"unsupported raster CRS: {crs}")
