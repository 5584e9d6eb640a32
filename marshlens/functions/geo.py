"""Distance and grid expressions (lon/lat degrees, EPSG:4326)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.0

# Study box and grids.
STUDY_BOX = {"lon_min": -93.5, "lon_max": -88.5, "lat_min": 28.5, "lat_max": 30.5}
SCENE_GRID = {"lat0": 30.5, "lon0": -93.5, "dlat": 2.0 / 6600, "dlon": 5.0 / 16896, "rows": 6600, "cols": 16896}
PRED_GRID = {"lat0": 30.5, "lon0": -93.5, "dlat": 2.0 / 2200, "dlon": 5.0 / 5632, "rows": 2200, "cols": 5632}
STRIP_WIDTH = 256


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return 2 * radius * F.asin(F.sqrt(a))


def planar_deg(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    return F.sqrt(F.pow(lat2 - lat1, 2) + F.pow(lon2 - lon1, 2))


def planar_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    return KM_PER_DEGREE * planar_deg(lat1, lon1, lat2, lon2)


def scene_cell(lat: Column, lon: Column) -> tuple[Column, Column]:
    """(row, col) of the ~30 m scene pixel holding a point."""
    row = F.floor((F.lit(SCENE_GRID["lat0"]) - lat) / F.lit(SCENE_GRID["dlat"])).cast("int")
    col = F.floor((lon - F.lit(SCENE_GRID["lon0"])) / F.lit(SCENE_GRID["dlon"])).cast("int")
    return row, col


def pred_cell_center(row: Column, col: Column) -> tuple[Column, Column]:
    """(lat, lon) of the centre of a 100 m prediction cell."""
    lat = F.lit(PRED_GRID["lat0"]) - (row + 0.5) * F.lit(PRED_GRID["dlat"])
    lon = F.lit(PRED_GRID["lon0"]) + (col + 0.5) * F.lit(PRED_GRID["dlon"])
    return lat, lon


def km_per_degree_lon(max_abs_lat: float) -> float:
    """Smallest east-west km per degree of longitude up to a latitude."""
    return math.pi / 180.0 * EARTH_RADIUS_KM * math.cos(math.radians(min(89.0, max_abs_lat)))
