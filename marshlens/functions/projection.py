"""Albers equal-area conic projection on the GRS80 ellipsoid (EPSG:5070, NAD83 / CONUS Albers).

Land-cover and carbon rasters are published in EPSG:5070 metres.  ``to_albers``
projects lon/lat columns (or Python floats) into it and ``from_albers`` maps
raster coordinates back to degrees, so cells can be joined with lon/lat
tables.  Both are closed-form column expressions (the inverse latitude uses the
authalic-latitude series and one Newton step), with no per-row Python.  Formulas: Snyder (1987),
Map Projections - A Working Manual, USGS PP 1395, ch. 14 and eq. 3-18.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# EPSG:5070 parameters: GRS80 ellipsoid, standard parallels 29.5 and 45.5 N,
# latitude of origin 23 N, central meridian 96 W, no false easting or northing.
A = 6378137.0
INV_F = 298.257222101
LAT_1, LAT_2, LAT_0, LON_0 = 29.5, 45.5, 23.0, -96.0

_F = 1.0 / INV_F
E2 = 2 * _F - _F * _F
E = math.sqrt(E2)


def _q(phi: float) -> float:
    s = math.sin(phi)
    return (1 - E2) * (s / (1 - E2 * s * s) - (1 / (2 * E)) * math.log((1 - E * s) / (1 + E * s)))


def _m(phi: float) -> float:
    s = math.sin(phi)
    return math.cos(phi) / math.sqrt(1 - E2 * s * s)


_Q1, _Q2, _Q0 = _q(math.radians(LAT_1)), _q(math.radians(LAT_2)), _q(math.radians(LAT_0))
_M1, _M2 = _m(math.radians(LAT_1)), _m(math.radians(LAT_2))
N = (_M1 ** 2 - _M2 ** 2) / (_Q2 - _Q1)
C = _M1 ** 2 + N * _Q1
RHO_0 = A * math.sqrt(C - N * _Q0) / N
# q at the pole, for the authalic latitude of the inverse.
_Q_POLE = 1 - (1 - E2) / (2 * E) * math.log((1 - E) / (1 + E))


def albers_xy(lon: float, lat: float) -> tuple[float, float]:
    """EPSG:5070 (x, y) in metres of one lon/lat point."""
    rho = A * math.sqrt(C - N * _q(math.radians(lat))) / N
    theta = N * math.radians(lon - LON_0)
    return rho * math.sin(theta), RHO_0 - rho * math.cos(theta)


def to_albers(lon: Column, lat: Column) -> tuple[Column, Column]:
    """EPSG:5070 (x, y) columns of lon/lat columns."""
    s = F.sin(F.radians(lat))
    q = (1 - E2) * (s / (1 - E2 * s * s) - F.lit(1 / (2 * E)) * F.log((1 - E * s) / (1 + E * s)))
    rho = F.lit(A / N) * F.sqrt(F.lit(C) - F.lit(N) * q)
    theta = F.lit(N) * F.radians(lon - F.lit(LON_0))
    return rho * F.sin(theta), F.lit(RHO_0) - rho * F.cos(theta)


def from_albers(x: Column, y: Column) -> tuple[Column, Column]:
    """(lon, lat) degree columns of EPSG:5070 coordinates."""
    dy = F.lit(RHO_0) - y
    rho = F.sqrt(x * x + dy * dy)
    theta = F.atan2(x, dy)
    q = (F.lit(C) - rho * rho * F.lit(N * N / (A * A))) / F.lit(N)
    beta = F.asin(q / F.lit(_Q_POLE))
    e4, e6 = E2 * E2, E2 * E2 * E2
    phi = (
        beta
        + F.lit(E2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * F.sin(2 * beta)
        + F.lit(23 * e4 / 360 + 251 * e6 / 3780) * F.sin(4 * beta)
        + F.lit(761 * e6 / 45360) * F.sin(6 * beta)
    )
    # One Newton step on q(phi) = q (Snyder eq. 3-16) removes the series' millimetre error.
    sp = F.sin(phi)
    w = 1 - E2 * sp * sp
    phi = phi + w * w / (2 * F.cos(phi)) * (
        q / F.lit(1 - E2) - sp / w + F.lit(1 / (2 * E)) * F.log((1 - E * sp) / (1 + E * sp))
    )
    return F.lit(LON_0) + F.degrees(theta / F.lit(N)), F.degrees(phi)


def albers_box(box: dict) -> dict:
    """Bounds in EPSG:5070 of a lon/lat box: the envelope of its projected edges.

    The box's edges curve under the projection, so each edge is sampled and the
    envelope of all samples is returned (keys ``x_min x_max y_min y_max``).
    """
    steps = 64
    pts = []
    for i in range(steps + 1):
        t = i / steps
        lon = box["lon_min"] + t * (box["lon_max"] - box["lon_min"])
        lat = box["lat_min"] + t * (box["lat_max"] - box["lat_min"])
        pts += [albers_xy(lon, box["lat_min"]), albers_xy(lon, box["lat_max"]),
                albers_xy(box["lon_min"], lat), albers_xy(box["lon_max"], lat)]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    return {"x_min": min(xs), "x_max": max(xs), "y_min": min(ys), "y_max": max(ys)}
