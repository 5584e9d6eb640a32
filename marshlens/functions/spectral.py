"""Spectral index expressions on reflectance scaled to 0..1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel-2 surface reflectance bands carried through the pipeline.
BANDS = ["b2", "b3", "b4", "b5", "b6", "b7", "b8", "b8a", "b11", "b12"]
INDICES = ["ndvi", "ndwi", "evi"]
# Scene classes masked as cloud shadow, cloud (medium, high) and cirrus.
CLOUD_CLASSES = [3, 8, 9, 10]
REFLECTANCE_SCALE = 10000.0


def normalized_difference(a: Column, b: Column) -> Column:
    """(a - b) / (a + b); NULL if an input is NULL or negative, or the sum is 0."""
    ok = a.isNotNull() & b.isNotNull() & (a >= 0) & (b >= 0) & ((a + b) != 0)
    return F.when(ok, (a - b) / (a + b))


def ndvi(b8: Column, b4: Column) -> Column:
    return normalized_difference(b8, b4)


def ndwi(b3: Column, b8: Column) -> Column:
    return normalized_difference(b3, b8)


def evi(b8: Column, b4: Column, b2: Column) -> Column:
    """2.5 (NIR - red) / (NIR + 6 red - 7.5 blue + 1), unclipped."""
    den = b8 + 6 * b4 - 7.5 * b2 + 1
    return F.when(den != 0, 2.5 * (b8 - b4) / den)
