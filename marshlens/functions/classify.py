"""Banding and class-lookup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Land-loss risk bands: (upper bound of LOW, upper bound of MODERATE), both inclusive.
STATION_BANDS = (0.3, 0.6)
PIXEL_BANDS = (0.4, 0.75)
# Display bands use strict upper bounds.
DISPLAY_BANDS = (0.3, 0.6)

# Marsh habitat codes of the core studies.
HABITAT_CODES = {1: "Fresh", 2: "Intermediate", 3: "Brackish", 4: "Saline"}
# Habitat groups that get one carbon model each.
HABITAT_GROUPS = {
    "Fresh": "freshwater_intermediate",
    "Freshwater": "freshwater_intermediate",
    "Intermediate": "freshwater_intermediate",
    "Brackish": "brackish",
    "Saline": "saline",
}
# Land-cover codes: 9, 10, 12 swamp; 11 fresh; 13 brackish; 14 saline; 21 water.
LANDCOVER_CLASSES = {9: "Swamp", 10: "Swamp", 11: "Fresh", 12: "Swamp", 13: "Brackish", 14: "Saline", 21: "Water"}
MARSH_TYPES = ["Fresh", "Intermediate", "Brackish", "Saline"]


def lookup(mapping: dict, c: Column) -> Column:
    """Value of ``c`` in a literal map; NULL when absent."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def risk_band(p: Column, bands: tuple[float, float] = STATION_BANDS, strict: bool = False) -> Column:
    lo, hi = bands
    if strict:
        return F.when(p < lo, "LOW").when(p < hi, "MODERATE").when(p.isNotNull(), "HIGH")
    return F.when(p <= lo, "LOW").when(p <= hi, "MODERATE").when(p.isNotNull(), "HIGH")


def risk_score(p_moderate: Column, p_high: Column, lo: float = 0.02, hi: float = 0.97) -> Column:
    """0.5 P(MODERATE) + P(HIGH), clipped to [lo, hi]; NULL stays NULL."""
    s = 0.5 * p_moderate + p_high
    return F.when(s.isNotNull(), F.least(F.greatest(s, F.lit(lo)), F.lit(hi)))


def marsh_from_ndvi(ndvi: Column, null_label: str | None = "Brackish") -> Column:
    """Marsh type from NDVI: >= 0.55 Fresh, >= 0.35 Intermediate, >= 0.20 Brackish, else Saline."""
    return (
        F.when(ndvi.isNull(), F.lit(null_label))
        .when(ndvi >= 0.55, "Fresh")
        .when(ndvi >= 0.35, "Intermediate")
        .when(ndvi >= 0.20, "Brackish")
        .otherwise("Saline")
    )


def right_closed_bins(x: Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the right-closed bin holding ``x``; the lowest edge is included; NULL out of range."""
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = (x <= hi) if hi != float("inf") else x.isNotNull()
        cond = cond & ((x >= lo) if i == 0 else (x > lo)) if lo != float("-inf") else cond
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
