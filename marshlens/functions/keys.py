"""Station-key expressions.

Raw station identifiers carry plot or sensor suffixes (``CRMS0033-H01``),
padding, or site prefixes whose key spans three dash-separated parts
(``BA-03-07``).  These expressions map raw text onto the registry's keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site prefixes whose station key keeps the first three '-' separated parts.
MULTI_PART_PREFIXES = ["BA", "TE", "BS", "TV", "PO", "ME", "CS", "DCPTE", "BAFS", "AT"]


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def station_key(c: Column) -> Column:
    """Registry key of a raw station identifier; case is kept."""
    parts = F.split(strip_ws(c), "-")
    head = F.element_at(parts, 1)
    return F.when(head.isin(MULTI_PART_PREFIXES), F.array_join(F.slice(parts, 1, 3), "-")).otherwise(head)


def hydro_station(c: Column) -> Column:
    """Station of a hydrologic sensor id: the trimmed text before the first '-'."""
    return strip_ws(F.substring_index(c, "-", 1))


def sensor_type(c: Column) -> Column:
    """Sensor letter of ``-<capital><digits>``; NULL when there is no such part."""
    return F.nullif(F.regexp_extract(c, r"-([A-Z])\d+", 1), F.lit(""))


def core_site_key(c: Column) -> Column:
    """Core-study site key: an integer site becomes ``CRMS`` + at least four digits."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[0-9]+$"), F.format_string("CRMS%04d", s.cast("decimal(38,0)").cast("long"))).otherwise(s)
