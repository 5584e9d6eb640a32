"""Value parsing and harmonising expressions for text-typed field exports.

All are column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as field exports write it: sign, digits, fraction, exponent.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def safe_numeric(c: Column) -> Column:
    """The number a text holds, NULL when it is not a plain number.

    Spark's cast alone accepts forms such as ``1d`` or ``NaN``; the pattern
    guard keeps only decimal text, so anything unparseable becomes missing.
    """
    s = c.cast("string")
    return F.when(s.rlike(NUMBER_PATTERN), F.trim(s).try_cast("double"))


def depth_interval(c: Column, ranged: bool = True) -> tuple[Column, Column]:
    """(top, bottom) depth in cm of a depth label.

    Core increments are written ``<top>-<bottom>`` (``0-2``); with
    ``ranged=False`` the label's first run of digits is the top and the bottom
    is NULL (labels such as ``0 cm`` or ``10cm+``).
    """
    if ranged:
        top = F.nullif(F.regexp_extract(c, r"(\d+)-(\d+)", 1), F.lit("")).try_cast("double")
        bottom = F.nullif(F.regexp_extract(c, r"(\d+)-(\d+)", 2), F.lit("")).try_cast("double")
        return top, bottom
    top = F.nullif(F.regexp_extract(c, r"(\d+)", 1), F.lit("")).try_cast("double")
    return top, F.lit(None).cast("double")


def old_geoid(geoid: Column | None, year: Column) -> Column:
    """True when a water level is tied to the superseded GEOID99 model.

    The label is matched in any case; without a geoid label, years before
    2014 are taken to use it.  NULL labels fall back to the year rule.
    """
    by_year = year < 2014
    if geoid is None:
        return by_year
    return F.coalesce(F.upper(geoid).contains("GEOID99"), by_year)


def harmonized_level(navd88: Column | None, fallback: Column) -> Column:
    """Water level on one datum: the NAVD88 column; a table without that column uses the fallback level."""
    return fallback if navd88 is None else navd88
