"""Calendar parts of instants, in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall(ts: Column) -> Column:
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_wall(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_wall(ts))
