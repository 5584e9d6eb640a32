"""Readers for the monitoring tables.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Readers select only
the columns a job needs so that the scan prunes columns, and turn floating NaN
into NULL where a job asks for it (missing is NULL, never NaN).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path pattern a file stream reads for a table, whether that is a folder or a single Parquet file.

    A stream takes a single file only by a pattern; this one matches the table's own name and nothing else.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def nan_to_null(c: Column) -> Column:
    """NULL for NaN, the value otherwise (Spark orders NaN above every number)."""
    return F.when(~F.isnan(c), c)
