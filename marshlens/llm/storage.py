"""Intermediate tables in the cluster's shared folder, so that a lost executor costs no repeated work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marshlens.plans.common import output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once as Parquet and read back with the same columns."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
