"""Column profile of a table: coverage, ranges, distinct counts and class distributions.

The profile is two aggregations over the table, both with map-side partial
aggregation: one single-row aggregate of counts, minima, maxima and means of
every column, and one (column, value) count over the categorical columns,
whose groups are bounded by the categories' domains.  Neither buffers rows
of the table in one task; the results are one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def dataset_profile(df: DataFrame, categorical: list[str], key: str | None = None) -> DataFrame:
    """One row per column of ``df``.

    Columns: ``column``, ``data_type``, ``rows``, ``non_null``, ``coverage``
    (non-null share), ``min_value``, ``max_value``, ``mean_value`` (numeric
    columns only; NaN counts as missing), ``distinct_values`` (categorical
    columns and ``key``) and ``value_counts`` (``value=count`` pairs,
    ``;``-separated, categorical columns only: text values in text order, then
    numbers in numeric order; a missing value is listed as ``NULL``).
    """
    fields = df.schema.fields
    cats = [c for c in categorical if c in df.columns]
    counted = cats + ([key] if key and key in df.columns and key not in cats else [])

    def present(f: T.StructField):
        c = F.col(f"`{f.name}`")
        return c.isNotNull() & ~F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNotNull()

    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(present(f)).alias(f"n{i}"))
        if _is_numeric(f.dataType):
            v = F.when(present(f), F.col(f"`{f.name}`").cast("double"))
            aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.avg(v).alias(f"mu{i}")]
    stats = df.agg(*aggs)

    def entry(i: int, f: T.StructField):
        num = _is_numeric(f.dataType)
        none = F.lit(None).cast("double")
        return F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("rows"),
            F.col(f"n{i}").alias("non_null"),
            F.try_divide(F.col(f"n{i}").cast("double"), F.col("rows")).alias("coverage"),
            (F.col(f"lo{i}") if num else none).alias("min_value"),
            (F.col(f"hi{i}") if num else none).alias("max_value"),
            (F.col(f"mu{i}") if num else none).alias("mean_value"),
            F.lit(i).alias("position"),
        )

    long = stats.select(F.inline(F.array(*[entry(i, f) for i, f in enumerate(fields)])))
    if not counted:
        return long.withColumn("distinct_values", F.lit(None).cast("long")).withColumn(
            "value_counts", F.lit(None).cast("string")).orderBy("position").drop("position")

    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in counted
    ])).alias("p")).groupBy("p.column", "p.value").agg(F.count(F.lit(1)).alias("n"))
    listed = F.col("column").isin(cats)
    per_column = pairs.groupBy("column").agg(
        F.count("value").alias("distinct_values"),
        F.sort_array(F.collect_list(F.when(listed, F.struct(
            F.col("value").try_cast("double").alias("number"),
            F.coalesce(F.col("value"), F.lit("NULL")).alias("value"), F.col("n"))))).alias("vc"),
    ).select(
        "column", "distinct_values",
        F.when(listed, F.array_join(F.transform("vc", lambda e: F.concat(e["value"], F.lit("="), e["n"].cast("string"))),
                                    "; ")).alias("value_counts"),
    )
    return long.join(per_column, "column", "left").orderBy("position").drop("position")
