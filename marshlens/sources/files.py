"""Delimited-text sources with messy headers, and the table sink.

Field exports arrive as header CSV files whose column names vary between
releases: padded, mixed case, with spaces or units, sometimes with blank
index columns.  ``read_csv`` reads every field as text (no schema inference,
so a large folder is scanned once), drops unnamed columns, normalises the
headers, resolves canonical names by keyword and renames what is present.
Values are cast later with ``functions.values.safe_numeric``.

``write_table`` is the sink every job uses for a result: a whole-table
overwrite as Parquet (default) or header CSV.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Headers Spark or a spreadsheet gives to a blank column: `_c3`, `Unnamed: 0`, or nothing.
UNNAMED = re.compile(r"^(_c\d+|unnamed:?\s*\d*|)$", re.IGNORECASE)


def snake_case(name: str) -> str:
    """Trimmed lower-case header with runs of other characters turned into one underscore."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def resolve_columns(
    df: DataFrame,
    keywords: dict[str, list[str]] | None = None,
    rename: dict[str, str] | None = None,
    snake: bool = True,
) -> DataFrame:
    """Normalise headers, pick canonical columns by keyword, then apply a rename map.

    ``keywords`` maps a canonical name to keywords; the first header (in file
    order) containing any keyword, case-insensitively or once both are
    snake-cased, becomes that column.
    ``rename`` maps present headers to new names; absent ones are ignored.
    Only column names change, so this is a projection with no data movement.
    """
    kept = [c for c in df.columns if not UNNAMED.match(c.strip())]
    norm = {c: (snake_case(c) if snake else c.strip()) for c in kept}
    target = dict(norm)
    for canonical, words in (keywords or {}).items():
        if canonical in target.values():
            continue
        for c in kept:
            if any(w.lower() in c.lower() or snake_case(w) in norm[c] for w in words):
                target[c] = canonical
                break
    for old, new in (rename or {}).items():
        for c in kept:
            if target[c] == old:
                target[c] = new
    return df.select(*[df[f"`{c}`"].alias(target[c]) for c in kept])


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    columns: list[str] | None = None,
    keywords: dict[str, list[str]] | None = None,
    rename: dict[str, str] | None = None,
    optional: bool = False,
) -> DataFrame | None:
    """A header CSV source read from the first of ``paths`` that exists.

    Every value is a string.  ``columns`` keeps the listed canonical columns
    that are present (in that order).  With ``optional``, a source missing
    everywhere returns None instead of raising, so callers can skip it.
    """
    candidates = [paths] if isinstance(paths, str) else list(paths)
    last: Exception | None = None
    for path in candidates:
        try:
            df = spark.read.option("header", True).option("inferSchema", False).csv(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            last = exc
            continue
        df = resolve_columns(df, keywords, rename)
        if columns is not None:
            df = df.select(*[c for c in columns if c in df.columns])
        return df
    if optional:
        return None
    raise FileNotFoundError(f"none of the source paths exists: {candidates}") from last


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with ``df`` (Parquet, or CSV with a header) and return the path.

    Partitioned output (``partition_by``) lets later readers prune folders.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")
    return path
