"""Typed hydrology rows from CSV downloads that are stored as text, one file per row."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Headers of the downloads, compared without case and outer spaces, and the columns that they fill.
HYDRO_COLUMNS = {
    "station_id": "station_id",
    "year": "year",
    "avg_salinity (ppt)": "avg_salinity_ppt",
    "avg_adj_water_elev_to_marsh(ft)": "avg_water_elev_to_marsh_ft",
    "min_adj_water_elev_datum(ft)": "min_water_elev_datum_ft",
    "max_adj_water_elev_datum(ft)": "max_water_elev_datum_ft",
    "avg_temperature (c degc)": "avg_temperature_c",
    "percent_salinity_complete": "pct_salinity_complete",
    "percent_water_level_complete": "pct_water_level_complete",
}
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


#: A carriage return that is no part of a line end.
_LONE_RETURN = re.compile(r"\r(?!\n)")


def csv_fields(content: str) -> Iterator[list[str]]:
    """The fields of each record.  Records end in LF or CRLF; an unclosed quote makes the rest of the text one field."""
    csv.field_size_limit(1 << 31)
    if not _LONE_RETURN.search(content):
        yield from csv.reader(io.StringIO(content, newline=""))
        return
    stand_in = next(chr(k) for k in range(0xE000, 0xF900) if chr(k) not in content)  # the reader would end a record there
    for fields in csv.reader(io.StringIO(_LONE_RETURN.sub(stand_in, content), newline="")):
        yield [field.replace(stand_in, "\r") for field in fields]


def csv_records(files: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Every data record of `files` (export_id, content) as text columns, with the number of fields it lacks or exceeds."""
    names = list(columns.values())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for export_id, content in zip(batch.column("export_id").to_pylist(), batch.column("content").to_pylist()):
                records = (r for r in csv_fields(content or "") if len(r) > 1 or "".join(r).strip())
                header = [h.strip().lower() for h in next(records, [])]
                at = [header.index(h) if h in header else None for h in columns]
                for r in records:
                    rows.append((export_id, len(r) - len(header), *(r[i] if i is not None and i < len(r) else None for i in at)))
            kinds = [pa.int64(), pa.int32(), *[pa.string()] * len(names)]
            columns_of = list(zip(*rows)) or [()] * len(kinds)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns_of, kinds)], names=["export_id", "surplus", *names])

    schema = "export_id long, surplus int, " + ", ".join(f"{n} string" for n in names)
    return files.select(F.col("export_id").cast("long"), "content").mapInArrow(read, schema)


def decimal(text: Column) -> Column:
    """The number that a trimmed text states, or null if it isn't a finite decimal number."""
    value = F.when(F.trim(text).rlike(_NUMBER), F.trim(text).try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def typed_hydrology(files: DataFrame) -> DataFrame:
    """Typed rows of all downloads; `reason` is null for usable ones and says why the others are not."""
    rows = csv_records(files, HYDRO_COLUMNS)
    year = decimal(F.col("year"))
    whole = F.when(year == F.floor(year), year.try_cast("int"))
    reason = (F.when(F.col("surplus") != 0, "another number of fields than the header")
              .when(F.coalesce(F.trim("station_id"), F.lit("")) == "", "no station").when(whole.isNull(), "no year"))
    measures = [decimal(F.col(c)).alias(c) for c in list(HYDRO_COLUMNS.values())[2:]]
    return rows.select("export_id", F.trim("station_id").alias("station_id"), whole.alias("year"), *measures,
                       reason.alias("reason"))
