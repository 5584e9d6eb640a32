"""Streams give the batch answer, survive a restart and never count a row twice."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marshlens.operators import ground, imagery
from marshlens.streaming import composites, jobs, keyed
from tests.conftest import assert_same_rows, data_dir, rows_of_spark


def _land_in_parts(table_file: str, folder: str, parts: int, order_by: str) -> list[str]:
    """Split a table into files by arrival order; returns the file paths in arrival order."""
    t = pq.read_table(table_file).sort_by(order_by)
    n = t.num_rows
    paths = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="marshlens-stream-")


def test_station_year_stream_equals_batch_across_restart(spark, scratch):
    src = os.path.join(data_dir("odd"), "hydro_yearly.parquet")
    landing = os.path.join(scratch, "landing")
    staging = os.path.join(scratch, "staging")
    os.makedirs(landing)
    os.makedirs(staging)
    parts = _land_in_parts(src, staging, 4, "received_at")
    target, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # First two arrivals, one file per micro-batch.
    for p in parts[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    jobs.stream_station_year(spark, landing, target, ckpt, max_files_per_trigger=1)
    # The rest arrive later; the job restarts from its checkpoint.
    for p in parts[2:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    jobs.stream_station_year(spark, landing, target, ckpt, max_files_per_trigger=1)
    # A run with nothing new changes nothing.
    jobs.stream_station_year(spark, landing, target, ckpt, max_files_per_trigger=1)
    got = jobs.read_station_year(spark, target)
    want = ground.hydro_station_year(spark.read.parquet(src))
    cols = got.columns
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(want.select(*cols), cols))


def test_latest_upsert_is_idempotent(spark, scratch):
    src = os.path.join(data_dir("odd"), "hydro_yearly.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land_in_parts(src, landing, 3, "received_at")
    target, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    jobs.stream_latest_upsert(spark, landing, target, ckpt, max_files_per_trigger=1)
    first = rows_of_spark(jobs.read_latest(spark, target), ["station_id", "year", "received_at"])
    # Re-delivering the same rows as a new file leaves the table unchanged.
    pq.write_table(pq.read_table(src), os.path.join(landing, "again.parquet"))
    jobs.stream_latest_upsert(spark, landing, target, ckpt, max_files_per_trigger=1)
    again = rows_of_spark(jobs.read_latest(spark, target), ["station_id", "year", "received_at"])
    assert first == again
    keys = jobs.read_latest(spark, target).groupBy("station_id", "year").count().filter(F.col("count") > 1)
    assert keys.count() == 0


def test_scene_ingest_quarantines_and_drops_redeliveries(spark, scratch):
    src = os.path.join(data_dir("odd"), "scene_pixels.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    t = pq.read_table(src)
    pq.write_table(t, os.path.join(landing, "a.parquet"))
    base = scratch
    jobs.stream_scene_ingest(spark, landing, f"{base}/table", f"{base}/quar", f"{base}/ckpt")
    n1 = jobs.read_scenes(spark, f"{base}/table").count()
    # The same file delivered again under another name adds nothing.
    pq.write_table(t, os.path.join(landing, "b.parquet"))
    jobs.stream_scene_ingest(spark, landing, f"{base}/table", f"{base}/quar", f"{base}/ckpt")
    assert jobs.read_scenes(spark, f"{base}/table").count() == n1
    raw = spark.read.parquet(src)
    valid = raw.filter(F.col("row").between(0, 6599) & F.col("col").between(0, 16895) & F.col("scl").between(0, 11))
    assert n1 == valid.distinct().count()


def test_composites_follow_deliveries(spark, scratch):
    scenes = spark.read.parquet(os.path.join(data_dir("odd"), "scene_pixels.parquet"))
    landing = os.path.join(scratch, "landing")
    # Rows of one month come in several deliveries, late ones among them.
    parts = scenes.withColumn("part", F.pmod(F.hash("scene_id", "row"), F.lit(3))).persist()
    for part in range(3):
        parts.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landing)
        if part:
            composites.stream_composites(spark, landing, f"{scratch}/job", max_files_per_trigger=1)
    scenes.coalesce(1).write.mode("append").parquet(landing)
    composites.stream_composites(spark, landing, f"{scratch}/job")
    wanted = imagery.monthly_composite(scenes)
    columns = wanted.columns
    assert_same_rows(rows_of_spark(composites.read_composites(spark, f"{scratch}/job").select(*columns), columns),
                     rows_of_spark(wanted, columns))

    written = spark.read.parquet(f"{scratch}/job/composites/batches").groupBy("batch").count().collect()
    written = {r["batch"]: r["count"] for r in written}
    clear = imagery.clear_scene_rows(parts.filter("part = 2").drop("part"))
    months = F.trunc("sensed_at", "month")
    assert written[2] <= clear.select("row", "col", months).distinct().count() < wanted.count()
    assert 3 not in written  # a repeated delivery touches nothing


def test_a_delivery_shuffles_stored_rows_once(spark, scratch, capsys):
    # Made-up pixels of one cloudless scene.
    values = {"scene_id": F.lit("a"), "tile_id": F.lit("t"), "sensed_at": F.lit("2020-06-01 12:00:00").cast("timestamp"),
              "cloudy_pixel_percentage": F.lit(1.0), "row": F.col("id"), "col": F.lit(7), "scl": F.lit(4)}
    scenes = spark.range(20).select(*[values.get(f.name, F.col("id") + 100).cast(f.dataType).alias(f.name)
                                      for f in jobs.SCENE_SCHEMA.fields])
    scenes.coalesce(1).write.parquet(f"{scratch}/landing")
    composites.stream_composites(spark, f"{scratch}/landing", f"{scratch}/job")
    assert composites.read_composites(spark, f"{scratch}/job").count() == 20
    held = spark.read.schema(composites.STORED).parquet(f"{scratch}/job/rows")
    capsys.readouterr()
    composites.touched_composites(held, 0).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    composites.read_composites(spark, f"{scratch}/job").explain()
    assert "Exchange" not in capsys.readouterr().out  # one delivery holds no older versions


def test_current_rows_survive_compaction(spark, scratch):
    table, schema = f"{scratch}/keyed", "key int, value int"
    for batch in range(7):
        rows = spark.createDataFrame([(batch, batch), (0, batch), (100 - batch, 0)], schema).dropDuplicates(["key"])
        rows = rows.withColumn("value", F.when(F.col("key") == 0, batch).otherwise(F.col("value")))
        keyed.add_versions(rows, table, batch, ["key"], compact_every=3)
    assert spark.read.parquet(f"{table}/bases").count() == 2
    found = {tuple(r) for r in keyed.read_current(spark, table, rows.schema, ["key"]).collect()}
    assert found == {(0, 6), *((k, k) for k in range(1, 7)), *((100 - k, 0) for k in range(7))}
    largest = keyed.read_current(spark, table, rows.schema, ["key"], newest=-F.col("value")).filter("key = 0").first()
    assert largest["value"] <= 6
