"""Text sources, value parsing, projection, raster clip and the column profile."""

import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marshlens.functions import projection
from marshlens.functions.values import depth_interval, old_geoid, safe_numeric
from marshlens.operators.fusion import drop_system_columns
from marshlens.operators.ground import hydro_station_year
from marshlens.operators.profile import dataset_profile
from marshlens.operators.raster import NODATA, raster_clip
from marshlens.sources.files import read_csv, resolve_columns, snake_case, write_table


def test_snake_case():
    assert snake_case("  Station ID ") == "station_id"
    assert snake_case("Bulk Density (g/cm3)") == "bulk_density_g_cm3"
    assert snake_case("Pct_Flooded") == "pct_flooded"


def test_read_csv_resolves_headers_and_fallback(spark):
    folder = tempfile.mkdtemp(prefix="marshlens-csv-")
    path = os.path.join(folder, "soil.csv")
    # Made-up field export: a blank index column, padded and mixed-case headers, unparseable values.
    with open(path, "w") as f:
        f.write(",  Station ID ,Latitude (deg),Bulk Density g/cm3,Notes\n")
        f.write("0,CRMS0001,29.5,1d,ok\n1,CRMS0002,NaN, 0.25 ,x\n2,CRMS0003,-2e1,abc,\n3,CRMS0004,.5,,y\n")
    df = read_csv(spark, [os.path.join(folder, "missing.csv"), path], columns=["station_id", "lat", "bulk_density"],
                  keywords={"lat": ["latitude"], "bulk_density": ["bulk_density"]})
    assert df.columns == ["station_id", "lat", "bulk_density"]
    got = sorted(df.select("station_id", safe_numeric(F.col("lat")).alias("lat"),
                           safe_numeric(F.col("bulk_density")).alias("bd")).collect())
    assert [tuple(r) for r in got] == [("CRMS0001", 29.5, None), ("CRMS0002", None, 0.25),
                                       ("CRMS0003", -20.0, None), ("CRMS0004", 0.5, None)]
    assert read_csv(spark, os.path.join(folder, "absent.csv"), optional=True) is None
    with pytest.raises(FileNotFoundError):
        read_csv(spark, os.path.join(folder, "absent.csv"))


def test_resolve_columns_rename_and_unnamed(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "`_c0` int, `Site Name` string, `Unnamed: 3` double")
    out = resolve_columns(df, rename={"site_name": "station_id"})
    assert out.columns == ["station_id"]


def test_write_table_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="marshlens-sink-")
    df = spark.createDataFrame([("CRMS0001", 2020, 1.5), ("CRMS0002", 2021, None)], "station_id string, year int, v double")
    write_table(df, os.path.join(folder, "p"), partition_by=["year"])
    back = spark.read.parquet(os.path.join(folder, "p")).select("station_id", "year", "v")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    write_table(df, os.path.join(folder, "c"), fmt="csv")
    text = spark.read.option("header", True).csv(os.path.join(folder, "c"))
    assert text.columns == ["station_id", "year", "v"] and text.count() == 2


def test_depth_interval_and_datum(spark):
    df = spark.createDataFrame([("0-2",), ("10-12 cm",), ("5cm",), (None,), ("x",)], "d string")
    top, bottom = depth_interval(F.col("d"))
    first, _ = depth_interval(F.col("d"), ranged=False)
    got = [tuple(r) for r in df.select(top, bottom, first).collect()]
    assert got == [(0.0, 2.0, 0.0), (10.0, 12.0, 10.0), (None, None, 5.0), (None, None, None), (None, None, None)]
    g = spark.createDataFrame([("GEOID99", 2020), ("geoid12b", 2010), (None, 2010), (None, 2015)], "g string, y int")
    assert [r[0] for r in g.select(old_geoid(F.col("g"), F.col("y"))).collect()] == [True, False, True, False]


def test_hydro_datum_option(spark):
    rows = [("CRMS0001-H01", 2020, 5.0, 0.3, 1.0, 3.0, 20.0, 90.0, 90.0, "GEOID99", 1.2),
            ("CRMS0001-H02", 2020, 7.0, 0.5, 1.0, 2.0, 21.0, 90.0, 90.0, "GEOID12B", None)]
    schema = ("station_id string, year int, avg_salinity_ppt double, avg_water_elev_to_marsh_ft double, "
              "min_water_elev_datum_ft double, max_water_elev_datum_ft double, avg_temperature_c double, "
              "pct_salinity_complete double, pct_water_level_complete double, geoid string, "
              "mean_water_elev_navd88_ft double")
    df = spark.createDataFrame(rows, schema)
    plain = hydro_station_year(df)
    assert "water_level_navd88_annual_mean" not in plain.columns
    r = hydro_station_year(df, datum=True).collect()[0]
    assert r["old_geoid_records"] == 1
    assert r["water_level_navd88_annual_mean"] == pytest.approx(1.2)
    assert r["salinity_annual_mean"] == pytest.approx(6.0)


def test_drop_system_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, `b_hydro` int, `system:index` int, `.geo` int")
    assert drop_system_columns(df).columns == ["a"]


def test_albers_origin_and_true_scale_on_standard_parallels():
    x, y = projection.albers_xy(projection.LON_0, projection.LAT_0)
    assert abs(x) < 1e-6 and abs(y) < 1e-6
    e2 = projection.E2
    for lat in (projection.LAT_1, projection.LAT_2):
        # Along a standard parallel the projection keeps length: a short step east equals the parallel's arc.
        d = 1e-4
        xa, ya = projection.albers_xy(-90.0, lat)
        xb, yb = projection.albers_xy(-90.0 + d, lat)
        phi = math.radians(lat)
        arc = projection.A * math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2) * math.radians(d)
        assert math.hypot(xb - xa, yb - ya) == pytest.approx(arc, rel=1e-6)


def test_albers_columns_round_trip(spark):
    pts = [(lon, lat) for lon in (-93.5, -91.0, -88.5, -96.0, -70.0) for lat in (24.0, 28.5, 30.5, 45.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = projection.to_albers(F.col("lon"), F.col("lat"))
    fwd = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lon2, lat2 = projection.from_albers(F.col("x"), F.col("y"))
    for r in fwd.select("lon", "lat", "x", "y", lon2.alias("lon2"), lat2.alias("lat2")).collect():
        px, py = projection.albers_xy(r["lon"], r["lat"])
        assert r["x"] == pytest.approx(px, abs=1e-6) and r["y"] == pytest.approx(py, abs=1e-6)
        assert r["lon2"] == pytest.approx(r["lon"], abs=1e-9)
        assert r["lat2"] == pytest.approx(r["lat"], abs=1e-8)


def test_raster_clip_matches_brute_force(spark):
    box = {"lon_min": -92.0, "lon_max": -90.0, "lat_min": 29.0, "lat_max": 30.0}
    cells, cells_xy = [], []
    for i in range(40):
        for j in range(30):
            lon, lat = -93.0 + i * 0.1, 28.5 + j * 0.1
            v = [NODATA, float("nan"), 0.0, -1.5, 2.5][(i + j) % 5]
            cells.append((lon, lat, v))
            cells_xy.append((*projection.albers_xy(lon, lat), v))
    got = raster_clip(spark.createDataFrame(cells, "lon double, lat double, v double"), box, "v").collect()
    want = [(lon, lat, v) for lon, lat, v in cells
            if box["lon_min"] <= lon <= box["lon_max"] and box["lat_min"] <= lat <= box["lat_max"]
            and v == v and v != NODATA]
    assert sorted(tuple(r) for r in got) == sorted(want)
    env = projection.albers_box(box)
    got = raster_clip(spark.createDataFrame(cells_xy, "x double, y double, v double"), box, "v",
                      crs="EPSG:5070", positive_only=True).collect()
    want = [(x, y, v) for x, y, v in cells_xy
            if env["x_min"] <= x <= env["x_max"] and env["y_min"] <= y <= env["y_max"] and v == v and v > 0]
    assert len(got) == len(want) > 0
    assert all(-92.2 < r["lon"] < -89.8 and 28.9 < r["lat"] < 30.1 and r["v"] > 0 for r in got)


def test_dataset_profile_matches_pandas(spark):
    rows = [("S1", 2020, "Fresh", 1.0), ("S1", 2020, "Fresh", 1.0), ("S2", 2021, None, float("nan")),
            ("S3", 2021, "Saline", None), ("S3", 2019, "Fresh", -4.0), ("s3", 2019, "fresh", 10.0)]
    df = spark.createDataFrame(rows, "station_id string, year int, marsh_type string, x double")
    got = {r["column"]: r for r in dataset_profile(df, ["marsh_type", "year"], key="station_id").collect()}
    pdf = pd.DataFrame(rows, columns=["station_id", "year", "marsh_type", "x"])
    assert list(got) == ["station_id", "year", "marsh_type", "x"]
    for c in pdf.columns:
        assert got[c]["rows"] == len(pdf)
        assert got[c]["non_null"] == pdf[c].notna().sum()
    assert got["x"]["min_value"] == pdf["x"].min() and got["x"]["max_value"] == pdf["x"].max()
    assert got["x"]["mean_value"] == pytest.approx(pdf["x"].mean())
    assert got["station_id"]["distinct_values"] == pdf["station_id"].nunique()
    assert got["station_id"]["value_counts"] is None
    assert got["marsh_type"]["distinct_values"] == pdf["marsh_type"].nunique()
    assert got["marsh_type"]["value_counts"] == "Fresh=3; NULL=1; Saline=1; fresh=1"
    assert got["year"]["value_counts"] == "2019=2; 2020=2; 2021=2"


def test_dataset_profile_of_fused_table_matches_pandas(spark):
    from tests.conftest import data_dir
    from marshlens.plans import models

    root = data_dir("sf0.01")
    fused = models.fused_dataset_build(spark, root)
    got = {r["column"]: r for r in models.dataset_profile(spark, root).collect()}
    pdf = fused.toPandas()
    assert list(got) == list(pdf.columns)
    for c in pdf.columns:
        col = pdf[c]
        assert got[c]["rows"] == len(pdf)
        assert got[c]["non_null"] == int(col.notna().sum()), c
        if got[c]["mean_value"] is not None:
            num = pd.to_numeric(col, errors="coerce").astype(float)
            assert got[c]["min_value"] == pytest.approx(num.min())
            assert got[c]["max_value"] == pytest.approx(num.max())
            assert got[c]["mean_value"] == pytest.approx(num.mean())
    assert got["station_id"]["distinct_values"] == pdf["station_id"].nunique()
    for c in models.PROFILE_CATEGORIES:
        if c not in pdf.columns:
            continue
        counts = pdf[c].astype(object).where(pdf[c].notna(), None).value_counts(dropna=False)
        listed = dict(kv.split("=") for kv in got[c]["value_counts"].split("; "))
        assert sum(int(v) for v in listed.values()) == len(pdf)
        assert len(listed) == len(counts)
        assert got[c]["distinct_values"] == pdf[c].nunique()


def test_outlier_fence_keeps_nulls_on_request(spark):
    from marshlens.operators.ground import accretion_outliers_removed

    rows = [("A", 1.0), ("B", 2.0), ("C", 3.0), ("D", 4.0), ("E", 100.0), ("F", None)]
    df = spark.createDataFrame(rows, "station_id string, accretion_median double")
    assert sorted(r[0] for r in accretion_outliers_removed(df).collect()) == ["A", "B", "C", "D"]
    assert sorted(r[0] for r in accretion_outliers_removed(df, keep_nulls=True).collect()) == ["A", "B", "C", "D", "F"]


def test_diagonal_folds_mix_both_axes(spark):
    from marshlens.operators.ground import spatial_folds

    rows = [(f"S{i}{j}", 29.0 + i, -92.0 + j) for i in range(5) for j in range(5)]
    df = spark.createDataFrame(rows, "station_id string, lat double, lon double")
    strips = {r["station_id"]: r["fold"] for r in spatial_folds(df).collect()}
    mixed = {r["station_id"]: r for r in spatial_folds(df, diagonal=True).collect()}
    assert all(strips[f"S{i}{j}"] == strips[f"S0{j}"] for i in range(5) for j in range(5))
    assert all(r["fold"] == (r["lat_bin"] + r["lon_bin"]) % 5 for r in mixed.values())
    assert len({mixed[f"S{i}0"]["fold"] for i in range(5)}) == 5
