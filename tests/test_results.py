"""What queries return: laws over the given tables, and report and update jobs on small hand-made tables."""

import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marshlens.functions.projection import from_albers, to_albers
from marshlens.models import explain, gp, loss_tree
from marshlens.operators import raster, reports, spatial
from marshlens.operators.imagery import station_pixels
from marshlens.operators.quantiles import exact_quantiles
from marshlens.plans import common, ground, imagery, models, raster as grids, reports as plans
from marshlens.sources.exports import typed_hydrology
from marshlens.streaming import jobs, rescore
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.1")


def test_every_cell_is_scored_once(spark, root):
    cells = grids.raster_to_pixels(spark, root).select("row", "col").toPandas()
    loss, carbon = models.pixel_loss(spark, root).toPandas(), models.pixel_carbon(spark, root).toPandas()
    for found in (loss, carbon):
        assert len(found) == len(cells) == len(found.merge(cells, on=["row", "col"]).drop_duplicates(["row", "col"]))
    p = loss.loss_probability
    assert p.dropna().between(0.02, 0.97).all()
    expected = np.where(p.isna(), None, np.where(p <= 0.4, "LOW", np.where(p <= 0.75, "MODERATE", "HIGH")))
    assert [x if isinstance(x, str) else None for x in loss.risk_level] == list(expected)
    assert carbon[carbon.marsh_type == "Unknown"].carbon_predicted.isna().all()
    assert (carbon.carbon_uncertainty.dropna() >= 0).all()


def test_station_scores_agree_with_their_bands(spark, root):
    found = models.loss_model_scores(spark, root).toPandas()
    assert found.station_id.is_unique and set(found.loss_predicted) <= {"LOW", "MODERATE", "HIGH"}
    p = found.loss_probability
    assert list(found.risk_level) == list(np.where(p <= 0.3, "LOW", np.where(p <= 0.6, "MODERATE", "HIGH")))


def test_tile_quantiles_are_within_a_hundredth(spark, root):
    pixels = imagery.cloud_masked_pixels(spark, root).select("scene_id", "sensed_at", "ndvi").toPandas().dropna()
    month = pd.to_datetime(pixels.sensed_at)
    groups = dict(list(pixels.groupby([pixels.scene_id.str.split("_").str[-1], month.dt.year, month.dt.month]).ndvi))
    for r in imagery.tile_month_ndvi_quantiles(spark, root).collect():
        values = np.sort(groups[(r.tile_id, r.year, r.month)].to_numpy())
        assert r.n == len(values)
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            slack = 0.01 * len(values) + 1
            assert np.searchsorted(values, value, "left") - slack <= share * len(values) <= np.searchsorted(
                values, value, "right") + slack


def test_shared_inputs_follow_the_tables(spark, root, tmp_path):
    copy = tmp_path / "tables"
    copy.mkdir()
    shutil.copytree(os.path.join(root, "grid_strips.parquet"), copy / "grid_strips.parquet") if os.path.isdir(
        os.path.join(root, "grid_strips.parquet")) else spark.read.parquet(f"{root}/grid_strips.parquet").filter(
        "row < 2").write.parquet(str(copy / "grid_strips.parquet"))

    def cells():
        return common.materialised(spark, str(copy), "cells-test", ["grid_strips"], lambda: grids.raster_to_pixels(spark, str(copy))).count()

    before = cells()
    spark.read.parquet(f"{root}/grid_strips.parquet").filter("row >= 2").write.mode("append").parquet(
        str(copy / "grid_strips.parquet"))
    assert cells() > before


CELLS = [(0, 0, 29.5, -90.0, "Fresh", 0.7, "MODERATE", 0.03, 0.01, False),
         (0, 1, 29.6, -90.1, "Brackish", 0.9, "HIGH", 0.05, 0.01, True),
         (0, 2, 29.7, -90.2, "Saline", 0.1, "LOW", 0.02, 0.01, False),
         (0, 3, 30.4, -90.3, "Fresh", 0.8, "HIGH", None, None, False),
         (0, 4, 29.8, -90.4, "Unknown", None, None, 0.01, 0.01, False)]


@pytest.fixture
def cells(spark):
    return spark.createDataFrame(CELLS, "row int, col int, lat double, lon double, marsh_type string, loss_probability double, "
                                        "risk_level string, carbon_predicted double, carbon_uncertainty double, high_uncertainty boolean")


def test_export_is_not_capped(spark, cells, monkeypatch, tmp_path):
    monkeypatch.setattr(plans, "scored_cells", lambda spark, root: cells)
    assert reports.capped_sample(cells, k=1).count() == 1
    assert plans.geojson_export(spark, "", str(tmp_path / "out")).count() == 3


def test_samples_and_rankings(cells):
    coastal = reports.coastal_pixels(cells)
    assert sorted(r.col for r in coastal.collect()) == [0, 1, 2]
    assert {r.sample_band: r.col for r in reports.stratified_sample(coastal, k=5).collect()}.keys() == {"high", "low"}
    assert reports.stratified_sample(coastal, k=1).count() == 2
    parcels = reports.parcel_metrics(cells)
    assert [r.col for r in reports.top_risk_parcels(parcels).collect()] == [1, 0, 3]
    assert [r.col for r in reports.parcel_priorities(parcels, k=2).collect()] == [1, 0]
    kpis = reports.parcel_kpis(parcels).first()
    assert (kpis.parcels, kpis.high_risk_parcels) == (4, 3) and kpis.high_risk_MgC == pytest.approx(800)
    summary = reports.prediction_summary(cells).first()
    assert (summary.cells, summary.scored_cells, summary.high_risk_cells) == (5, 4, 3)


def test_unmonitored_summary(cells):
    gaps = reports.parcel_metrics(cells).withColumn("dist_to_nearest_station_km", F.col("col") * 10.0)
    found = reports.unmonitored_summary(gaps)
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()
    row = found.first()
    assert (row.cells, row.median_distance_km, row.median_MgC, row.brackish_share) == (4, 15.0, pytest.approx(300), 0.25)
    assert reports.unmonitored_summary(gaps.limit(0)).count() == 0


def test_station_reports(spark):
    rows = [("a", "Fresh", "X", 0.9, 2.0, 0.3, 1), ("b", "Saline", "X", 0.1, 1.0, 0.6, 0), ("c", None, "Y", None, None, None, None)]
    stations = spark.createDataFrame(rows, "station_id string, marsh_type string, basin string, loss_probability double, "
                                           "carbon_stock_validated double, NDVI double, ever_lost_land int")
    assert {r.basin: r.high_risk_share for r in reports.basin_risk_share(stations).collect()} == {"X": 0.5, "Y": None}
    assert [r.basin for r in reports.basin_summary(stations).collect()] == ["X", "Y"]
    finding = reports.key_findings(stations).first()
    assert (finding.high_risk_share, finding.riskiest_basin, finding.riskiest_marsh_type) == (0.5, "X", "Fresh")
    assert {r.bin: r["count"] for r in reports.risk_histogram(stations).collect()} == {18: 1, 2: 1}
    kpis = reports.station_kpis(stations).first()
    assert (kpis.stations, kpis.high_risk_stations, kpis.carbon_at_risk, kpis.stations_ever_lost_land) == (3, 1, 2.0, 1)
    assert [r.station_id for r in reports.station_priorities(stations).collect()] == ["a", "b", "c"]
    assert [r.station_id for r in reports.verification_queue(stations).collect()] == ["a"]
    assert reports.station_filter(stations, ["Fresh", "Saline"], [], 0.5).count() == 1


@pytest.mark.parametrize("groups", [["g"], []])
def test_quantiles_with_and_without_groups(spark, groups):
    rows = pd.DataFrame({"g": [i % 2 for i in range(101)], "v": [float(i * i % 37) for i in range(101)]})
    found = exact_quantiles(spark.createDataFrame(rows), groups, "v", [0.25, 0.5]).toPandas()
    for r in found.itertuples():
        part = rows[rows.g == r.g].v if groups else rows.v
        assert (r.n, r.q0, r.q1) == (len(part), part.quantile(0.25), part.quantile(0.5))


def test_empty_results_are_tables_without_rows(spark, tmp_path):
    schema = "station_id string, veg_year int, marsh_class string, basin string"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "veg_surveys.parquet"))
    assert ground.habitat_split(spark, str(tmp_path)).count() == 0
    assert jobs.read_scenes(spark, str(tmp_path / "nowhere")).count() == 0


def test_background_is_the_mean_over_all_rows(spark):
    chance = np.random.default_rng(1)
    x = chance.normal(size=(40, 3))
    rows = pd.DataFrame(x, columns=list("abc")).assign(y=x @ [1, 2, 0.5], habitat="h", station_id=[f"s{i}" for i in range(40)])
    table = spark.createDataFrame(rows)
    fitted = gp.fit(table, list("abc"), "y")
    found = explain.coalition_values(table, fitted, explain.background_means(table, fitted)).toPandas()
    for r in found.sample(25, random_state=1).itertuples():
        mixed = x.copy()
        chosen = [i for i in range(3) if r.mask >> i & 1]
        mixed[:, chosen] = x[int(r.station_id[1:]), chosen]
        assert r.value == pytest.approx(fitted["h"].predict(mixed)[0].mean(), abs=1e-6)


def test_map_clip_places_cells_by_the_projection(spark):
    box = {"lon_min": -93.5, "lon_max": -88.5, "lat_min": 28.5, "lat_max": 30.5}
    strips = spark.createDataFrame([(2000, 4096, [0.5, 0.0, -9999.0, float("nan"), 0.25]), (9000, 4096, [1.0]), (2000, 256, [1.0])],
                                   "row int, col0 int, carbon array<float>")
    found = raster.carbon_map_clip(strips, box)
    x, y = to_albers(F.col("lon"), F.col("lat"))
    rows = found.select("row", "col", "carbon", x.alias("x"), y.alias("y")).orderBy("col").collect()
    assert [(r.row, r.col, r.carbon) for r in rows] == [(2000, 4096, 0.5), (2000, 4100, 0.25)]
    for r in rows:
        assert (r.x, r.y) == (pytest.approx(200_000 + 100 * (r.col + 0.5), abs=0.01), pytest.approx(659_950, abs=0.01))


def test_marsh_types_are_refreshed_close_by(spark):
    cells = spark.createDataFrame([(0, 0, 30.0, -90.0, "Fresh"), (0, 1, 30.0, -90.01, "Unknown")],
                                  "row int, col int, lat double, lon double, marsh_type string")
    survey = spark.createDataFrame([(30.0005, -90.0, 14), (30.0005, -90.0, 14), (30.0001, -90.0, 21), (30.002, -90.01, 13)],
                                   "lat double, lon double, ccap_class int")
    rows = [tuple(r) for r in spatial.refresh_marsh_type(cells, survey).orderBy("col").collect()]
    assert rows == [(0, 0, "Fresh", "Saline", pytest.approx(0.0005)), (0, 1, "Unknown", "Unknown", None)]


def test_hydrology_exports(spark):
    text = ('Year , STATION_ID,"avg_salinity (ppt)",note\r\n2019.0, CRMS0001-H01 ,"1,204.5","a, ""b""\r\nc"\r\n\r\n'
            "unknown,X,1,\r\n2020,,1,\r\n2020,X\r\n2021,Y, 1.5e0 ,\r\n2021,Y,<0.1,\r\n2021.5,Y,1,")
    files = spark.createDataFrame([(1, text), (2, ""), (3, None)], "export_id long, content string")
    rows = typed_hydrology(files).collect()
    assert [(r.station_id, r.year, r.avg_salinity_ppt) for r in rows if r.reason is None] == [
        ("CRMS0001-H01", 2019, None), ("Y", 2021, 1.5), ("Y", 2021, None)]
    assert sorted(r.reason for r in rows if r.reason) == [
        "another number of fields than the header", "no station", "no year", "no year"]


def test_unclosed_quotes_and_lone_returns_in_exports(spark):
    text = "Year,STATION_ID,note\r\n2019,A,x\ry\n2020,B,\"" + "z" * 200_000 + "\n2021,C,never closed"
    rows = typed_hydrology(spark.createDataFrame([(1, text)], "export_id long, content string")).collect()
    assert [(r.station_id, r.year, r.reason) for r in rows] == [("A", 2019, None), ("B", 2020, None)]


def test_fallback_scores_cover_every_station_with_spectra(spark, root):
    found = models.fallback_scores(spark, root).toPandas()
    stations = imagery.station_month_spectra(spark, root).select("station_id").distinct().count()
    assert found.station_id.is_unique and len(found) == stations
    assert found.loss_probability.dropna().between(0.02, 0.97).all() and (found.accretion_uncertainty.dropna() >= 0).all()
    assert found.loss_probability.notna().any()


def test_validation_says_which_habitats_it_leaves_out(spark, root):
    found = models.carbon_cross_validation(spark, root).toPandas().set_index("habitat")
    assert set(found.index) == set(models.CARBON_FEATURES)
    assert (found.skipped.isna() == (found.stations >= 10)).all() and (found.folds[found.skipped.notna()] == 0).all()


def test_new_observations_are_scored_without_training(spark, root, tmp_path, monkeypatch):
    tables = tmp_path / "tables"
    for name in ("station_registry", "veg_surveys", "accretion_plots", "soil_samples", "land_water", "hydro_yearly",
                 "core_increments", "storm_tracks"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(str(tables / f"{name}.parquet"))
    scenes, target = spark.read.parquet(f"{root}/scene_pixels.parquet"), str(tables / "scene_pixels.parquet")
    late = F.col("sensed_at") >= "2024-06-01"
    scenes.filter(~late).write.parquet(target)
    first = models.stream_rescore(spark, str(tables), str(tmp_path / "job")).count()
    scenes.filter(late).write.mode("append").parquet(target)

    def no_training(*args, **kwargs):
        raise AssertionError("a saved model must be used")

    monkeypatch.setattr(loss_tree, "fit", no_training)
    monkeypatch.setattr(gp, "fit", no_training)
    found = models.stream_rescore(spark, str(tables), str(tmp_path / "job")).toPandas()
    assert len(found) > first

    tree, feats = loss_tree.load(spark, str(tmp_path / "job" / "loss_model"))
    rows = models._feature_rows(spark, root)
    batch = rescore.score_station_months(rows, tree, feats, gp.load(spark, str(tmp_path / "job" / "carbon_model"))).toPandas()
    both = found.merge(batch, on=["station_id", "year", "month"], suffixes=("", "_batch"))
    assert len(both) == len(found) == len(batch)
    for column in ("loss_probability", "carbon_stock_predicted"):
        assert np.allclose(both[column], both[f"{column}_batch"], equal_nan=True)


def test_cloudy_rows_are_not_kept_for_rescoring(spark, tmp_path):
    stations = spark.createDataFrame([("A", 30.0, -90.0)], "station_id string, lat double, lon double")
    place = station_pixels(stations).first()
    seen = {"clear": (5.0, 4), "clouded scene": (50.0, 4), "cloud on the pixel": (5.0, 9)}  # made up for the test
    rows = [tuple({"scene_id": name, "cloudy_pixel_percentage": share, "scl": scl, "row": place.row, "col": place.col}.get(n)
                  for n in jobs.SCENE_SCHEMA.names) for name, (share, scl) in seen.items()]
    scenes, hydrology, out = (str(tmp_path / n) for n in ("scenes", "hydrology", "out"))
    spark.createDataFrame(rows, jobs.SCENE_SCHEMA).write.parquet(scenes)
    spark.createDataFrame([], jobs.HYDRO_SCHEMA).write.parquet(hydrology)
    arrivals = rescore.arriving_observations(spark, scenes, hydrology, stations)
    arrivals.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "progress")).trigger(
        availableNow=True).start(out).awaitTermination()
    assert [r.scene.scene_id for r in spark.read.parquet(out).collect()] == ["clear"]


def test_station_month_scores_drop_no_month(spark, root):
    found = models.station_month_scores(spark, root).toPandas()
    assert len(found) == imagery.station_month_spectra(spark, root).count() == len(
        found.drop_duplicates(["station_id", "year", "month"]))
    scored = found.dropna(subset=["carbon_predicted"])
    assert np.allclose(scored.carbon_upper - scored.carbon_lower, 2 * 1.96 * scored.carbon_uncertainty)
    assert not found[found.carbon_predicted.isna()].high_uncertainty.any()


def test_map_agreement(spark):
    places = {(2000, 4096): 0.5, (2000, 4100): 0.25, (2000, 4101): 0.0}
    strip = [0.0] * 256
    for (_, col), value in places.items():
        strip[col - 4096] = value
    strips = spark.createDataFrame([(2000, 4096, strip)], "row int, col0 int, carbon array<float>")
    lon, lat = from_albers(F.lit(200_000.0) + 100 * (F.col("col") + 0.5), F.lit(659_950.0))
    cells = spark.createDataFrame([("Fresh", 4096, 0.6, 0.01), ("Fresh", 4100, None, None), ("Saline", 4101, 0.1, 0.1)],
                                  "marsh_type string, col int, carbon_predicted double, carbon_uncertainty double")
    rows = raster.carbon_map_agreement(cells.select("*", lon.alias("lon"), lat.alias("lat")).drop("col"), strips).collect()
    assert [(r.marsh_type, r.n_cells, r.map_mean, r.n_scored, r.covered) for r in rows] == [("Fresh", 2, 0.375, 1, 0.0)]
    assert (rows[0].bias, rows[0].rmse) == (pytest.approx(0.1), pytest.approx(0.1))


def copy_tables(spark, root, folder, names):
    for name in names:
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))


def test_outliers_are_scored_but_not_learnt_from(spark, root, tmp_path, monkeypatch):
    names = [n for n in common.STATION_TABLES if n != "accretion_plots"]
    copy_tables(spark, root, tmp_path, names)
    scored = models.loss_model_scores(spark, root).select("station_id").orderBy("station_id").first()[0]
    plots = spark.read.parquet(f"{root}/accretion_plots.parquet")
    extreme = F.when(F.col("site_id").startswith(scored), 9999.0).otherwise(F.col("fullterm_mm_yr"))
    more = spark.createDataFrame([(f"{scored}-A09", 9999.0)], "site_id string, fullterm_mm_yr double")
    plots.withColumn("fullterm_mm_yr", extreme).unionByName(more, allowMissingColumns=True).write.parquet(
        str(tmp_path / "accretion_plots.parquet"))
    learnt = []
    fit = loss_tree.fit
    monkeypatch.setattr(loss_tree, "fit", lambda rows, *a, **k: learnt.append(rows) or fit(rows, *a, **k))
    found = models.station_month_scores(spark, str(tmp_path)).filter(F.col("station_id") == scored)
    assert found.filter("loss_probability is not null").count() > 0
    assert learnt[0].filter(F.col("station_id") == scored).isEmpty() and len(learnt) == 1
    models.station_month_scores(spark, str(tmp_path))
    assert len(learnt) == 1  # the saved model is used again


def test_cells_are_scored_from_their_own_tables(spark, root, tmp_path):
    copy_tables(spark, root, tmp_path, ["grid_strips", "landcover_points", "station_registry", "land_water", "scene_pixels"])
    assert models.pixel_loss(spark, str(tmp_path)).filter("loss_probability is not null").count() > 0


@pytest.mark.parametrize("metric", ["planar_km", "haversine_km"])
def test_rows_beyond_a_distance(spark, metric):
    chance = np.random.default_rng(5)
    points = [(i, *map(float, p)) for i, p in enumerate(chance.uniform([28.5, -93.5], [30.5, -88.5], (400, 2)))]
    near = [tuple(map(float, p)) for p in chance.uniform([28.5, -93.5], [30.5, -88.5], (60, 2))]
    left = spark.createDataFrame([*points, (400, None, -90.0)], "id int, lat double, lon double")
    right = spark.createDataFrame([*near, (None, -90.0)], "lat double, lon double")
    found = {r.id for r in spatial.beyond(left, right, 25.0, metric).collect()}
    pairs = left.join(right.toDF("y", "x"), F.lit(True)).withColumn("d", spatial.distance(metric, *map(F.col, ("lat", "lon", "y", "x"))))
    close = {r.id for r in pairs.filter("d <= 25").select("id").distinct().collect()}
    assert 0 < len(close) < 400 and found == set(range(401)) - close
    assert spatial.beyond(left, right.limit(0), 25.0, metric).count() == 401
