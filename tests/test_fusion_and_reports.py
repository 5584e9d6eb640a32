"""Joins of the station tables, the model features and the reports on them, with expected values on small tables."""

import random

import pytest
from pyspark.sql import functions as F

from marshlens.models import gp, loss_tree
from marshlens.operators import fusion, reports
from marshlens.plans import models


def frame(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema)


@pytest.fixture(scope="module")
def profile(spark):
    """Station A has everything, B nothing but a position, C is a swamp, D's accretion lies above the fence."""
    return fusion.station_profile(
        frame(spark, "station_id string, lat double, lon double, elevation_m double",
              *[(s, 29.0, -90.0, 0.5) for s in "ABCD"]),
        frame(spark, "station_id string, accretion_median double, accretion_n long", ("A", 5.0, 2), ("D", 90.0, 1), ("X", 1.0, 1)),
        frame(spark, "station_id string, marsh_type string, basin string", ("A", "Saline", "BA"), ("C", "Swamp", "BA"), ("D", "Fresh", "TE")),
        frame(spark, "station_id string, bulk_density double, percent_organic double, carbon_stock double", ("A", 0.2, 30.0, 0.06)),
        frame(spark, "station_id string, ever_lost_land int", ("A", 1)),
        frame(spark, "station_id string, core_carbon_stock double, carbon_stock_validated double", ("A", None, 0.06)),
        frame(spark, "station_id string, storm_year boolean", ("A", True), ("B", False)),
        frame(spark, "station_id string, loss_fraction double, loss_severity string", ("A", 0.3, "HIGH")),
        frame(spark, "upper_fence double", (20.0,), (20.0,)))


def test_profile_joins_every_source_once(profile):
    rows = {r.station_id: r.asDict() for r in profile.collect()}
    assert set(rows) == {"A", "B", "D"} and profile.count() == 3
    assert {s for s, r in rows.items() if r["accretion_outlier"]} == {"D"}
    a, b = rows["A"], rows["B"]
    assert (a["marsh_type"], a["carbon_stock"], a["ever_lost_land"], a["loss_severity"]) == ("Saline", 0.06, 1, "HIGH")
    assert b["marsh_type"] is b["accretion_median"] is b["loss_severity"] is None and b["storm_year"] is False


def test_profile_stores_half_of_its_joins(profile):
    """So that no task sorts every source at the same time."""
    assert profile._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") <= 4


def test_months_meet_their_own_year(spark, profile):
    master = fusion.station_master(
        profile, frame(spark, "station_id string, salinity_annual_mean double, n_years long", ("A", 3.0, 2)),
        frame(spark, "station_id string, percent_flooded double, n_years long", ("A", 40.0, 2)))
    spectra = frame(spark, "station_id string, year int, month int, ndvi double, b8 double",
                    *[("A", 2020 + k // 12, k % 12 + 1, k / 100, 0.1) for k in range(14)], ("B", 2020, 1, 0.9, 0.1), ("X", 2020, 1, 0.9, 0.1))
    yearly = frame(spark, "station_id string, year int, salinity_annual_mean double, flood_depth_annual_mean double, "
                          "tidal_amplitude_annual_mean double, water_temp_annual_mean double",
                   ("A", 2020, 1.0, 0.5, 2.0, 20.0), ("A", 2022, 9.0, 9.0, 9.0, 9.0))
    fused = fusion.fused_dataset(master, spectra, yearly)
    assert fused.count() == 15
    rows = fusion.with_model_features(fused)
    a = {(r.year, r.month): r for r in rows.filter("station_id = 'A'").collect()}
    assert a[2020, 5].salinity == 1.0 and a[2021, 1].salinity is None and a[2021, 1].salinity_annual_mean == 3.0
    # Lags count the station's own months: three and twelve back.
    assert a[2020, 3].NDVI_lag3 is None and a[2020, 4].NDVI_lag3 == 0.0 and a[2021, 2].NDVI_lag3 == pytest.approx(0.10)
    assert a[2020, 12].NDVI_lag12 is None and a[2021, 2].NDVI_lag12 == pytest.approx(0.01) and a[2021, 1].salinity_lag12 == 1.0
    assert (a[2020, 1].marsh_Saline, a[2020, 1].marsh_Fresh, a[2020, 1].storm_flag) == (1, 0, 1)
    b = rows.filter("station_id = 'B'").first()
    assert (b.marsh_Saline, b.storm_flag, b.NDVI_lag3) == (0, 0, None)
    latest = {r.station_id: (r.year, r.month, r.NDVI, r.salinity) for r in fusion.latest_record(rows).collect()}
    assert latest == {"A": (2021, 2, 0.13, None), "B": (2020, 1, 0.9, None)}


def test_uncertainty_is_high_above_mean_and_deviation(spark):
    rows = frame(spark, "habitat string, carbon_uncertainty double", *[("a", x) for x in (1.0, 1.0, 1.0, 5.0)],
                 ("a", None), ("b", 5.0), ("b", 5.0), (None, 9.0))
    flagged = gp.high_uncertainty(rows).groupBy("habitat", "carbon_uncertainty").agg(F.max("high_uncertainty").alias("h"))
    # Group a has mean 2 and deviation 1.73; equal values never exceed their own mean.
    assert {tuple(r)[:2] for r in flagged.filter("h").collect()} == {("a", 5.0)}


def labelled_rows(seed=2, n=500):
    rnd = random.Random(seed)
    for i in range(n):
        x, z = rnd.random(), rnd.random()
        yield f"s{i}", 2010 + i % 10, x, z, "LOW" if x < 0.4 else "HIGH" if z > 0.5 else "MODERATE"


LABELLED = "station_id string, year int, x double, z double, loss_severity string"


def test_rules_cover_what_the_tree_predicts(spark, tmp_path):
    rows = frame(spark, LABELLED, *labelled_rows())
    tree = loss_tree.fit(rows, ["x", "z"])
    loss_tree.save(spark, tree, ["x", "z"], str(tmp_path))
    rules = loss_tree.decision_rules(spark, str(tmp_path), rows).collect()
    scored = loss_tree.score(tree, rows, ["x", "z"]).cache()
    for r in rules:
        inside = scored.filter(r.rule)
        assert inside.count() == r.rows_covered and {x[0] for x in inside.select("loss_predicted").distinct().collect()} <= {r.loss_class}
    assert sum(r.rows_covered for r in rules) == 500 and sum(r.coverage for r in rules) == pytest.approx(1)


def test_holdout_learns_from_earlier_years_only(spark, monkeypatch):
    # From 2016 on, labels are turned round, so a tree that had seen those years would do better than one in a hundred.
    turned = {"LOW": "HIGH", "HIGH": "LOW", "MODERATE": "LOW"}
    rows = [(s, y, x, z, turned[c] if y >= 2016 else c) for s, y, x, z, c in labelled_rows()]
    table = frame(spark, LABELLED, *rows).withColumn("accretion_outlier", F.lit(False))
    monkeypatch.setattr(loss_tree, "LOSS_FEATURES", ["x", "z"])
    monkeypatch.setattr(models, "_feature_rows", lambda spark, root: table)
    found = models.temporal_holdout(spark, "").first()
    assert (found.train_years, found.test_years) == ([*range(2010, 2016)], [2016, 2017, 2018])
    assert found.f1_macro < 0.1 and found.n_test == 150
    assert found.n_high == sum(c == "HIGH" and 2016 <= y <= 2018 for _, y, _, _, c in rows)


def test_reports_of_storms_and_monitoring(spark):
    stations = frame(spark, "station_id string, marsh_type string, loss_probability double, carbon_stock_validated double",
                     ("A", "Fresh", 0.9, 0.5), ("B", "Saline", 0.6, None), ("C", "Saline", None, 0.25))
    footprint = frame(spark, "name string, year int, station_id string", ("Ann", 2005, "A"), ("Ann", 2005, "B"), ("Ann", 2010, "Z"))
    found = {(r.name, r.year): tuple(r)[2:] for r in reports.storm_impact_summary(footprint, stations).collect()}
    assert found == {("Ann", 2005): (2, 0.75, 1, 0.5, 1, 0, 0, 1), ("Ann", 2010): (1, None, 0, 0.0, 0, 0, 0, 0)}
    cells = frame(spark, "marsh_type string, loss_probability double, carbon_MgC double",
                  ("Saline", 0.7, 10.0), ("Saline", 0.9, 30.0), (None, 0.1, 40.0))
    gaps = cells.filter("loss_probability > 0.6")
    gap = reports.monitoring_gap(stations, cells, gaps).first()
    assert tuple(gap) == pytest.approx((3, 2, 2 / 3, 0.5, 0.75, 0.8))
    assert tuple(reports.monitoring_gap(stations.limit(0), cells, gaps.limit(0)).first())[:4] == (0, 0, 0.0, 0.0)
    compared = {tuple(r) for r in reports.marsh_comparison(stations, gaps).collect()}
    assert compared == {("Monitored", "Fresh", 1), ("Monitored", "Saline", 2), ("Unmonitored", "Saline", 2)}


def test_display_sample_takes_up_to_k_of_each_band(spark):
    cells = [(r, c, 29.5, -90.0, p, 0.5) for c, p in enumerate((0.1, 0.3, 0.5, 0.7)) for r in range(20)]
    cells += [(99, 0, 29.5, -90.0, 0.1, 0.01), (99, 1, 31.0, -90.0, 0.1, 0.5)]
    table = frame(spark, "row int, col int, lat double, lon double, loss_probability double, carbon_predicted double", *cells)
    sample = reports.display_sample(table, k=25).collect()
    bands = {}
    for r in sample:
        bands.setdefault(r.display_level, []).append(r)
    # A probability of 0.3 belongs to the middle band, which has 40 cells; the others have 20.
    assert sorted(map(len, bands.values())) == [20, 20, 25] and all(r.row != 99 for r in sample)
    assert sorted(sample) == sorted(reports.display_sample(table.repartition(7), k=25).collect())
