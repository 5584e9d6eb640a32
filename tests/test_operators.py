"""Custom operators against brute force, exact solutions and planted signals, on small rows built here."""

import contextlib
import io
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marshlens.functions.keys import core_site_key, station_key
from marshlens.models import explain, gp, loss_tree
from marshlens.operators import ground, spatial
from marshlens.operators.quantiles import exact_quantiles


def test_station_keys(spark):
    rows = [(" CRMS0033-H01 ",), ("BA-03-07-V02",), ("BA",), ("AT01234-A1",), ("crms0001",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(station_key(F.col("s"))).collect()]
    assert got == ["CRMS0033", "BA-03-07", "BA", "AT01234", "crms0001", None]
    rows = [("175",), (" 7 ",), ("12345",), ("CRMS0175",), ("FS-1",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(core_site_key(F.col("s"))).collect()]
    assert got == ["CRMS0175", "CRMS0007", "CRMS12345", "CRMS0175", "FS-1"]


@pytest.mark.parametrize("metric,max_dist", [("planar_deg", 0.05), ("planar_km", None), ("haversine_km", 20.0)])
@pytest.mark.parametrize("small", [True, False])
def test_nearest_equals_brute_force(spark, metric, max_dist, small):
    rnd = random.Random(7)
    left = [(i, 29 + rnd.random(), -91 + rnd.random()) for i in range(300)] + [(300, None, -90.0)]
    right = [(f"S{j:03d}", 29 + rnd.random(), -91 + rnd.random()) for j in range(40)]
    right += [("S999", right[0][1], right[0][2]), (None, 29.5, -90.5)]  # a tie at one position, a NULL id
    ldf = spark.createDataFrame(left, "id int, lat double, lon double")
    rdf = spark.createDataFrame(right, "sid string, lat double, lon double").filter(F.col("sid").isNotNull())
    got = spatial.nearest(ldf, rdf, ["id"], ("lat", "lon"), ("lat", "lon"), payload=["sid"], order=["sid"],
                          metric=metric, max_dist=max_dist, broadcast_max_rows=10_000 if small else 0).collect()
    got = {r["id"]: (r["sid"], r["dist"]) for r in got}

    def dist(a, b):
        if metric == "planar_deg":
            return math.hypot(a[1] - b[1], a[2] - b[2])
        if metric == "planar_km":
            return 111 * math.hypot(a[1] - b[1], a[2] - b[2])
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    rs = [r for r in right if r[0] is not None]
    assert len(got) == len(left)
    for p in left:
        if p[1] is None:
            assert got[p[0]] == (None, None)
            continue
        best = min(((dist(p, r), r[0]) for r in rs))
        if max_dist is not None and best[0] > max_dist:
            assert got[p[0]][0] is None
        else:
            assert got[p[0]][0] == best[1]
            assert got[p[0]][1] == pytest.approx(best[0], rel=1e-9)


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(3)
    vals = np.concatenate([rnd.normal(size=5000), np.full(2000, 0.25)])  # a third of the values tied
    rows = [("a" if i % 3 else "b", float(v)) for i, v in enumerate(vals)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    for accuracy in (100, 100_000):  # the first forces the approximate bracket, the second the exact one
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy).collect()}
        for g in ("a", "b"):
            x = np.array([v for k, v in rows if k == g and v is not None])
            assert got[g]["n"] == len(x)
            for i, p in enumerate(probs):
                assert got[g][f"q{i}"] == pytest.approx(np.quantile(x, p), abs=1e-12)


def test_land_loss_events_repeats(spark):
    rows = [("CRMS1", 2000, 90.0, 10.0), ("CRMS1", 2000, 90.0, 10.0), ("CRMS1", 2001, 80.0, 20.0),
            ("CRMS1", 2001, 80.0, 20.0), ("CRMS1", 2002, None, 30.0), ("crms1", 2002, 50.0, 50.0)]
    df = spark.createDataFrame(rows, "crms_site string, map_year int, land_acres double, water_acres double")
    got = sorted((r["station_id"], r["map_year"], r["land_loss"]) for r in ground.land_loss_events(df).collect())
    assert got == [("CRMS1", 2000, 0), ("CRMS1", 2000, 0), ("CRMS1", 2001, 0), ("CRMS1", 2001, 1),
                   ("CRMS1", 2002, 0), ("crms1", 2002, 0)]


def test_gp_matches_dense_solution(spark):
    rnd = np.random.default_rng(0)
    x = rnd.normal(size=(60, 2))
    y = np.sin(x[:, 0]) + 0.1 * rnd.normal(size=60)
    rows = [(f"s{i}", "g", float(a), float(b), float(t)) for i, ((a, b), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "station_id string, habitat string, f1 double, f2 double, y double").repartition(4)
    models = gp.fit(df, ["f1", "f2"], "y", fixed={"g": (1.0, 1.0, 0.1)})
    m = models["g"]
    xs = (x - x.mean(0)) / x.std(0)
    ys = (y - y.mean()) / y.std()
    k = gp.rbf(xs, xs, 1.0)
    kinv = np.linalg.inv(k + (0.1 + gp.JITTER) * np.eye(60))
    test = rnd.normal(size=(5, 2))
    ts = (test - x.mean(0)) / x.std(0)
    ks = gp.rbf(xs, ts, 1.0)
    mean = ks.T @ kinv @ ys * y.std() + y.mean()
    var = 1.0 + 0.1 - np.sum(ks * (kinv @ ks), 0)
    got_mean, got_sd = m.predict(test)
    assert np.allclose(got_mean, mean, atol=1e-5)
    assert np.allclose(got_sd, np.sqrt(var) * y.std(), atol=1e-4)


def test_gp_search_returns_one_matrix_per_group(spark):
    x = np.random.default_rng(2).normal(size=(30, 1))
    df = spark.createDataFrame([("g" if i % 2 else "h", float(v), float(v * v)) for i, (v,) in enumerate(x)],
                               "habitat string, f double, y double")
    scalers = {g: {"n": 15, "x_mean": np.zeros(1), "x_sd": np.ones(1), "y_mean": 0.0, "y_sd": 1.0} for g in "gh"}
    z = {"g": x[1::2], "h": x[::2]}
    rows = gp._best_statistics(df, "habitat", ["f"], "y", scalers, z, gp.LENGTH_GRID, {})
    assert sorted((r["g"], len(r["a"]), len(r["b"]), r["n"]) for r in rows) == [("g", 225, 15, 15), ("h", 225, 15, 15)]
    for r in rows:
        inducing = z[r["g"]]
        bounds = []
        for length in gp.LENGTH_GRID:
            root = np.linalg.cholesky(gp.rbf(inducing, inducing, length) + gp.JITTER * np.eye(15))
            phi, y = np.linalg.solve(root, gp.rbf(inducing, inducing, length)), inducing[:, 0] ** 2
            bounds += [gp._bound(phi @ phi.T, phi @ y, y @ y, 15, c, v) for c in gp.SCALE_GRID for v in gp.NOISE_GRID]
        assert r["bound"] == pytest.approx(max(bounds), rel=1e-3)


def test_shapley_values_sum_to_prediction_minus_background(spark):
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=(40, 3))
    y = x[:, 0] - 2 * x[:, 1] + 0.05 * rnd.normal(size=40)
    rows = [(f"s{i}", "g", *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "station_id string, habitat string, a double, b double, c double, y double")
    models = gp.fit(df, ["a", "b", "c"], "y")
    bg = x[:5]
    background = df.filter(F.col("station_id").isin([f"s{i}" for i in range(5)]))
    values = explain.coalition_values(df, models, explain.background_means(background, models))
    shap = explain.shapley_values(values, models)
    total = {r["station_id"]: r["s"] for r in shap.groupBy("station_id").agg(F.sum("shap").alias("s")).collect()}
    base = models["g"].predict(bg)[0].mean()
    pred = models["g"].predict(x)[0]
    for i in range(40):
        assert total[f"s{i}"] == pytest.approx(pred[i] - base, abs=1e-8)
    ranking = explain.feature_ranking(shap).filter(F.col("rank") == 1).first()
    assert ranking["feature"] == "b"


def test_tree_recovers_planted_rule(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        x = rnd.random()
        z = rnd.random()
        label = "LOW" if x < 0.3 else "MODERATE" if x < 0.7 else "HIGH"
        rows.append((f"s{i}", x, z, label))
    df = spark.createDataFrame(rows, "station_id string, x double, z double, loss_severity string")
    model = loss_tree.fit(df, ["x", "z"])
    scored = loss_tree.score(model, df, ["x", "z"])
    acc = scored.filter(F.col("loss_predicted") == F.col("loss_severity")).count() / len(rows)
    assert acc > 0.97
    pure_low = scored.filter(F.col("p_low") == 1.0)
    pure_high = scored.filter(F.col("p_high") == 1.0)
    assert pure_low.count() > 0 and pure_high.count() > 0
    assert {r[0] for r in pure_low.select("loss_probability").distinct().collect()} == {0.02}
    assert {r[0] for r in pure_high.select("loss_probability").distinct().collect()} == {0.97}
    bands = scored.select("risk_level", "loss_probability").distinct().collect()
    for r in bands:
        p = r["loss_probability"]
        assert r["risk_level"] == ("LOW" if p <= 0.3 else "MODERATE" if p <= 0.6 else "HIGH")


def test_nearest_byte_gate_picks_the_shuffle_path(spark):
    left = spark.createDataFrame([(1, 29.1, -91.1), (2, 29.6, -90.4)], "id int, lat double, lon double")
    right = spark.createDataFrame([("A" * 50, 29.0, -91.0), ("B" * 50, 29.5, -90.5)], "sid string, lat double, lon double")
    by_rows = spatial.nearest(left, right, ["id"], ("lat", "lon"), ("lat", "lon"), payload=["sid"], order=["sid"],
                              metric="planar_deg", max_dist=0.5)
    by_bytes = spatial.nearest(left, right, ["id"], ("lat", "lon"), ("lat", "lon"), payload=["sid"], order=["sid"],
                               metric="planar_deg", max_dist=0.5, broadcast_max_bytes=100)

    def plan(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()

    # Only the broadcast path gathers each cell's candidates into an array.
    assert "collect_list" in plan(by_rows) and "collect_list" not in plan(by_bytes)
    assert sorted(map(tuple, by_rows.collect())) == sorted(map(tuple, by_bytes.collect()))
    assert sorted(r["sid"][0] for r in by_bytes.collect()) == ["A", "B"]


@pytest.mark.parametrize("most", [1000, 0])
def test_bounded_search_joins_a_cell_s_candidates_as_one_array(spark, most):
    chance = random.Random(3)
    left = spark.createDataFrame([(i, chance.random(), chance.random()) for i in range(300)], "id int, lat double, lon double")
    right = spark.createDataFrame([(i, chance.random(), chance.random()) for i in range(400)], "sid int, lat double, lon double")

    def search(**limits):
        return spatial.nearest(left, right, ["id"], ("lat", "lon"), ("lat", "lon"), payload=["sid"], order=["sid"],
                               metric="planar_deg", max_dist=0.1, **limits)

    found = search(broadcast_max_rows=0, array_max_candidates=most)
    assert sorted(found.collect()) == sorted(search().collect())
    # Only crowded cells make more rows than there are points, which then have to be grouped by point.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert ("Aggregate [_pk" in plan) == (most == 0)
