"""Repeated validation runs; the stations are made up for the tests."""

import itertools
import weakref

import numpy as np
import pytest

from marshlens.models import gp
from marshlens.models import validation_runs as validation
from marshlens.models.validation_runs import Evidence, climb, fold_scores, validation_runs


def made_up(n, seed=1):
    chance = np.random.default_rng(seed)
    x = chance.normal(size=(n, 2))
    return x, np.sin(x[:, 0]) + 0.5 * x[:, 1] + 0.05 * chance.normal(size=n)


def test_the_bound_is_the_likelihood_when_all_rows_are_inducing():
    x, y = made_up(40)
    c, v = 1.7, 0.2
    k = c * gp.rbf(x, x, 0.8) + v * np.eye(40)
    exact = -0.5 * (y @ np.linalg.solve(k, y) + np.linalg.slogdet(k)[1] + 40 * np.log(2 * np.pi))
    assert Evidence(x, y, x).bound(np.log(0.8), np.log([c]), np.log([v]))[0] == pytest.approx(exact, abs=0.01)


def test_the_search_is_never_below_the_grid():
    x, y = made_up(50)
    evidence = Evidence(x, y, x)
    grid = max(evidence.bound(np.log(length), np.log([c]), np.log([v]))[0]
               for length, c, v in itertools.product(gp.LENGTH_GRID, gp.SCALE_GRID, gp.NOISE_GRID))
    assert climb(evidence, np.log([1.0, 1.0, 0.1]))[0] >= grid


def test_predictions_equal_those_of_the_dense_formula():
    x, y = made_up(60)
    evidence = Evidence(x[:45], y[:45], x[:45])
    k = 1.3 * gp.rbf(x[:45], x[:45], 1.1) + 0.05 * np.eye(45)
    dense = 1.3 * gp.rbf(x[45:], x[:45], 1.1) @ np.linalg.solve(k, y[:45])
    assert np.allclose(evidence.predict(np.log([1.1, 1.3, 0.05]), x[45:]), dense, atol=1e-3)


def test_stations_are_projected_in_blocks(monkeypatch):
    x, y = made_up(60)
    whole = Evidence(x[:45], y[:45], x[:20])
    monkeypatch.setattr(validation, "BLOCK", 7)
    blocks, widths = Evidence(x[:45], y[:45], x[:20]), []
    project = Evidence.projected
    monkeypatch.setattr(Evidence, "projected", lambda self, length, x: widths.append(len(x)) or project(self, length, x))
    at = np.log([1.1, 1.3, 0.05])
    assert blocks.bound(at[0], at[1:2], at[2:])[0] == pytest.approx(whole.bound(at[0], at[1:2], at[2:])[0])
    found = blocks.predict(at, x[45:])
    assert max(widths) == 7 and sum(widths) == 45 + 15 + 45
    monkeypatch.setattr(validation, "BLOCK", 4096)
    assert np.allclose(found, whole.predict(at, x[45:]))


def test_a_search_keeps_few_matrices_and_leaves_none():
    x, y = made_up(40)
    evidence = Evidence(x, y, x)
    climb(evidence, np.log([1.0, 1.0, 0.1]))
    assert len(evidence.kept) <= validation.MOST_KEPT
    gone = weakref.ref(evidence)
    del evidence
    assert gone() is None


def test_folds_that_leave_too_few_stations_are_not_tested():
    x, y = made_up(9)
    fold = np.array([0] * 5 + [1] * 3 + [2])
    assert len(fold_scores(x, y, fold, np.random.default_rng(1))) == 2
    assert fold_scores(x, y, fold, np.random.default_rng(1))[1][0] is None  # one station has no spread


def test_runs_repeat_and_differ_only_in_their_starts(spark):
    x, y = made_up(60)
    rows = [(f"s{i}", "a" if i < 56 else "b", i % 4, float(y[i]), *map(float, x[i])) for i in range(60)]
    stations = spark.createDataFrame(rows, "station_id string, habitat string, fold int, carbon double, u double, v double")
    found = [sorted(map(tuple, validation_runs(stations.repartition(n), {"a": ["u", "v"], "b": ["u"]}, "carbon", 6).collect()))
             for n in (1, 4)]
    assert found[0] == found[1] and [r[:4] for r in found[0]] == [("a", run, 56, 4) for run in range(1, 7)]
    assert all(r[4] > 0.9 for r in found[0])
