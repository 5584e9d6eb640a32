"""Feature selection against plain least squares, and running sums over scores against counting."""

import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from marshlens.models import selection
from marshlens.operators.raster import pixels_to_raster


@pytest.fixture(scope="module")
def samples(spark):
    rng = np.random.default_rng(3)
    a, b, noise = rng.normal(size=(3, 60))
    rows = np.stack([a, b * 1000 + 5000, noise, a - 2 * noise, np.full(60, 4.0), 3 * a - b / 2 + rng.normal(size=60)], axis=1)
    return spark.createDataFrame(rows.tolist(), "a double, b double, noise double, mixed double, flat double, y double")


def test_selection_equals_least_squares(samples):
    found = {r[0]: r[1:] for r in selection.backward_elimination(samples, ["a", "b", "noise", "mixed", "flat"], "y")}
    assert all(type(x) in (float, int, str, type(None)) for r in found.values() for x in r)  # Spark takes no numpy numbers
    assert found["mixed"] == (None, None, None, None, "dropped", 1) and found["flat"] == (None, None, None, None, "dropped", 2)
    kept = [name for name, r in found.items() if r[4] == "kept"]
    assert {"a", "b"} <= set(kept) and all(found[name][3] <= 0.05 for name in kept)
    fit = LinearRegression(featuresCol="x", labelCol="y", solver="normal").fit(
        VectorAssembler(inputCols=kept, outputCol="x").transform(samples))
    s = fit.summary
    expected = np.stack([list(fit.coefficients), *[v[:len(kept)] for v in (s.coefficientStandardErrors, s.tValues, s.pValues)]], 1)
    assert np.allclose([found[name][:4] for name in kept], expected, rtol=1e-6, atol=1e-9)


def test_chances_of_student_t():
    # Bounds that hold 95% of the distribution, from its usual table.
    for dof, t in ((1, 12.706), (2, 4.303), (3, 3.182), (10, 2.228), (25, 2.060), (100, 1.984)):
        assert selection.two_sided_p(t, dof) == pytest.approx(0.05, abs=2e-4)
        assert selection.two_sided_p(0, dof) == 1


def test_too_few_rows_select_nothing(samples):
    assert selection.backward_elimination(samples.limit(3), ["a", "b"], "y") == []
    assert selection.backward_elimination(samples.limit(0), ["a", "b"], "y") == []


def test_strips_are_filled_up(spark):
    cells = spark.createDataFrame([(3, 9, 1.5), (3, 5, None), (3, 4, 2.0), (3, 7, 7.0), (4, 0, 1.0)], "row int, col int, ndvi double")
    found = {(r.row, r.col0): r.ndvi for r in pixels_to_raster(cells, ["ndvi"], width=4).collect()}
    none = -9999.0
    assert found == {(3, 4): [2.0, none, none, 7.0], (3, 8): [none, 1.5, none, none], (4, 0): [1.0, none, none, none]}
