"""Monthly medians of scene pixels on small made-up tables."""

import datetime

import pytest

from marshlens.functions.spectral import BANDS
from marshlens.operators import imagery


def test_month_medians_gather_a_pixel_s_observations_once(spark):
    day = datetime.datetime(2020, 5, 1, tzinfo=datetime.timezone.utc)

    def seen(scene, row, b2, b8):
        return (scene, "T", day, 1.0, row, 0, 4, *[{"b2": b2, "b8": b8}.get(b, 1000) for b in BANDS])

    schema = "scene_id string, tile_id string, sensed_at timestamp, cloudy_pixel_percentage double, row int, col int, scl int, "
    scenes = spark.createDataFrame(
        [seen("a", 0, 100, 3000), seen("a", 0, 100, 3000), seen("b", 0, 400, None), seen("c", 0, None, 1000), seen("d", 0, 900, 2000),
         seen("a", 1, None, 10)], schema + ", ".join(f"{b} int" for b in BANDS))
    medians = imagery.monthly_composite(scenes)
    rows = {r.row: r for r in medians.collect()}
    assert rows[0].n_obs == 4 and rows[0].b2 == pytest.approx(0.04) and rows[0].b8 == pytest.approx(0.2)
    assert rows[1].n_obs == 1 and rows[1].b2 is None and rows[1].b8 == pytest.approx(0.001)
    plan = medians._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" in plan and "median" not in plan and "percentile" not in plan
