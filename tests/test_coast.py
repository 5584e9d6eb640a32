"""Patches, station sites, lost wetland and the jobs that compare measured with modelled values, against brute force."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marshlens.functions.geo import PRED_GRID
from marshlens.operators import cores, ground, patches, raster
from marshlens.plans import coast, ground as plans, models, patterns as mining
from tests.conftest import data_dir


def flooded_patches(cells):
    """The first cell in row order of each cell's patch, found by flooding."""
    left, first = set(cells), {}
    for start in sorted(cells):
        stack = [start] if start in left else []
        left.discard(start)
        while stack:
            r, c = stack.pop()
            first[r, c] = start[0] * PRED_GRID["cols"] + start[1]
            near = {(r + i, c + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            stack += near
    return first


def spiral(turns):
    """One chain of cells that winds around a corner of four blocks."""
    r, c, cells = patches.BLOCK, patches.BLOCK, set()
    for k in range(4 * turns):
        down, right = [(0, 1), (1, 0), (0, -1), (-1, 0)][k % 4]
        for _ in range(2 * (k // 2 + 1)):
            cells.add((r, c))
            r, c = r + down, c + right
    return cells


@pytest.mark.parametrize("kind", ["scattered", "spiral", "single", "none"])
def test_patches_equal_flooding(spark, kind):
    rng = np.random.default_rng(4)
    around = {(int(r), int(c)) for r, c in rng.integers(patches.BLOCK - 30, patches.BLOCK + 30, (1400, 2))}
    cells = {"scattered": around, "spiral": spiral(9), "single": {(0, 5631)}, "none": set()}[kind]
    df = spark.createDataFrame([(r, c, "x") for r, c in cells], "row long, col long, other string")
    found = {(r.row, r.col): r.patch_id for r in patches.contiguous_patches(df).collect()}
    assert found == flooded_patches(cells)
    assert kind != "spiral" or len(set(found.values())) == 1


def test_roots_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 400)] + [(500, i) for i in range(501, 700)] + [(7, 7), (699, 90), (500, 501)]
    found = patches.component_roots(spark.createDataFrame(chain, "a long, b long")).toPandas().set_index("node").root
    assert found.index.is_unique and set(found.index) == {*range(101, 401), *range(500, 700)}
    assert (found[found.index < 401] == 100).all() and (found[found.index >= 500] == 90).all()


def test_sites_equal_greedy_search(spark):
    rng = np.random.default_rng(5)
    cells = sorted({(int(r), int(c)) for r, c in rng.integers(patches.BLOCK - 20, patches.BLOCK + 20, (500, 2))} | {(900, 3)})
    place = np.array(cells)
    gap = place[:, None] - place[None]
    km = 111 * np.sqrt((gap[..., 0] * PRED_GRID["dlat"]) ** 2 + (gap[..., 1] * PRED_GRID["dlon"]) ** 2)
    open_cells, expected = np.ones(len(cells), bool), []
    while open_cells.any() and len(expected) < 12:
        gains = ((km <= 0.8) & open_cells).sum(axis=1)
        best = int(gains.argmax())
        open_cells &= km[best] > 0.8
        expected.append((len(expected) + 1, *cells[best], int(gains[best]), 1 - open_cells.sum() / len(cells)))
    found = patches.covering_sites(spark.createDataFrame(cells, "row int, col int"), 12, 0.8).collect()
    assert [tuple(r)[:4] for r in found] == [e[:4] for e in expected]
    assert np.allclose([r.covered_share for r in found], [e[4] for e in expected])


def test_sites_end_once_all_cells_are_covered(spark):
    cells = spark.createDataFrame([(10, 10), (10, 11), (2000, 5000)], "row int, col int")
    assert [tuple(r) for r in patches.covering_sites(cells).collect()] == [(1, 10, 10, 2, 2 / 3), (2, 2000, 5000, 1, 1.0)]
    assert patches.covering_sites(cells.limit(0)).collect() == []


def test_coast_queries_keep_their_laws(spark):
    root = data_dir("sf0.1")
    cells = coast.high_risk_patches(spark, root).toPandas()
    assert len(cells) and (cells.loss_probability > 0.6).all() and not cells.duplicated(["row", "col"]).any()
    assert dict(zip(zip(cells.row, cells.col), cells.patch_id)) == flooded_patches(set(zip(cells.row, cells.col)))
    groups = cells.groupby("patch_id")
    assert (groups.row.transform("size") == cells.patch_ha).all()
    carbon = groups.carbon_predicted.transform(lambda x: x.sum(min_count=1)) * 10_000
    assert np.allclose(carbon, cells.patch_carbon_mg, equal_nan=True)
    sites = coast.new_station_sites(spark, root).toPandas()
    assert len(sites) <= 10 and (sites.new_cells >= 1).all() and sites.new_cells.is_monotonic_decreasing
    assert sites.covered_share.is_monotonic_increasing and sites.covered_share.max() <= 1
    assert set(zip(sites.row, sites.col)) <= set(zip(cells.row, cells.col))


def test_wetland_conversion_of_single_cells(spark):
    nan, none = float("nan"), -9999.0
    years = [  # one column per cell: turned, flooded once, always water, turned after a gap, land, turned twice, unseen
        (2017, [-0.1, -0.1, 0.3, 0.0, -1.0, -0.2, nan]),
        (2018, [0.2, 0.4, 0.3, none, -1.0, 0.2, none]),
        (2020, [0.1, -0.1, 0.3, 0.5, -1.0, -0.2, None]),
        (2021, [none, nan, 0.3, nan, -1.0, 0.2, nan])]
    strips = spark.createDataFrame([(y, 4, 256, v) for y, v in years], "mosaic_year int, row long, col0 long, ndwi array<float>")
    found = raster.wetland_conversion(strips).select("row", "col", "last_land_year", "conversion_year", "water_years").collect()
    assert sorted(map(tuple, found)) == [(4, 256, 2017, 2018, 2), (4, 259, 2017, 2020, 1), (4, 261, 2020, 2021, 1)]


def test_elevation_balance_ignores_a_shift_of_all_levels(spark):
    hydro = spark.read.parquet(data_dir("sf0.1") + "/hydro_yearly.parquet")
    accretion = plans.accretion_summary(spark, data_dir("sf0.1"))
    level = "mean_water_elev_navd88_ft"
    before, after = (ground.elevation_balance(h, accretion).toPandas().set_index("station_id").sort_index()
                     for h in (hydro, hydro.withColumn(level, F.col(level) + 7)))
    assert len(before) and np.allclose(before.astype(float), after.astype(float), rtol=1e-6, atol=1e-6, equal_nan=True)


def test_hydrology_update_adds_each_record_once(spark, tmp_path):
    root = data_dir("sf0.1")
    keys = ["station_id", "year"]
    first = plans.hydro_download_update(spark, root, out=str(tmp_path / "first")).toPandas().set_index(keys).sort_index()
    records = spark.read.parquet(str(tmp_path / "first/records"))
    stored = spark.read.parquet(f"{root}/hydro_yearly.parquet").count()
    assert records.filter("not is_new").count() == stored < records.count()
    second = plans.hydro_download_update(spark, root, str(tmp_path / "first/records"), str(tmp_path / "second")).toPandas()
    assert spark.read.parquet(str(tmp_path / "second/records")).count() == records.count()
    second = second.set_index(keys).sort_index()
    assert (second.new_records == 0).all() and first.new_records.sum() > 0
    pd.testing.assert_frame_equal(first.drop(columns="new_records"), second.drop(columns="new_records"))
    before = plans.hydro_station_year(spark, root).toPandas().set_index(keys).sort_index()
    same = first[first.new_records == 0].drop(columns="new_records")
    pd.testing.assert_frame_equal(same, before.loc[same.index])


def test_new_records_differ_in_some_column(spark):
    stored = spark.createDataFrame([(" A-H01", 2020, None, "g"), ("A-H01", 2020, None, "g"), ("B-H01", 2020, 1.0, "g")],
                                   "station_id string, year int, salinity double, geoid string")
    loaded = spark.createDataFrame([("A-H01", 2020, None), ("B-H01", 2020, None), ("B-H01", 2020, None), ("B-H01", 2020, 1.0)],
                                   "station_id string, year int, salinity double")
    rows = ground.with_new_records(stored, loaded)
    assert rows.count() == 4 and [tuple(r) for r in rows.filter("is_new").collect()] == [("B-H01", 2020, None, None, True)]


def test_regime_rules_equal_counting(spark):
    root = data_dir("sf0.1")
    baskets = mining.station_year_baskets(spark, root).toPandas()
    hits = {(r.station_id, r.year) for r in mining.storm_footprint(spark, root).collect()}
    regime = ["storm" if key in hits else "chronic" for key in zip(baskets.station_id, baskets.year)]
    sets = {name: [frozenset(x) for x, r in zip(baskets["items"], regime) if r == name] for name in ("storm", "chronic")}
    expected = {}
    for name, other in (("storm", "chronic"), ("chronic", "storm")):
        n = len(sets[name])
        holding = {}
        for basket in sets[name]:
            for size in range(1, 6):
                for part in combinations(sorted(basket), size):
                    holding[part] = holding.get(part, 0) + 1
        for whole, count in holding.items():
            for size in range(1, len(whole)):
                for left in combinations(whole, size):
                    right = tuple(x for x in whole if x not in left)
                    confidence = count / holding[left]
                    lift = confidence / (holding[right] / n)
                    if count / n >= 0.1 and confidence >= 0.35 and lift >= 1 and "loss_significant" in right:
                        elsewhere = sum(b >= set(left) for b in sets[other])
                        both = sum(b >= set(whole) for b in sets[other])
                        expected[name, left, right] = (count / n, confidence, lift, both / elsewhere if elsewhere else None)
    found = {(r.regime, tuple(r.antecedents), tuple(r.consequents)): tuple(r)[3:] for r in
             mining.storm_chronic_rules(spark, root).collect()}
    assert found and {k[0] for k in found} == {k[0] for k in expected}
    # A lift of exactly 1 may fall on either side of the bound by rounding.
    assert all(abs(({**found, **expected})[k][2] - 1) < 1e-9 for k in found.keys() ^ expected.keys())
    for key in found.keys() & expected.keys():
        assert all((a is None and b is None) or math.isclose(a, b, rel_tol=1e-9) for a, b in zip(found[key], expected[key]))


def test_site_validation_takes_the_nearest_prediction(spark):
    sites = spark.createDataFrame(
        [("s", 0.5, 29.0, -90.0), ("s", 0.5, 29.0, -90.0), ("far", 0.5, 20.0, -90.0), ("unplaced", 0.1, None, None)],
        "site string, observed double, lat double, lon double")
    predicted = spark.createDataFrame(
        [("B", 29.1, -90.0, 0.5, 0.4, 0.6), ("A", 28.9, -90.0, 0.7, 0.5, 0.9), ("C", 29.3, -90.0, 9.0, 8.0, 10.0)],
        "station_id string, lat double, lon double, carbon_predicted double, carbon_lower double, carbon_upper double")
    found = sorted((tuple(r) for r in cores.site_validation(sites, predicted).collect()), key=lambda r: r[0])
    assert [r[0] for r in found] == ["far", "s", "s", "unplaced"] and found[0][2:] == found[3][2:] == (None,) * 7
    assert found[1] == found[2] and found[1][2] in "AB" and math.isclose(found[1][3], 11.1195, rel_tol=1e-4)
    assert found[1][8] is True


def test_validation_sites_all_stay(spark):
    root = data_dir("sf0.1")
    found = models.carbon_site_validation(spark, root).toPandas()
    assert len(found) and found.observed.notna().all() and (found.dist_km.dropna() <= 50).all()
    assert found.station_id.notna().any() and (found.station_id.isna() == found.carbon_predicted.isna()).all()
