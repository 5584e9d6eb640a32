"""Mixes of sources against their plain arithmetic; all texts are made up for the tests."""

import re
from collections import defaultdict

import pytest

from marshlens.llm.source_mix import mix_sources, training_order

SIZES = {"a": [400, 30, 1, 0, 69], "b": [10] * 20, "c": [5, 5], "": [700], None: [100, 100]}
SCHEDULES = [("a", [6.0, 4.0]), ("b", [0.0, 1.0, 5.0]), ("c", [2.0, 2.0]), ("", [1.0, 1.0]), (None, [5.0, 0.0])]


@pytest.fixture
def docs(spark):
    rows = [(i, source, "word \n" * size if size else None, "x") for i, (source, size) in enumerate(
        (source, size) for source, sizes in SIZES.items() for size in sizes)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, taken string").repartition(3)


@pytest.fixture
def schedules(spark):
    return spark.createDataFrame(SCHEDULES, "source string, weights array<double>")


def plain_targets(weights, most, total):
    """Give each source its share by weight; those over their limit get the limit and leave, until none is above."""
    targets, open_ = {}, dict(weights)
    while open_:
        left = total - sum(targets.values())
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        above = [s for s in open_ if share[s] > most[s]]
        if not above:
            return targets | share
        targets |= {s: most[s] for s in above}
        open_ = {s: w for s, w in open_.items() if s not in above}
    return targets


def test_sources_give_their_targets(docs, schedules):
    rows = mix_sources(docs, schedules).collect()
    total = {s: sum(sizes) for s, sizes in SIZES.items()}
    weights = {s: sum((x + y) / 2 for x, y in zip(w, w[1:])) / (len(w) - 1) for s, w in SCHEDULES}
    targets = plain_targets(weights, {s: 3 * n for s, n in total.items()}, sum(total.values()))
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        assert (r.source_size, r.target) == (total[r.source], pytest.approx(targets[r.source]))
        assert 0 <= r.taken <= 3 * r.size and r.taken == sum(x.taken for x in r.readings)
        assert all(0 <= x.time <= 1 for x in r.readings)
    assert len(rows) == sum(map(len, SIZES.values()))
    assert taken == {s: round(t) for s, t in targets.items()}
    first = [r.readings[0].time if r.readings else 2 for r in rows]
    assert first == sorted(first)


def test_demand_follows_the_schedule(docs, schedules):
    mixed = mix_sources(docs, schedules)
    order = training_order(mixed).join(docs.select("doc_id", "source"), "doc_id").where("source = 'b'").sort("time").collect()
    whole, done = sum(r.taken for r in order), 0
    for r in order:
        # The weights 0, 1, 5 at the times 0, 1/2, 1 have this integral.
        x = 2 * r.time
        demand = x * x / 2 if x < 1 else 0.5 + (x - 1) + 2 * (x - 1) ** 2
        assert done / whole == pytest.approx(demand / 3.5, abs=1e-6)
        done += r.taken


def test_reruns_agree_and_totals_can_be_set(docs, schedules):
    a, b = (mix_sources(docs.repartition(n), schedules, repeats=2, total=300).collect() for n in (1, 5))
    assert a == b and abs(sum(r.taken for r in a) - 300) <= 3


def test_sources_that_cannot_give_the_total_give_all(docs, schedules):
    rows = mix_sources(docs, schedules.where("source = 'c'"), total=1000).collect()
    assert {(r.source, r.taken) for r in rows if r.taken} == {("c", 15)}


def test_an_empty_table_gives_no_rows(docs, schedules):
    assert mix_sources(docs.limit(0), schedules).count() == 0


def test_words_are_parted_by_ascii_white_space(spark, schedules):
    texts = ["", " a\tb\x0b c\x00d ", "é ü x", None]
    docs = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    found = {r.doc_id: r.size for r in mix_sources(docs, schedules).collect()}
    assert found == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
