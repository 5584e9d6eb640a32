"""Periodic runs against a plain search; all texts are made up for the tests."""

import random

import numpy as np
import pytest

from marshlens.llm.periodic_runs import find_runs, lyndon_groups, runs_of


def plain_runs(words, least_length, least_exponent):
    found, n = set(), len(words)
    for p in range(1, n // least_exponent + 1):
        start = 0
        while start + p < n:
            stop = start
            while stop + p < n and words[stop] == words[stop + p]:
                stop += 1
            run = words[start:stop + p]
            if len(run) >= max(least_length, least_exponent * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                found.add((start, len(run), p))
            start = stop + 1
    return found


def plain_answer(text, least_length=6, least_exponent=4):
    words = [w.decode() for w in (text or "").encode().split()]
    runs = sorted(plain_runs(words, least_length, least_exponent), key=lambda r: (r[0], r[2]))
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    chance = random.Random(4)
    out = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "A a A a A a A a b", "nul\0 nul\0 nul\0 nul\0 nul\0 nul\0",
           "a b a b a b a b a b a b", "word " * 3000, "x y z " * 5 + "x y " + "x y z " * 4]
    for _ in range(150):
        words = [f"w{chance.randrange(1 + chance.randrange(9))}" for _ in range(chance.randrange(80))]
        for _ in range(chance.randrange(4)):
            start = chance.randrange(len(words) + 1)
            words[start:start] = words[start:start + chance.randrange(1, 6)] * chance.randrange(2, 8)
        out.append(chance.choice([" ", "\n", "  "]).join(words))
    return out


def test_runs_equal_those_of_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts())], "doc_id long, text string, runs string")
    rows = find_runs(docs.repartition(3)).collect()
    assert {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.text) for r in rows} == {
        i: plain_answer(t) for i, t in enumerate(texts())}
    assert len(rows) == len(texts())


def test_shorter_and_fewer_periods():
    chance = random.Random(8)
    for _ in range(400):
        words = [chance.randrange(3) for _ in range(chance.randrange(1, 50))]
        assert runs_of(np.array(words), 3, 3) == plain_runs(words, 3, 3)


def test_groups_are_longest_lyndon_words():
    words = [chance for chance in random.Random(2).choices(range(3), k=60)]
    number, length = lyndon_groups(words)

    def lyndon(w):
        return all(w < w[k:] for k in range(1, len(w)))

    longest = [max(n for n in range(1, 61 - i) if lyndon(words[i:i + n])) for i in range(60)]
    assert length.tolist() == longest
    named = {}
    for i, k in enumerate(number.tolist()):
        assert named.setdefault(k, words[i:i + longest[i]]) == words[i:i + longest[i]]


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "b " * 9), (1, "b " * 9), (None, "c d")], "doc_id long, text string")
    rows = sorted(map(tuple, find_runs(docs).select("n_words", "text").collect()))
    assert rows == [(2, "c d"), (9, "b"), (9, "b")]
    assert find_runs(docs.limit(0)).count() == 0


def test_runs_need_three_periods(spark):
    with pytest.raises(ValueError, match="three"):
        find_runs(spark.createDataFrame([], "doc_id long, text string"), least_exponent=2)
