"""Find license notices in documents by MinHash over overlapping word windows.

Every notice template is a set of five-word shingles, or one shingle of its own length if it is shorter.  A text is read in overlapping windows a little longer than a
template, wherever one of the template's marker words stands: each template has a word or two in so many of its shingles
that no passage holding enough of them can lack all, so no other place can match.  Windows and templates that agree in
any MinHash band are candidates.  With bands of one row, a window with enough of a template misses it with a
probability below one in a million.  Candidates are confirmed by counting the template's shingles in the window.  All
of it runs as Spark expressions; only the list of templates is broadcast.

Null texts and those without a notice give no row.  Repeated documents count once per id and notice.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshlens.llm.main_text import STOP_WORDS

WORDS = 5
CONTAINED = 80


class Notice(NamedTuple):
    license: str
    text: str


#: Usual wordings of license notices, with the identifiers of the SPDX list or, where it has none, a LicenseRef name.
NOTICES = (
    Notice("MIT", "Released under the MIT License."),
    Notice("MIT", "Licensed under the MIT License."),
    Notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files"),
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Notice("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    Notice("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                      "either version 3 of the License"),
    Notice("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                      "either version 2 of the License"),
    Notice("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"),
    Notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Notice("CC-BY-4.0", "Licensed under CC BY 4.0."),
    Notice("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    Notice("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    Notice("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)


def normal_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def markers(words: Sequence[str]) -> set[str]:
    """Words of which every large enough subset of the text's shingles holds at least one: the fewest, rarest first."""
    shingles = [set(words[i:i + WORDS]) for i in range(max(1, len(words) - WORDS + 1))]
    allowed = len(shingles) - math.ceil(len(shingles) * CONTAINED / 100)
    out: set[str] = set()
    while len(left := [s for s in shingles if not s & out]) > allowed:
        # A function word stands nearly everywhere, so it marks a place only if a shingle has nothing else.
        out.add(max(Counter(w for s in left for w in s).items(),
                    key=lambda x: (x[0].isalpha() and x[0] not in STOP_WORDS, x[1], len(x[0]), x[0]))[0])
    return out


def _shingles(words: Column, width: int | Column = WORDS) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    found = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, width), " ")))
    return F.when(F.size(words) >= width, found).otherwise(F.array().cast("array<long>"))


def _bands(shingles: Column, bands: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(bands)),
                       lambda seed: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, seed))))


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """doc_id, license, places (how many windows hold it) and contained (the best share of a template's shingles)."""
    spark = docs.sparkSession
    cut = {n: normal_words(n.text) for n in notices}
    if empty := [n for n, words in cut.items() if not words]:
        raise ValueError(f"a notice needs a word: {empty}")
    short = sorted({len(words) for words in cut.values() if len(words) < WORDS})
    known = sorted(set().union(*(markers(words) for words in cut.values())))
    longest = max(len(words) for words in cut.values())
    sizes = sorted({max(1, len(words) - WORDS + 1) for words in cut.values()})
    steps = {m: max(1, m // 4) for m in sizes}
    # The window adds less than a step to the template, and the least match lacks a fifth of its shingles.
    worst = min(m * CONTAINED / 100 / (m + steps[m] - 1 + m * (1 - CONTAINED / 100)) for m in sizes)
    bands = math.ceil(math.log(1e-6) / math.log1p(-worst))

    templates = spark.createDataFrame([(n.license, words, max(1, len(words) - WORDS + 1)) for n, words in cut.items()],
                                      "license string, words array<string>, size int")
    templates = templates.select("license", "size", F.array_distinct(
        _shingles(F.col("words"), F.least(F.size("words"), F.lit(WORDS)))).alias("template"))
    templates = templates.select("*", F.posexplode(_bands(F.col("template"), bands)).alias("band", "value"))

    lower = F.lower("text")
    words = docs.where(lower.rlike(rf"(?<![a-z0-9])(?:{'|'.join(known)})(?![a-z0-9])")).select(
        "doc_id", F.regexp_extract_all(lower, F.lit("([a-z0-9]+)"), F.lit(1)).alias("words"))
    places = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: F.get("words", i - 1).isin(known))
    near = words.select("doc_id", "words", F.explode(places).alias("place")).select(
        "doc_id", F.slice("words", F.greatest(F.col("place") - longest, F.lit(1)), 2 * longest + 1).alias("near"))
    phrases = [near.select("doc_id", F.explode(_shingles(F.col("near"), n)).alias("phrase")) for n in short]
    near = near.select("doc_id", _shingles(F.col("near")).alias("near"))

    def windows(size: int) -> Column:
        length = size + steps[size] - 1
        last = F.greatest(F.size("near") - length + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last + steps[size] - 1, F.lit(steps[size])),
                           lambda i: F.struct(F.lit(size).alias("size"), F.slice("near", i, length).alias("held")))

    read = near.where(F.size("near") > 0).select("doc_id", F.explode(F.concat(*(windows(m) for m in sizes))).alias("w"))
    read = read.select("doc_id", "w.*")
    for found in phrases:
        read = read.unionByName(found.select("doc_id", F.lit(1).alias("size"), F.array("phrase").alias("held")))
    read = read.where(F.size("held") > 0).distinct()
    found = read.select("*", F.posexplode(_bands(F.col("held"), bands)).alias("band", "value")).join(
        F.broadcast(templates), ["size", "band", "value"])
    shared = F.size(F.array_intersect("template", "held")) / F.size("template")
    found = found.select("doc_id", "license", "held", shared.alias("contained")).where(
        F.col("contained") >= CONTAINED / 100)
    return found.groupBy("doc_id", "license").agg(
        F.count_distinct("held").alias("places"), F.max("contained").alias("contained"))
