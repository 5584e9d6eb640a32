"""Packing, token counts, near-duplicates, benchmark passages and license notices against plain versions.

All texts are made up for the tests.
"""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from marshlens.llm import decontamination, license_scan, near_duplicates, packing, token_counts, words

VOCABULARY = [f"word{i}" for i in range(400)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def prose(seed, n):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def documents(spark, texts, schema="doc_id long, text string, words int, size string"):
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], schema)


ODD = [None, "", " \n\t ", "Ünï Çode — 漢字 <|endoftext|>", "one", "one two", "it's 3.5% of ALL", "x" * 5000, "a " * 3000,
       "nul\0byte in a word"]


def test_words_are_those_of_the_patterns():
    for table, pattern in ((words.SPACED, rb"[^\x20\x09-\x0D]+"),
                           (words.ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        found = words.split_words(ODD, table)
        for i, text in enumerate(ODD):
            expected = re.findall(pattern, lower(text or "").encode())
            start, stop = found.first[i], found.first[i + 1]
            assert found.join(start, stop) == b" ".join(expected).replace(b"\0", b"A")
            assert len(set(found.hashes[start:stop].tolist())) == len(set(expected))


def test_every_piece_has_its_ids_and_a_place_without_gaps(spark):
    texts = ODD + [prose(i, 20 + 37 * i) for i in range(60)]
    rows = packing.pack_documents(documents(spark, texts), capacity=256, keep_ids=True).toPandas()
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = [*tokenizer().encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        assert list(itertools.chain(*pieces.token_ids)) == ids
        assert list(pieces.start) == [0, *np.cumsum(pieces.length)[:-1]]
        assert all(n == 256 for n in pieces.length[1:])
        for ids, crc in zip(pieces.token_ids, pieces.ids_crc32):
            assert crc == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 256
    assert rows.sequence_id.nunique() <= 1.02 * -(-rows.length.sum() // 256) + 1


def test_packing_nothing_gives_nothing(spark):
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_length_histogram_answers_every_limit(spark):
    texts = ODD + [prose(i, i) for i in range(50)]
    lengths = [len(tokenizer().encode(t or "", add_special_tokens=False).ids) for t in texts]
    histogram = token_counts.length_histogram(documents(spark, texts))
    for r in histogram.collect():
        assert r.fitting == sum(n <= r.length for n in lengths)
        assert r.longer == sum(n > r.length for n in lengths)
        assert r.total_tokens == sum(n for n in lengths if n <= r.length)
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
    assert histogram.agg(token_counts.truncated_total(77)).first()[0] == sum(min(n, 77) for n in lengths)


def plain_groups(texts, size, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        sets.append({tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]


def edited(text, seed, changes):
    found, chance = text.split(), random.Random(seed)
    for _ in range(changes):
        found[chance.randrange(len(found))] = f"edit{chance.randrange(9)}"
    return " ".join(found)


def test_groups_equal_those_of_all_pairs(spark):
    base = prose(1, 150)
    # A crowded group whose members are linked to the base text, to one another only, or to nothing.
    crowd = [edited(edited(base, i % 7, i % 9), i, i % 4) for i in range(150)]
    texts = ODD + [prose(i, 60) for i in range(30)] + [base] * 20 + crowd + [edited(prose(2, 90), i, i) for i in range(8)]
    random.Random(5).shuffle(texts)
    found = near_duplicates.group_near_duplicates(documents(spark, texts), words=3, percent=85)
    assert sorted(map(tuple, found.collect())) == plain_groups(texts, 3, 85)


def test_crowded_members_meet_by_rare_shingles(spark):
    base = prose(3, 120)
    texts = [edited(edited(base, i % 5, 8), i, i % 3) for i in range(60)]
    ids = spark.createDataFrame([(i, i) for i in range(60)], "id long, root long")
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    pairs = {tuple(sorted(r)) for r in near_duplicates.rare_shingle_pairs(ids, docs, 3, 85).collect()}
    sets = near_duplicates.shingle_sets(texts, 3)
    for a, b in itertools.combinations(range(60), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        assert 100 * both < 85 * (len(sets[a]) + len(sets[b]) - both) or (a, b) in pairs


def test_signatures_estimate_similarity():
    a, b = np.arange(0, 900, dtype=np.uint64), np.arange(100, 1000, dtype=np.uint64)
    x, y = near_duplicates.SuperMinHash(180)([words.mix(a), words.mix(b)])
    assert abs((x == y).mean() - 0.8) < 0.1


def test_groups_of_an_empty_table(spark):
    assert near_duplicates.group_near_duplicates(documents(spark, [])).count() == 0


@pytest.fixture
def benchmark(spark):
    rows = [(1, prose(100, 40)), (2, prose(101, 12)), (3, "Only Four-words here"), (3, "Only Four-words here"),
            (4, None), (5, "..."), (None, prose(102, 15))]
    return rows, spark.createDataFrame(rows, "item_id long, text string")


def contaminated_texts():
    item = prose(100, 40).split()
    return ODD + [prose(7, 30), prose(8, 20) + " " + " ".join(item[5:20]).upper() + "! " + prose(9, 20),
                  " ".join(item[:9]), "so only four words, here", prose(101, 12), prose(102, 15), prose(100, 40)]


@pytest.mark.parametrize("part_bytes", [1 << 20, 120])
def test_passages_equal_those_of_all_windows(spark, benchmark, part_bytes):
    items, table = benchmark
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    texts = contaminated_texts()
    rows = decontamination.find_passages(documents(spark, texts), table, part_bytes=part_bytes).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = re.findall(pattern, lower(texts[row.doc_id] or ""))
        hit, held = set(), set()
        for item, text in items:
            own = re.findall(pattern, lower(text or ""))
            n = min(10, len(own))
            for i, j in itertools.product(range(len(found) - n + 1), range(len(own) - n + 1)) if n else ():
                if found[i:i + n] == own[j:j + n]:
                    hit |= set(range(i, i + n))
                    held |= {str(item)} - {"None"}
        assert {i for a, b in zip(row.hit_from, row.hit_to) for i in range(a, b)} == hit
        assert (row.n_words, row.hit_items, row.size) == (len(found), sorted(held), "x")


def test_removal_leaves_clean_texts_alone(spark, benchmark):
    texts = contaminated_texts()
    left = {r.doc_id: r.text for r in decontamination.remove_passages(documents(spark, texts), benchmark[1]).collect()}
    clean = len(ODD) + 1
    assert all(left[i] == texts[i] for i in range(clean))
    assert left[clean] == f"{prose(8, 20)} ! {prose(9, 20)}"
    assert not set(range(len(texts) - 3, len(texts))) & set(left)


def test_license_notices(spark):
    texts = [*ODD, f"{prose(1, 400)}. Released under the MIT license.\n{prose(2, 10)}", "LICENSED UNDER CC BY-NC 4.0",
             "The license of the club was released.", license_scan.NOTICES[2].text.replace("hereby", "thereby")]
    texts.append(texts[-1] + " " + texts[len(ODD)])
    texts += ["All rights reserved", f"{prose(3, 300)} (c) 2020. ALL RIGHTS RESERVED! {prose(4, 9)}", "All rights are reserved."]
    found = {(r.doc_id, r.license) for r in license_scan.find_notices(documents(spark, texts)).collect()}
    n = len(ODD)
    assert found == {(n, "MIT"), (n + 1, "CC-BY-NC-4.0"), (n + 3, "MIT"), (n + 4, "MIT"),
                     *((n + k, "LicenseRef-All-Rights-Reserved") for k in (5, 6))}


def test_every_large_part_of_a_notice_holds_a_marker():
    for notice in license_scan.NOTICES:
        own = license_scan.normal_words(notice.text)
        known = license_scan.markers(own)
        shingles = [set(own[i:i + 5]) for i in range(max(1, len(own) - 4))]
        assert sum(not s & known for s in shingles) < 0.8 * len(shingles)
