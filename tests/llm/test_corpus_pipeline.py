"""Stages of the corpus pipeline on texts made up for the tests."""

import random

import corpus_pipeline

ENGLISH = ("the wind blew hard along the coast and people went home before night with empty nets to tell some stories "
           "about water boats birds children they had seen while others stayed near the old harbour").split()
GERMAN = ("der wind wehte stark an der küste und die leute gingen vor der nacht nach hause mit leeren netzen um einige "
          "geschichten über wasser boote vögel kinder zu erzählen die sie gesehen hatten").split()
FOREIGN = ["Il vento soffiava forte sulla costa e i pescatori tornavano a casa prima della notte, con le reti vuote.",
           "De vissers liepen vroeg naar huis, want het regende flink en niemand wilde langer buiten blijven."]


def documents(spark, texts):
    rows = [(i, text, lang, "x") for i, (text, lang) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_known string")


def test_texts_in_unknown_languages_go(spark):
    chance = random.Random(1)
    known = [(" ".join(chance.choices(words, k=30)), lang) for words, lang in ((ENGLISH, "en"), (GERMAN, "de")) for _ in range(60)]
    clean = [("The children stayed near the boats.", None), ("wind", None), ("The coast: 192.168.10.20 5550-1234 9f3ab77c01", None)]
    odd = [(text, None) for text in [*FOREIGN, None, "", "12345 !"]]
    docs = documents(spark, [*known, *clean, *odd])
    left = corpus_pipeline.drop_unknown_languages(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(range(len(known) + len(clean)))


def test_one_row_of_each_group_of_copies_stays(spark):
    chance = random.Random(2)
    texts = [" ".join(chance.choices([f"word{i}" for i in range(300)], k=80)) for _ in range(4)]
    rows = [(3, texts[0]), (3, texts[0]), (1, texts[1]), (2, texts[1] + " more"), (2, texts[1] + " more"), (None, texts[2]),
            (5, None), (6, ""), (7, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(((r.doc_id is None, r.doc_id) for r in left), key=str) == sorted(
        [(False, 1), (False, 3), (False, 5), (False, 6), (False, 7), (True, None)], key=str)


def test_packed_sequences_hold_their_tokens(spark):
    docs = spark.createDataFrame([(1, "A stone in the river."), (2, "word " * 3000), (3, None)], "doc_id long, text string")
    rows = corpus_pipeline.pack(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {1, 2, 3}
    assert all(len(r.token_ids) == r.length for r in rows)
