"""Classifiers by held-out accuracy, vector search by recall, URL rules and page text by example.

All texts, insults, URLs and pages are made up for the tests.
"""

import itertools
import os
import random
import string
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from marshlens.llm import language_id, main_text, queries, toxicity, url_filter, vector_search

ENGLISH = "the of and river stone light which there house water under morning through garden".split()
GERMAN = "der die und wasser steine licht welche dort haus nicht unter morgen durch garten schön".split()


def sentence(seed, vocabulary, n=40):
    return " ".join(random.Random(seed).choices(vocabulary, k=n))


def test_misspelt_insults_are_caught(spark):
    docs = [(i, sentence(i, ENGLISH) + (" you blockhead, blockheads" if i % 3 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    rows = docs + [(1000, sentence(1000, ENGLISH) + " such blokhead blockheadz"), (1001, None), (1002, ""),
                   (1003, sentence(1003, ENGLISH, 50_000))]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, toxicity int")
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(table, labels).collect()}
    assert np.mean([(found[i] >= 0.3) == (i % 3 == 0) for i in range(600)]) > 0.97
    assert found[1000] >= 0.3 > found[1003]
    assert 0 <= found[1001] == found[1002] <= 1


def test_few_insults_outweigh_many_rare_words():
    insults = ["zquark", "vexipol", "jomfrug", "wyxnard", "pfizgul", "hubbrox", "glyffen", "crudwaz"]
    texts, toxic = [], np.arange(900) % 5 == 0
    for i in range(900):
        chance = random.Random(i)
        words = ["".join(chance.choices("aeioubdklmnrst", k=chance.randint(2, 9))) for _ in range(150)]
        texts.append(" ".join(words + (chance.sample(insults, 3) if toxic[i] else [])))
    model = toxicity.SubwordClassifier.train(texts[:600], toxic[:600].astype(int), share=0.2)
    found = model(texts[600:]) >= 0.3
    assert found[toxic[600:]].mean() > 0.7 and found[~toxic[600:]].mean() < 0.02


def test_toxicity_without_labels(spark):
    table = spark.createDataFrame([(1, "fine")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(table, labels).first().toxicity < 0.01
    assert toxicity.score_toxicity(table.limit(0), labels).count() == 0


def test_languages(spark):
    rows = [(i, sentence(i, GERMAN if i % 2 else ENGLISH, 5 + i % 30), "de" if i % 2 else "en") for i in range(400)]
    rows += [(1000, None, "en"), (1001, "123 !?", None), (1002, "", "de")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.lang_score) for r in language_id.identify_language(table, table).collect()}
    assert all(found[i][0] == ("de" if i % 2 else "en") for i in range(400))
    assert {found[i] for i in (1000, 1001, 1002)} == {("und", 0.0)}
    unknown = language_id.identify_language(table, table.limit(0)).select("lang_pred").distinct().collect()
    assert [r[0] for r in unknown] == ["und"]


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_index_recall(spread):
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(9_000, 32))
    vectors *= np.exp(spread * chance.normal(size=(9_000, 1))) / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, some = np.arange(9_000), slice(0, 9_000, 100)
    pivots = vectors[1:129] / np.linalg.norm(vectors[1:129], axis=1, keepdims=True)
    found = vector_search.search_block(vectors[some], ids[some], vectors, ids, pivots, 20, 0.3)
    scores = vectors[some] @ vectors.T
    scores[np.arange(90), ids[some]] = -np.inf
    best = {(q, v) for q, row in zip(ids[some], scores) for v in np.argsort(-row)[:20]}
    assert len(best & {(q, v) for q, v, _ in found}) >= 0.9 * len(best)


def test_nearest_vectors_are_exact_on_few_rows(spark):
    chance = np.random.default_rng(4)
    rows = [(i, chance.normal(size=4).tolist()) for i in range(60)]
    rows[7] = (7, rows[3][1])
    rows += [(60, None), (61, [0.0] * 4), (62, [1.0, None, 0.0, 0.0]), (63, [float("nan")] * 4), (64, [1.0]), (5, rows[5][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = dict(rows[:60])
    assert set(found) == {0, 20, 40}
    for query, near in found.items():
        scores = {i: sum(np.multiply(x, usable[query])) for i, x in usable.items() if i != query}
        assert [i for i, _ in near] == sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:5]
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_url_rules_and_models(spark):
    urls = [None, "no scheme", "HTTP://Shop.Example.ORG/es/x?q=1", "http://example.org/en/12#a", "http://a.example.org/en/2",
            "https://x.com/fr/é?u=://y", "https://x.com/de/", "https://org", "http://myorg/en/"]
    expected = [("", "", None), ("", "", None), ("shop.example.org", "/es/x", "example.org/es/"),
                ("example.org", "/en/12", "example.org/en/1"), ("a.example.org", "/en/2", "org/"), ("x.com", "/fr/é", "com/fr/"),
                ("x.com", "/de/", "com/de/"), ("org", "", None), ("myorg", "/en/", None)]
    chance = random.Random(2)
    urls += [f"https://{w}{chance.randrange(999)}.{t}" for _ in range(200)
             for w, t in (("lib", "org/books"), ("pills", "com/de/buy"), ("lib", "net/books"), ("pills", "net/de/buy"))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, queries.SITE_RULES).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(len(expected))] == expected
    assert [found[i].verdict for i in range(2, 7)] == ["block", "block", "allow", "allow", "block"]
    good, bad = ([found[i].score for i, u in enumerate(urls) if u and ".net" in u and w in u] for w in ("lib", "pills"))
    assert np.mean(np.array(good)[:, None] > np.array(bad)) > 0.98


def test_url_scores_equal_those_of_plain_counts(spark):
    chance = random.Random(6)
    urls = [f"https://{'org' if i % 2 else 'x.com'}/{'' if i % 2 else 'de/'}" + "".join(chance.choices(
        string.ascii_letters + string.digits, k=40)) for i in range(900)] + ["https://other.net/de/x", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, queries.SITE_RULES).collect()
    counts = {"allow": Counter(), "block": Counter()}
    for r in found:
        text = f"^^^^{r.host}{r.path}$"
        if r.rule and zlib.crc32((r.host + r.path).encode()) % 4 != 2:
            counts[r.verdict].update(text[end - n:end] for end in range(4, len(text) + 1) for n in range(5))

    def log_p(text, end, held):
        p = 1 / 96
        for n in range(1, 5):
            p = (held[text[end - n:end]] + 2 * p) / (held[text[end - n:end - 1]] + 2)
        return np.log(p)

    assert len(found) == len(urls)
    for r in found:
        text = f"^^^^{r.host}{r.path}$"
        plain = [log_p(text, end, counts["allow"]) - log_p(text, end, counts["block"]) for end in range(4, len(text) + 1)]
        assert r.score == pytest.approx(np.mean(plain), abs=1e-9)


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">News and the rest</a></li></ul></nav>
<div class="cookie-notice">We use cookies and that is the way of it, as you will see on this page.</div>
<article><h1>Stone &amp; river</h1><script>var t="</p><p>no";</script><p>The first  <b>bold
</b>line<br>goes on.<p class="ad">Buy it now</p><!-- <p>hidden</p> --><p>Caf&eacute; &#8212; 5 &lt; 6</p>
<aside>See also</aside><form><p>Your name</p></form><section id="comments"><p>I am the first to comment on this.</p></section>
</article><footer>&copy; all</footer></body>"""


def test_page_text():
    assert main_text.main_text(PAGE) == "Stone & river\n\nThe first bold line goes on.\n\nCafé — 5 < 6"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p") == ""


@pytest.mark.parametrize("wrapper,element", [
    *itertools.product(['div class="site has-sidebar"', 'div class="no-sidebar"', 'div class="post has-comments"',
                        'form id="page" action="/"', 'form class="search"'], ["article", "main", "div"]),
    ('div id="sidebar"', "article"), ('div id="sidebar"', "main")])
def test_wrappers_of_a_whole_page_keep_its_text(wrapper, element):
    text = "It was in the morning that the people of the town went to the river, and there they saw what had been left."
    page = (f'<header>Home</header><{wrapper}><nav>All pages</nav><{element}><p>{text}</p></{element}>'
            f'<div class="comments-area"><article class="comment"><p>That is what I have said to you.</p></article></div>'
            f'</{wrapper.split()[0]}><footer>The end of it</footer>')
    assert main_text.main_text(page) == text


def test_articles_beside_the_text_stay_out():
    text = "It was in the morning that the people of the town went to the river, and there they saw what had been left."
    page = (f'<article><p>{text}</p></article><div class="related"><article><p>More of it</p></article></div>'
            "<form><p>What is it that you have to say to us?</p></form>")
    assert main_text.main_text(page) == text


def test_short_blocks_follow_their_neighbours():
    text = "It was in the morning that the people of the town went to the river, and there they saw what had been left. "
    links = "<p><a href='/x'>one more page</a></p>" * 3
    page = f"{links}<p>Share</p>{links}<div><h2>A title</h2><p>{text * 2}</p><p>Yes.</p><p>{text * 2}</p></div>{links}"
    assert main_text.main_text(page) == "\n\n".join(["A title", (text * 2).strip(), "Yes.", (text * 2).strip()])


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, None, "u", 5), (2, "<p>x", None, None)], "page_id long, html string, url string, text int")
    found = main_text.extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text"] and found.count() == 2


@pytest.mark.parametrize("job,table", [
    (queries.packed_sequences, None), (queries.near_duplicate_groups, "documents"), (queries.benchmark_hits, "documents"),
    (queries.toxicity_scores, "documents"), (queries.document_languages, "documents"), (queries.nearest_embeddings, None),
    (queries.url_verdicts, "pages"), (queries.page_texts, "pages"), (queries.license_notices, None),
    (queries.token_length_histogram, None)])
def test_jobs_run_on_tables_with_nulls_and_repeats(spark, job, table):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = job(spark, root).count()
    assert rows == spark.read.parquet(f"{root}/{table}.parquet").count() if table else rows > 0


def test_stray_quotes_in_tags_lose_no_text():
    text = "It was in the morning that the people of the town went to the river, and there they saw what had been left."
    for tag in ('p title="5" wide"', "p it's", 'p title= "a > b" x', "p class='x' \"", 'p data-a=5" data-b', "p =", 'p title=""'):
        page = f"<article><{tag}>{text}</p><p title=\"7\" high\">{text} Again.</p><p>{text} The end.</p></article>"
        assert main_text.main_text(page) == "\n\n".join([text, f"{text} Again.", f"{text} The end."])


def test_time_grows_with_the_length_of_broken_pages():
    def seconds(n):
        page = "<div>" * n + "</section>" * n + "<p a=" * n
        start = time.perf_counter()
        main_text.main_text(page)
        return time.perf_counter() - start

    seconds(2000)
    assert min(seconds(40_000) for _ in range(3)) < 60 * min(seconds(4000) for _ in range(3))
