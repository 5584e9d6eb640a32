"""Corpus jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marshlens.llm import (
    decontamination, language_id, license_scan, main_text, near_duplicates, packing, source_mix, token_counts, toxicity,
    url_filter, vector_search,
)
from marshlens.llm.samples import held_out
from marshlens.sources.tables import read_table

#: Sites that are always taken or never; the longest rule that fits decides.
SITE_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)

#: Weights of the sources at the start and the end of the training, taken in turn; they weigh 5, 2 and 1 on the whole.
SOURCE_WEIGHTS = ((6.0, 4.0), (2.0, 2.0), (0.0, 2.0))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, linked at 85% shared three-word shingles."""
    return near_duplicates.group_near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats ten-word passages of benchmark items, and of which items."""
    found = decontamination.find_passages(
        read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate(F.arrays_zip("hit_from", "hit_to"), F.lit(0).cast("long"),
                        lambda n, run: n + run["hit_to"] - run["hit_from"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a quarter of the documents is never learnt from."""
    scored = toxicity.score_toxicity(
        read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language; a quarter of the documents is never learnt from."""
    found = language_id.identify_language(
        read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "documents"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth id."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is taken, by site rules or else by what the URL looks like."""
    return url_filter.judge_urls(read_table(spark, root, "pages", ["page_id", "url"]), SITE_RULES)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page, without menus, adverts, notices and the like."""
    found = main_text.extract_main_text(read_table(spark, root, "pages", ["page_id", "url", "html"]))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license notices in every document."""
    return license_scan.find_notices(read_table(spark, root, "documents", ["doc_id", "text"]))


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by document length, with totals for every context limit."""
    return token_counts.length_histogram(read_table(spark, root, "documents", ["text"]))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How much each document gives to a training mix of all sources, in the order of the training."""
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"])
    # One row per source: their number stays small however many documents there are.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.array(*map(F.lit, pair)) for pair in SOURCE_WEIGHTS))
    schedules = docs.select("source").distinct().select("source", F.get(weights, turn % len(SOURCE_WEIGHTS)).alias("weights"))
    return source_mix.mix_sources(docs, schedules)
