"""Prepare a folder's documents for language-model training, stage by stage.

Toxic documents and those in no known language go, one document of each group of near copies stays, benchmark passages
are cut out, and what is left is packed into training sequences.  Each stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marshlens.llm.decontamination import remove_passages
from marshlens.llm.language_id import identify_language
from marshlens.llm.near_duplicates import group_near_duplicates
from marshlens.llm.packing import pack_documents
from marshlens.llm.storage import stored
from marshlens.llm.toxicity import score_toxicity
from marshlens.sources.tables import read_table

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.3."""
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return scored.where(scored["toxicity"] < TOXIC).select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in one of the languages that the labelled documents hold."""
    found = identify_language(docs, docs)
    return found.where(found["lang_known"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles, and all others.

    Rows with the same id are one document, of which one row stays; rows without an id stay.
    """
    groups = stored(group_near_duplicates(docs, words=5, percent=80), "near-duplicate-groups").where("doc_id is not null")
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    repeated = stored(repeated, "repeated-documents")
    # Stored, so that Spark knows how few they are and needn't shuffle the texts to leave them out.
    copies = stored(groups.where("not kept").select("doc_id").distinct(), "dropped-documents")
    left = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return left
    first = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(first.select(*docs.columns))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that repeat ten words or more of a benchmark item."""
    return remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their token ids and their places in sequences of 1024 tokens."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
