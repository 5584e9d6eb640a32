"""Count tokens exactly for every context limit from one histogram of document lengths.

Documents are encoded and aggregated by their length in tokens.  Running sums over the histogram, which has one row per
distinct length, then answer for any limit how many documents fit, how many tokens there are and how many are left if
every document is cut at the limit.

A null or empty text has length 0.  Repeated rows count each, and an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marshlens.llm.packing import encoder, read_vocabulary
from marshlens.llm.words import batches_of_text


def token_lengths(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per document with its `length` in tokens.  vocabulary: a rank file, see `packing.pack_documents`."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    known = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(known.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in batches_of_text(texts):
                lengths = [len(encode(t)) for t in texts[part]]
                yield pa.record_batch([pa.array(lengths, pa.int64())], names=["length"])

    return docs.select("text").mapInArrow(measure, "length long")


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per distinct length, taken as a context limit.

    documents have that length, fitting at most that, longer more.  total_tokens counts those of all fitting documents,
    truncated_tokens those left of all documents if each is cut at the limit, and quantile is the share that fits.
    """
    counts = token_lengths(docs, vocabulary).groupBy("length").agg(F.count("*").alias("documents"))
    up_to = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    beyond = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(beyond), F.lit(0))
    out = counts.select(
        "length", "documents", F.sum("documents").over(up_to).alias("fitting"), longer.alias("longer"),
        F.sum(F.col("length") * F.col("documents")).over(up_to).alias("total_tokens"))
    return out.select("*", (F.col("total_tokens") + F.col("longer") * F.col("length")).alias("truncated_tokens"),
                      (F.col("fitting") / (F.col("fitting") + F.col("longer"))).alias("quantile"))


def truncated_total(limit: int) -> Column:
    """Aggregate over a histogram: tokens left if every document is cut at any `limit`."""
    return F.coalesce(F.sum(F.least("length", F.lit(limit)) * F.col("documents")), F.lit(0))
