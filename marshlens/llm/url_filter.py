"""Judge URLs by site rules, and where none fits by two character models learnt from the URLs that rules decide.

A variable-order Markov model of accepted URLs and one of rejected URLs give each character of a URL a probability from
the characters before it: the estimate for the longest context is smoothed with that for the next shorter one.  The
log-likelihood difference per character decides, against a threshold calibrated on a quarter of the ruled URLs that
the models don't learn from.  N-gram counts lie in a table with a row per n-gram.  A character's probability depends only on
the n-gram of the largest size that it ends, so each distinct one is judged once, and a URL gets the mean of its own.

A null URL or one without `://` has an empty host and path, and no rule fits it.  If no rule decides any URL, the
method allows everything; if all ruled URLs agree, URLs like them are judged like them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshlens.llm.storage import stored

ORDER = 4
SMOOTHING = 2.0
CHARACTERS = 96.0


class Rule(NamedTuple):
    """Allow or block a host and its subdomains where the path starts like the rule's."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty if the URL is null or has no `://`; only A-Z are lower-cased, and only in the host."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, form, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the rule's text and verdict, or null.  Meant for a short, hand-written list."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                     ).otherwise(out)
    return out


def _ngrams(text: Column, size: int) -> Column:
    """The n-grams that end at each character from the ORDER-th on."""
    return F.transform(F.sequence(F.lit(ORDER), F.length(text)), lambda end: F.substring(text, end - size + 1, F.lit(size)))


def ngram_counts(texts: DataFrame) -> DataFrame:
    """How often accepted and rejected URLs hold each n-gram of up to ORDER characters.  texts: text, verdict."""
    grams = F.concat(*(_ngrams(F.col("text"), n) for n in range(ORDER + 1)))
    return texts.select("verdict", F.explode(grams).alias("part")).groupBy("part").agg(
        F.count_if(F.col("verdict") == "allow").alias("accepted"),
        F.count_if(F.col("verdict") == "block").alias("rejected"))


def ngram_scores(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """`grams` (distinct n-grams of ORDER characters) with a column value.

    It is log P(last character | those before it, accepted) - log P(last character | those before it, rejected).
    """
    ends = [F.substring("gram", ORDER - n + 1, n) for n in range(1, ORDER + 1)]
    contexts = [F.substring("gram", ORDER - n + 1, n - 1) for n in range(2, ORDER + 1)]
    read = grams.select("gram", F.posexplode(F.array(*ends, *contexts)).alias("at", "part")).join(counts, "part", "left")
    models = ("accepted", "rejected")
    found = read.groupBy("gram").agg(*(
        F.coalesce(F.max(F.when(F.col("at") == k, F.col(name))), F.lit(0)).alias(f"{name}{k}")
        for name in models for k in range(2 * ORDER - 1)))
    logs = []
    for name in models:
        every = F.coalesce(counts.where(F.col("part") == "").select(name).scalar(), F.lit(0))
        p = F.lit(1.0 / CHARACTERS)
        for n in range(1, ORDER + 1):
            context = F.col(f"{name}{ORDER + n - 2}") if n > 1 else every
            p = (F.col(f"{name}{n - 1}") + SMOOTHING * p) / (context + SMOOTHING)
        logs.append(F.log(p))
    return found.select("gram", (logs[0] - logs[1]).alias("value"))


def calibrated_threshold(scored: DataFrame) -> float:
    """Midway between the worst accepted and the worst rejected of the URLs kept for calibration, outliers aside."""
    def tail(verdict: str, share: float) -> Column:
        return F.percentile_approx(F.when(F.col("verdict") == verdict, F.col("score")), share, 1000)

    accepted, rejected = scored.where("calibrates").agg(tail("allow", 0.05), tail("block", 0.95)).first()
    return 0.0 if accepted is None or rejected is None else (accepted + rejected) / 2


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """`pages` (page_id, url) as page_id, host, path, rule and verdict, with the score of the character models."""
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = ruled.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
    text = F.concat(F.lit("^" * ORDER), "host", "path", F.lit("$"))
    ruled = ruled.select("page_id", "host", "path", "ruled.rule", "ruled.verdict", text.alias("text"),
                         (F.crc32(F.concat("host", "path").cast("binary")) % 4 == 2).alias("calibrates"))
    ruled = stored(ruled.withColumn("row", F.monotonically_increasing_id()), "url-texts")
    counts = stored(ngram_counts(ruled.where("verdict is not null and not calibrates")), "url-ngrams")
    grams = ruled.select("row", F.explode(_ngrams(F.col("text"), ORDER)).alias("gram"))
    values = stored(ngram_scores(grams.select("gram").distinct(), counts), "url-ngram-scores")
    scores = grams.join(values, "gram").groupBy("row").agg(F.avg("value").alias("score"))
    scored = stored(ruled.drop("text").join(scores, "row").drop("row"), "url-scores")
    method = F.when(F.col("score") >= calibrated_threshold(scored), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", method).alias("verdict"), "score")
