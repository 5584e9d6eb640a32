"""Tell the language of documents with Bloom filters of typical n-grams, one bit per language.

Every language has a Bloom filter of the n-grams that many of its documents hold.  The filters lie bit-sliced in one
table: an entry has one bit per language, so a lookup of an n-gram returns all languages that hold it.  Per language,
the hits over a whole text are counted and corrected for the share of false positives that its filter gives; the
language with the largest corrected share wins.

A text that is null or has no letter is `und` with score 0, as is every text if there was nothing to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marshlens.llm.samples import labelled_sample
from marshlens.llm.subwords import ngram_hashes
from marshlens.llm.words import batches_of_text

SIZES = (3, 4)
BITS = 20
UNKNOWN = "und"
#: The least part of a text's n-grams that its language must hold.  Held-out documents of learnt languages have 0.49 or more,
#: counted over their plain words; Italian, Dutch, Portuguese, Polish and Swedish texts had 0.41 at most.
KNOWN = 0.45
#: Characters that are hashed at once; an n-gram takes some forty bytes meanwhile.
CHARACTERS = 1 << 19
_LETTER = re.compile(r"[^\W\d_]")
_SECOND = np.uint32(0x9E3779B1)


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    second = hashes * _SECOND
    return hashes >> np.uint32(32 - BITS), (second ^ (second >> np.uint32(15))) * _SECOND >> np.uint32(32 - BITS)


class LanguageFilters:
    """Bit-sliced Bloom filters: row i of the table holds bit i of every language's filter."""

    def __init__(self, texts: Sequence[str | None], languages: Sequence[str], typical: float = 0.05):
        """typical: the share of a language's documents that must hold an n-gram."""
        self.languages = sorted(set(languages))
        bits = np.zeros((1 << BITS, len(self.languages)), dtype=bool)
        for k, language in enumerate(self.languages):
            own = [t for t, x in zip(texts, languages) if x == language]
            seen = []
            for part in batches_of_text(own, CHARACTERS):
                hashes, owner = ngram_hashes(own[part], SIZES)
                seen.append((np.unique(owner.astype(np.uint64) << np.uint64(32) | hashes)).astype(np.uint32))
            grams, often = np.unique(np.concatenate(seen), return_counts=True)
            for slots in _slots(grams[often >= typical * len(own)]):
                bits[slots, k] = True
        self.false_positive = bits.mean(axis=0) ** 2
        self.table = np.packbits(bits, axis=1, bitorder="little")

    def shares(self, texts: Sequence[str | None]) -> np.ndarray:
        """Per text and language, the part of the text's n-grams that the language holds, less the false positives."""
        hashes, owner = ngram_hashes(texts, SIZES)
        first, second = _slots(hashes)
        held = self.table[first] & self.table[second]
        total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        share = np.stack([
            np.bincount(owner, held[:, k >> 3] >> (k & 7) & 1, minlength=len(texts)) / total
            for k in range(len(self.languages))], axis=1)
        return np.maximum(share - self.false_positive, 0) / np.maximum(1 - self.false_positive, 1e-9)

    def __call__(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, its part, from 0 to 1, in the corrected hits of all, and whether it is a learnt one."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        share = self.shares(texts)
        best = share.argmax(axis=1)
        known = np.array([t is not None and _LETTER.search(t) is not None for t in texts], dtype=bool)
        score = np.where(known, share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-9), 0.0)
        learnt = known & (share.max(axis=1) >= KNOWN)
        # Numbers, addresses and keys are in no language; a text that holds many is judged by its plain words.
        again = np.flatnonzero(known & ~learnt)
        if len(again):
            learnt[again] = self.shares([plain_words(texts[i]) for i in again]).max(axis=1) >= KNOWN
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], score, learnt


def plain_words(text: str) -> str:
    """The words of a text that are made of letters alone, but for punctuation around them."""
    return " ".join(word for word in text.split() if word.strip(".,;:!?\"'()").isalpha())


def identify_language(docs: DataFrame, labelled: DataFrame, sample: int = 8_000) -> DataFrame:
    """`docs` with columns lang_pred, lang_score and lang_known, replaced if there.  labelled: doc_id, text and lang.

    lang_known tells whether the text is in one of the learnt languages at all; lang_pred is the likeliest of them anyway.
    Repeated rows are judged once each.

    The filters are made from at most `sample` labelled documents, shared evenly among the languages.
    """
    texts, languages, _ = labelled_sample(labelled, labelled.select("doc_id", F.col("lang").alias("label")), sample)
    filters = docs.sparkSession.sparkContext.broadcast(LanguageFilters(texts, languages))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [filters.value(texts[part]) for part in batches_of_text(texts, CHARACTERS)]
            languages = pa.array([x for languages, _, _ in found for x in languages], pa.string())
            scores = pa.array(np.concatenate([np.empty(0), *(s for _, s, _ in found)]), pa.float64())
            learnt = pa.array([bool(x) for _, _, known in found for x in known], pa.bool_())
            yield batch.append_column("lang_pred", languages).append_column("lang_score", scores).append_column("lang_known", learnt)

    rows = docs.drop("lang_pred", "lang_score", "lang_known")
    return rows.mapInArrow(identify, T.StructType([
        *rows.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
        T.StructField("lang_known", T.BooleanType())]))
