"""Score documents for toxicity from the character n-grams of their words.

A text is a bag of hashed n-grams.  Their embeddings are averaged, and a linear softmax over the two classes reads the
average; both are trained together with numpy.  A misspelt or inflected insult shares most n-grams with the known one,
so it is caught though the model never saw it.  Repetition counts by the square root, so that a repeated line doesn't
outweigh the rest of a text.

Once trained, each n-gram adds a fixed amount to the score, so scoring is one table lookup per n-gram.  A null text or
one without words gets the score of an empty bag, close to the share of toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marshlens.llm.samples import labelled_sample
from marshlens.llm.subwords import ngram_hashes
from marshlens.llm.words import batches_of_text

SIZES = (3, 4, 5)
BITS = 18
PRIOR = 200.0
SCALE = 50.0
#: Characters that are hashed at once; an n-gram takes some forty bytes meanwhile.
CHARACTERS = 1 << 19


def bags(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct buckets of every text, their weights in its average, and the text that each one comes from."""
    hashes, owner = ngram_hashes(texts, SIZES)
    keys = np.sort(owner.astype(np.int64) << BITS | (hashes >> np.uint32(32 - BITS)))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    weights = np.sqrt(np.diff(np.append(first, len(keys))))
    keys = keys[first]
    owner = keys >> BITS
    total = np.bincount(owner, weights, minlength=len(texts)) + PRIOR
    return (keys & ((1 << BITS) - 1)).astype(np.int32), (SCALE * weights / total[owner]).astype(np.float32), owner


class SubwordClassifier:
    """Averaged n-gram embeddings under a two-class softmax, reduced to one score per n-gram after training."""

    def __init__(self, scores: np.ndarray, bias: float):
        self.scores, self.bias = scores, bias

    @classmethod
    def train(cls, texts: Sequence[str | None], toxic: Sequence[int], share: float, size: int = 4, epochs: int = 12,
              batch: int = 32) -> SubwordClassifier:
        """share: that of toxic documents among all, which the sample need not have."""
        if len(set(toxic)) < 2:
            return cls(np.zeros(1 << BITS, dtype=np.float32), 8.0 if share >= 1 else -8.0)
        random = np.random.default_rng(11)
        held, counts = [], []
        for part in batches_of_text(texts, CHARACTERS):
            buckets, weights, owner = bags(texts[part])
            held.append((buckets, weights))
            counts.append(np.bincount(owner, minlength=part.stop - part.start))
        buckets, weights = (np.concatenate([x[k] for x in held]) for k in (0, 1))
        bounds = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
        del held
        target = np.asarray(toxic, dtype=np.float32)
        vectors = random.uniform(-0.1, 0.1, (1 << BITS, size)).astype(np.float32)
        # N-grams start with small steps, so that common ones are learnt before rare ones tell single documents apart.
        steps = np.full(1 << BITS, 10.0, dtype=np.float32)
        output, output_steps = random.normal(0, 1, size).astype(np.float32), np.full(size, 1e-8, dtype=np.float32)
        bias, bias_steps = 0.0, 1e-8
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(texts)), max(1, len(texts) // batch)):
                at = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in rows])
                owner = np.repeat(np.arange(len(rows)), bounds[rows + 1] - bounds[rows])
                used, place = np.unique(buckets[at], return_inverse=True)
                mean = np.stack([np.bincount(owner, vectors[used, k][place] * weights[at], minlength=len(rows))
                                 for k in range(size)], axis=1)
                error = 1 / (1 + np.exp(-np.clip(mean @ output + bias, -30, 30))) - target[rows]
                pull = np.bincount(place, error[owner] * weights[at], minlength=len(used))
                steps[used] += pull ** 2
                vectors[used] -= np.outer(0.3 * pull / np.sqrt(steps[used]), output)
                slope = error @ mean
                output_steps += slope ** 2
                output -= 0.05 * slope / np.sqrt(output_steps)
                bias_steps += error.sum() ** 2
                bias -= 0.1 * error.sum() / np.sqrt(bias_steps)
        sampled = target.mean()
        prior = np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
        return cls(vectors @ output, float(bias + prior))

    def __call__(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        buckets, weights, owner = bags(texts)
        z = np.bincount(owner, self.scores[buckets] * weights, minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8_000) -> DataFrame:
    """`docs` with a column `toxicity` from 0 to 1, replaced if there.  labels: doc_id and toxic (0, 1 or null).

    The classifier learns from at most `sample` labelled documents, as many toxic as clean ones if there are enough.
    Without labels of both kinds, every text scores near the share of the one kind, or near 0 without any.
    """
    texts, toxic, counts = labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), sample)
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    model = docs.sparkSession.sparkContext.broadcast(SubwordClassifier.train(texts, toxic, share))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            parts = [model.value(texts[part]) for part in batches_of_text(texts, CHARACTERS)]
            yield batch.append_column("toxicity", pa.array(np.concatenate([np.empty(0), *parts]), pa.float64()))

    rows = docs.drop("toxicity")
    return rows.mapInArrow(score, T.StructType([*rows.schema.fields, T.StructField("toxicity", T.DoubleType())]))
