"""A text quality classifier: averaged vectors of hashed words and character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.hashing import SpanHasher, as_bytes, mix, word_bounds
from orderflow.llm.repeats import columns
from orderflow.llm.samples import fold, sample_by_class

#: Hashed features: one table for words, pairs of words and character n-grams within words.
BUCKETS = 1 << 16
GRAMS = (2, 3, 4)


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's words, word pairs and character n-grams, and each one's share of all."""
    data = as_bytes(text)
    begin, end = word_bounds(data)
    if not len(begin):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32)
    spans = SpanHasher(data)
    words = spans(begin, end)
    # A pair of words is hashed by their difference, so all words that repeat at once share a feature.
    found = [words, mix(words[1:] - words[:-1])]
    left = np.zeros(len(data) + 1, dtype=np.int64)
    left[begin], left[end] = end, -end
    left = np.cumsum(left[:-1]) - np.arange(len(data))  # bytes from here to the end of the word
    for n in GRAMS:
        at = np.flatnonzero(left >= n)
        found.append(spans(at, at + n) + np.uint64(n))
    bucket, count = np.unique(np.concatenate(found) % np.uint64(BUCKETS), return_counts=True)
    return bucket.astype(np.int64), (count / count.sum()).astype(np.float32)


@dataclass
class QualityModel:
    """The learned model, reduced to one weight for each bucket: vectors times output layer."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        """The probability of label 1."""
        bucket, share = features(text)
        return float(1 / (1 + np.exp(-np.clip(self.weights[bucket] @ share + self.bias, -30, 30))))


def train(texts: list[tuple[bytes | None, int]], size: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Learn bucket vectors of ``size`` numbers and a softmax layer by stochastic gradient descent.

    Without texts, every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    examples = [(*features(text), label) for text, label in texts]
    steps = epochs * len(examples)
    for epoch in range(epochs):
        for k, i in enumerate(rng.permutation(len(examples))):
            bucket, share, label = examples[i]
            mean = share @ vectors[bucket]
            logits = mean @ output + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            wrong *= rate * (1 - (epoch * len(examples) + k) / steps)
            # The shares of one text sum to 1, so their common scale goes into the step of the vectors.
            vectors[bucket] -= np.outer(share / max(share.max(initial=0), 1e-9), output @ wrong)
            output -= np.outer(mean, wrong)
            bias -= wrong
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1000, holdout: int = 5) -> QualityModel:
    """Learn from at most ``per_class`` documents of each label, none of them in fold 0 of ``holdout``."""
    usable = labels.where(F.col("quality").isin(0, 1) & (fold("doc_id", holdout) != 0))
    chosen = sample_by_class(usable, "quality", per_class)
    # Two classes bound the sample, and with it what is broadcast and what reaches the driver.
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").collect()
    rows = sorted({(r.doc_id, r.text or "", r.quality) for r in rows})
    return train([(text.encode(), int(label)) for _, text, label in rows])


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and predicted (1 from ``threshold`` on).

    A NULL or empty text gets the score of the bias alone.  Repeated rows, and rows without a doc_id, are
    scored like any other.  Other columns are never read; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(text) for (text,) in columns(batch, "text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(text) >= threshold for (text,) in columns(batch, "text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability of good quality, the decision, and whether it was held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
