"""Language identification with a string kernel, Nyström landmarks and kernel ridge regression."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.hashing import mix
from orderflow.llm.repeats import columns
from orderflow.llm.samples import fold, sample_by_class

#: The spectrum: presence of all character n-grams of these lengths, hashed into this many features.
GRAMS = (1, 2, 3)
FEATURES = 1 << 14

_LETTER = regex.compile(r"\p{L}")
_BATCH = 64


def spectrum(text: str) -> np.ndarray:
    """The features of the n-grams that occur in a text, letters in lower case."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", errors="surrogatepass"), dtype=np.uint32).astype(np.uint64)
    present = np.zeros(FEATURES, dtype=bool)
    for n in GRAMS:
        if len(chars) >= n:
            grams = np.zeros(len(chars) - n + 1, dtype=np.uint64)
            for k in range(n):
                grams = (grams << np.uint64(21)) | chars[k : k + len(grams)]
            present[mix(grams + np.uint64(n)) % np.uint64(FEATURES)] = True
    return present


def presence(texts: list[str]) -> np.ndarray:
    """One row per text: its spectrum scaled to length 1, so that a product of rows is the kernel."""
    rows = np.array([spectrum(t) for t in texts], dtype=np.float32).reshape(len(texts), FEATURES)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Languages and, for each, the regression weights of the features, landmarks multiplied in."""

    languages: list[str]
    weights: np.ndarray
    offset: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its score: a softmax over the regression values."""
        values = presence(texts) @ self.weights + self.offset
        odds = np.exp(8 * (values - values.max(axis=1, keepdims=True)))
        return [self.languages[i] for i in values.argmax(axis=1)], (odds / odds.sum(axis=1, keepdims=True)).max(axis=1)


def train(texts: list[tuple[str, str]], landmarks: int = 512, ridge: float = 0.1, seed: int = 3) -> LanguageModel:
    """One-versus-rest kernel ridge regression on the Nyström features of ``landmarks`` of the texts."""
    languages = sorted({language for _, language in texts})
    order = np.random.default_rng(seed).permutation(len(texts))
    marks = presence([texts[i][0] for i in order[:landmarks]])
    # K(x, marks) @ root maps a text to features whose products approximate the kernel.
    value, vector = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = value > 1e-6
    root = vector[:, kept] / np.sqrt(value[kept])
    parts = [order[a : a + _BATCH] for a in range(0, len(order), _BATCH)]
    mapped = np.concatenate([presence([texts[i][0] for i in part]) @ marks.T for part in parts]) @ root
    target = np.array([[1.0 if texts[i][1] == language else -1.0 for language in languages] for i in order])
    offset = target.mean(axis=0)
    solution = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ (target - offset))
    return LanguageModel(languages, (marks.T @ (root @ solution)).astype(np.float32), offset.astype(np.float32))


def fit_language(docs: DataFrame, per_language: int = 1000, folds: int = 4, holdout: int = 2) -> LanguageModel | None:
    """Learn from at most ``per_language`` documents of each language, none of them in fold ``holdout``."""
    usable = docs.where(F.col("lang").isNotNull() & (fold("doc_id", folds) != holdout))
    chosen = sample_by_class(usable, "lang", per_language).select("doc_id")
    # The number of languages times per_language bounds the sample.
    found = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen.distinct()), "doc_id")
    rows = sorted({(r.doc_id, r.text, r.lang) for r in found.where("text is not null").collect()})
    rows = [(text, language) for _, text, language in rows if _LETTER.search(text)]
    return train(rows) if rows else None


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred and score (0 to 1).

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text without a model
    (None: nothing to learn from).  Repeated rows, and rows without a doc_id, are treated like any other.
    Other columns are never read; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or b"").decode() for (text,) in columns(batch, "text")]
            language, score = ["und"] * len(texts), np.zeros(len(texts))
            known = [i for i, text in enumerate(texts) if shared.value and _LETTER.search(text)]
            for a in range(0, len(known), _BATCH):
                part = known[a : a + _BATCH]
                named, score[part] = shared.value.predict([texts[i] for i in part])
                for i, name in zip(part, named, strict=True):
                    language[i] = name
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted language, its score, and whether the document was held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_language(docs, fit_language(docs))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
