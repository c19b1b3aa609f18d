"""Document fingerprints by consistent weighted sampling, and their likeness to neighbouring texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.hashing import SpanHasher, as_bytes, word_bounds
from orderflow.llm.repeats import columns

#: Terms are hashed into this many features; the sampling variables of each are tabulated once.
FEATURES = 1 << 15


@cache
def _variables(samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each feature and sample: r and log(c) of gamma(2, 1) variables, and a uniform beta."""
    rng = np.random.default_rng(samples)
    shape = (FEATURES, samples)
    r = rng.gamma(2.0, 1.0, shape)
    return r.astype(np.float32), np.log(rng.gamma(2.0, 1.0, shape)).astype(np.float32), rng.random(shape).astype(np.float32)


def signature(text: bytes, samples: int) -> np.ndarray:
    """One 16-bit value for each sample.

    Two texts agree in a sample with a probability equal to the generalised Jaccard similarity of
    their word counts (the sum of the smaller counts over the sum of the larger ones), but for
    hashing: features are shared by terms, and one value in 65,536 agrees by chance.
    """
    data = as_bytes(text)
    terms = SpanHasher(data)(*word_bounds(data)) % np.uint64(FEATURES)
    if not len(terms):
        return np.zeros(samples, dtype=np.uint16)
    counts = np.bincount(terms.astype(np.int64), minlength=FEATURES)
    feature = np.flatnonzero(counts)
    r, log_c, beta = (table[feature] for table in _variables(samples))
    step = np.floor(np.log(counts[feature]).astype(np.float32)[:, None] / r + beta)
    winner = np.argmin(log_c - r * (step - beta + 1), axis=0)
    chosen = feature[winner] * 40503 + step[winner, np.arange(samples)].astype(np.int64) * 9973
    return ((chosen ^ (chosen >> 16)) & 0xFFFF).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.mean(a == b))


def with_next(docs: DataFrame) -> DataFrame:
    """Documents dealt out in ranges of doc_id, each range followed by the first row of the next.

    Returns range, turn (true for that further row, which closes the range), doc_id and text, each
    range in order within one task.  The last range is followed by the first row of all.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / partitions for i in range(partitions)]
    # One number for each partition; a range begins at the least doc_id that is not below it.
    cuts = np.array(sorted(set(texts.agg(F.percentile_approx("doc_id", shares, 10_000)).head()[0] or [])), dtype=np.int64)

    @F.pandas_udf("long")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right"))

    known = texts.where("doc_id is not null")
    firsts = sorted(known.groupBy(range_of("doc_id").alias("range")).agg(F.min("doc_id").alias("first")).select("first", "range").collect())
    closing = np.array([first for first, _ in firsts], dtype=np.int64)
    closed = np.roll(np.array([number for _, number in firsts], dtype=np.int64), 1)

    @F.pandas_udf("array<long>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        """The range of each row and, for the first row of a range, also the one before it."""
        ids = ids.to_numpy()
        own = np.searchsorted(cuts, ids, side="right")
        at = np.searchsorted(closing, ids) if len(closing) else own
        return pd.Series([[n, closed[i]] if i < len(closing) and closing[i] == d else [n] for n, i, d in zip(own, at, ids, strict=True)])

    nowhere = F.lit(-(2**63)).cast("long")  # before every cut
    return (
        texts.select(F.posexplode(ranges_of(F.coalesce("doc_id", nowhere))).alias("nth", "range"), "doc_id", "text")
        .select("range", (F.col("nth") > 0).alias("turn"), "doc_id", "text")
        .repartition(partitions, "range")
        .sortWithinPartitions("range", "turn", "doc_id", F.xxhash64("text"))
    )


def fingerprint_documents(docs: DataFrame, samples: int = 64) -> DataFrame:
    """Fingerprint every text, and an edited version of it whose second half comes from the next document.

    The edited text replaces the last floor(n_chars / 2) characters by as many of the next document's
    first ones (or all it has), in the order of doc_id; the last document is followed by the first.
    Returns doc_id, n_chars, edited (the text), fingerprint and edited_fingerprint (hexadecimal),
    and near_edited and near_next: the share of equal samples with the edited and with the next text.

    A NULL text counts as empty; texts without words have equal fingerprints.  Rows that share a doc_id
    follow one another in a fixed order.  Rows without a doc_id come first, followed by nothing.  Other
    columns are ignored; an empty table gives an empty one.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the row that waits for the next one
        for batch in batches:
            rows = []
            for place, turn, doc, text in columns(batch, "range", "turn", "doc_id", "text"):
                mark = signature(text, samples)
                if before and before[0] == place:
                    rows.append(edited(*before[1:], text, mark))
                elif before:
                    rows.append(edited(*before[1:], b"", signature(b"", samples)))
                before = None if turn else (place, doc, text, mark)
            if rows:
                yield table(rows)
        if before:
            yield table([edited(*before[1:], b"", signature(b"", samples))])

    def edited(doc: int, text: bytes, mark: np.ndarray, after: bytes, next_mark: np.ndarray) -> tuple:
        chars = text.decode()
        half = len(chars) // 2
        new = chars[: len(chars) - half] + after[: 4 * half].decode(errors="ignore")[:half]
        new_mark = signature(new.encode(), samples)
        return doc, len(chars), new, mark.tobytes().hex(), new_mark.tobytes().hex(), likeness(mark, new_mark), likeness(mark, next_mark)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: fingerprints of its text and of the edited text, a digest of the latter, and the likenesses."""
    marked = fingerprint_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return marked.withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")
