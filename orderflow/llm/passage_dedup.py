"""Removal of word passages that an earlier document already has, found from difference-cover anchors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.hashing import SpanHasher, as_bytes, run_hashes, word_bounds, word_hashes
from orderflow.llm.repeats import columns, covered, repeated_places


def difference_cover(period: int) -> np.ndarray:
    """A small set of residues whose differences give every residue of ``period``, chosen greedily."""
    cover, missing = [0], set(range(1, period))
    while missing:
        gain = lambda r: len(missing & {d % period for c in cover for d in (r - c, c - r)})
        best = max(range(period), key=gain)
        missing -= {d % period for c in cover for d in (best - c, c - best)}
        cover.append(best)
    return np.array(sorted(cover))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every word covered by ``min_words`` consecutive words that also stand in an earlier document.

    Words are runs of characters other than white space (space, tab to carriage return), compared
    unchanged.  Earlier means a smaller doc_id; repeats within one document stay.  Windows are judged
    on the input.  Returns doc_id, n_words, n_removed and kept (the remaining words joined by spaces).

    Anchors are hashed only where the word's number modulo a period is in a difference cover.  Two
    copies of a passage, wherever they start, then have an anchor in common within the first
    period of words, and from there the match is extended both ways.

    A NULL text has no words.  Rows without a doc_id are returned whole.  Rows that share a doc_id lose
    what was found in any of them.  Other columns are ignored; an empty table gives an empty one.
    """
    period = max(1, min_words * 3 // 5 + 1)
    anchor = min_words - period + 1
    residues = np.isin(np.arange(period), difference_cover(period))

    def sites(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = word_hashes(text)
        if len(words) < min_words:
            return (np.zeros(0, dtype=np.uint64),) * 3
        runs = run_hashes(words, anchor)
        at = np.flatnonzero(np.resize(residues, len(runs)))
        low, high = np.maximum(at - period + 1, 0), np.minimum(at + min_words, len(words))
        context = SpanHasher(words.view(np.uint8))(low * 8, high * 8) + (at - low).astype(np.uint64)
        return runs[at], context, at

    def windows(text: bytes, opened: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs = run_hashes(word_hashes(text), min_words)
        near = covered(len(runs), np.maximum(opened - period + 1, 0), np.minimum(opened + 1, len(runs)))
        start = np.flatnonzero(near)
        return runs[start], start

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, at, starts in columns(batch, "doc_id", "text", "sites", "windows"):
                begin, end = word_bounds(as_bytes(text))
                gone = np.zeros(len(begin), dtype=bool)
                if at or starts:
                    at, starts = np.array(at, dtype=np.int64), np.array(starts, dtype=np.int64)
                    # Of rows that share a doc_id, another one's places may lie beyond this text.
                    low = np.minimum(np.concatenate([np.maximum(at - period + 1, 0), starts]), len(begin))
                    high = np.minimum(np.concatenate([at, starts]) + min_words, len(begin))
                    gone = covered(len(begin), low, high)
                kept = b" ".join(text[a:b] for a, b in zip(begin[~gone].tolist(), end[~gone].tolist(), strict=True))
                rows.append((doc, len(begin), int(gone.sum()), kept.decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    names = ["doc_id", "n_words", "n_removed", "kept"]
    kinds = [pa.int64()] * 3 + [pa.string()]
    return repeated_places(docs, sites, windows, within=False).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as part of passages of 50 or more that came earlier, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_passages(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
