"""Removal of long repeated byte strings with a family of suffix arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.hashing import SpanHasher, as_bytes, sliding
from orderflow.llm.repeats import Entries, columns, covered, repeated_places


class SuffixLevels:
    """Suffix arrays whose sizes grow geometrically.

    Each array holds suffixes of the texts in the order of the fingerprint of their first
    ``min_bytes`` bytes, with the earliest place where each begins.  Only equality over that length
    matters, so fingerprints stand in for the alphabet.  A new batch becomes an array of its own;
    while the last array is no longer than the new one, the two are merged.  So n suffixes are moved
    log(n) times, and a look-up scans log(n) arrays.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    @staticmethod
    def _sorted(key: np.ndarray, doc: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((position, doc, key))
        key = key[order]
        order = order[first := np.append(True, key[1:] != key[:-1])]
        return key[first], doc[order], position[order]

    def add(self, key: np.ndarray, doc: np.ndarray, position: np.ndarray) -> None:
        if not len(key):
            return
        level = self._sorted(key, doc, position)
        while self.levels and len(self.levels[-1][0]) <= len(level[0]):
            level = self._sorted(*(np.concatenate(pair) for pair in zip(self.levels.pop(), level, strict=True)))
        self.levels.append(level)

    def came_earlier(self, key: np.ndarray, doc: np.ndarray, position: np.ndarray) -> np.ndarray:
        """For each suffix, whether one that begins alike lies earlier in the levels."""
        found = np.zeros(len(key), dtype=bool)
        for keys, docs, positions in self.levels:
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            found |= (keys[at] == key) & ((docs[at] < doc) | (docs[at] == doc) & (positions[at] < position))
        return found


def later_suffixes(batches: list[Entries]) -> tuple[np.ndarray, np.ndarray]:
    """The (doc, position) of all suffixes that begin like an earlier one, in any batch."""
    levels, found = SuffixLevels(), []
    for e in batches:
        levels.add(e.key, e.doc, e.position)
    for e in batches:
        later = levels.came_earlier(e.key, e.doc, e.position)
        found.append((e.doc[later], e.position[later]))
    return np.concatenate([d for d, _ in found]), np.concatenate([p for _, p in found])


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` long string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or at an earlier byte of the same document.
    Strings are judged on the input, and copies may overlap.  Returns doc_id, n_bytes, n_removed,
    n_spans (removed runs) and kept (the remaining bytes, binary: a cut may split a character).

    The suffixes to compare are found sparsely: in each string of ``min_bytes`` bytes, the half-length
    piece with the smallest fingerprint is its site, the same one in every copy.

    A NULL text counts as empty.  Rows without a doc_id are returned whole.  Rows that share a doc_id
    lose what was found in any of them.  Other columns are ignored; an empty table gives an empty one.
    """
    half = min_bytes // 2
    reach = min_bytes - half

    def sites(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = as_bytes(text)
        if len(data) < min_bytes:
            return (np.zeros(0, dtype=np.uint64),) * 3
        spans = SpanHasher(data)
        pieces = spans.every(half)
        least = np.zeros(len(pieces) + reach, dtype=np.uint64)
        least[reach : len(pieces)] = sliding(pieces, reach + 1, np.minimum)
        at = np.flatnonzero(sliding(least, reach + 1, np.maximum) == pieces)
        low, high = np.maximum(at - reach, 0), np.minimum(at + min_bytes, len(data))
        return pieces[at], spans(low, high) + (at - low).astype(np.uint64), at

    def windows(text: bytes, opened: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = as_bytes(text)
        last = len(data) - min_bytes
        start = np.flatnonzero(covered(last + 1, np.maximum(opened - reach, 0), np.minimum(opened, last) + 1))
        return SpanHasher(data)(start, start + min_bytes), start

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, at, starts in columns(batch, "doc_id", "text", "sites", "windows"):
                data = as_bytes(text)
                gone = np.zeros(len(data), dtype=bool)
                if at or starts:
                    at, starts = np.array(at, dtype=np.int64), np.array(starts, dtype=np.int64)
                    # Of rows that share a doc_id, another one's places may lie beyond this text.
                    low = np.minimum(np.concatenate([np.maximum(at - reach, 0), starts]), len(data))
                    high = np.minimum(np.concatenate([at, starts]) + min_bytes, len(data))
                    gone = covered(len(data), low, high)
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((doc, len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    kinds = [pa.int64()] * 4 + [pa.binary()]
    places = repeated_places(docs, sites, windows, within=True, later_copies=later_suffixes)
    return places.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats of 100 bytes or more, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_bytes(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
