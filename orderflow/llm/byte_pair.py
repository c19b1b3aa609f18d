"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside each task."""

from __future__ import annotations

import base64
import heapq
import os
import re
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.repeats import columns

#: The split pattern that belongs to the rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Unicode white space.  White space and what follows it up to the next white space is split alone:
#: no match of the pattern reaches across the end of such a stretch.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

#: Stretches that are one match of the pattern, which most are.
_PLAIN = re.compile(" ?[A-Za-z]+").fullmatch

#: Bytes of text encoded at once, words in one recursive query, and bytes of memory for stretches
#: remembered between slices, of which each takes about ``_ENTRY`` besides its text and ids.
_SLICE, _WORDS, _REMEMBERED, _ENTRY = 2_000_000, 12_000, 100_000_000, 250

#: The recursion keeps every step of a word, so longer ones (in bytes) are merged one at a time.
_LONG = 500

# Each word is its row of tokens between two -1, and the rank of each adjacent pair (2147483647: none).
# A step replaces the leftmost pair of least rank by its merged token and looks up its two new neighbours.
_ENCODE = """
WITH RECURSIVE step(word, toks, ranks, least) AS (
    SELECT *, list_min(ranks) FROM (
        SELECT word, list_prepend(-1, list_append(list(tok ORDER BY pos), -1)) AS toks,
               list_prepend(2147483647, list(coalesce(merged, 2147483647) ORDER BY pos)) AS ranks
        FROM letters LEFT JOIN merges USING (pair) GROUP BY word)
    UNION ALL
    SELECT *, list_min(ranks) FROM (
        SELECT word, toks[:i - 1] || [least] || toks[i + 2:] AS toks,
               ranks[:i - 2] || [coalesce(l.merged, 2147483647), coalesce(r.merged, 2147483647)] || ranks[i + 2:] AS ranks
        FROM (SELECT *, list_position(ranks, least) AS i FROM step WHERE least < 2147483647)
        LEFT JOIN merges l ON l.pair = toks[i - 1]::BIGINT * 4294967296 + least
        LEFT JOIN merges r ON r.pair = least::BIGINT * 4294967296 + toks[i + 2])
)
SELECT word, toks[2:-2] AS ids FROM step WHERE least = 2147483647 ORDER BY word
"""

# The vocabulary is one row: a list with the bytes of each id at place id + 1.  An id that it lacks adds nothing.
_DECODE = """
SELECT word, unhex(array_to_string(list_transform(ids, lambda id: hex[greatest(id + 1, 0)]), '')) AS text
FROM encoded, vocabulary ORDER BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids, from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def coding_tables(ranks: dict[bytes, int]) -> dict[str, pa.Table]:
    """The merge table (each pair of tokens that makes a token, as one number) and the tokens' bytes, as the queries read them."""
    merges = [
        (ranks[token[:i]] * 2**32 + ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokens = {rank: token.hex() for token, rank in ranks.items()}
    return {
        "merges": pa.table({"pair": pa.array([p for p, _ in merges], pa.int64()), "merged": pa.array([r for _, r in merges], pa.int32())}),
        "vocabulary": pa.table({"hex": [[tokens.get(i) for i in range(max(tokens) + 1)]]}),
    }


class Codec:
    """The merge table in a DuckDB database of one task, and the stretches encoded so far."""

    def __init__(self, ranks: dict[bytes, int], tables: dict[str, pa.Table]) -> None:
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": tempfile.gettempdir()})
        self.split = regex.compile(SPLIT)
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        for name, table in tables.items():
            self._table(name, table)
        self.forget()

    def close(self) -> None:
        """Give the memory back, so that a worker that goes on to other tasks holds none of it."""
        self.forget()
        self.db.close()

    def _table(self, name: str, source: pa.Table) -> None:
        self.db.register("source", source)
        self.db.sql(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM source")
        self.db.unregister("source")

    def forget(self) -> None:
        """Start with no stretches, of which each has its ids as packed int32 numbers."""
        self.known: dict[str, bytes] = {}
        self.held = 0

    def merge_long(self, word: bytes) -> list[int]:
        """The same merging for one long word, with a heap of its pairs."""
        parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (rank := self.ranks.get(pair := parts[i] + parts[after[i]])) is not None:
                heapq.heappush(heap, (rank, i, len(pair)))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, size = heapq.heappop(heap)
            if parts[i] is None or (j := after[i]) >= len(parts) or len(parts[i]) + len(parts[j]) != size:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [self.ranks[p] for p in parts if p]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, by repeated merging until no pair of its tokens is in the merge table."""
        out = []
        for a in range(0, len(words), _WORDS):
            part = words[a : a + _WORDS]
            size = np.array([len(w) for w in part])
            number = np.repeat(np.arange(len(part), dtype=np.int32), size)
            place = np.arange(len(number)) - np.repeat(np.cumsum(size) - size, size)
            tok = self.byte_ids[np.frombuffer(b"".join(part), dtype=np.uint8)]
            pair = tok.astype(np.int64) << 32
            pair[:-1] += tok[1:]
            pair[np.cumsum(size) - 1] = -1
            self._table("letters", pa.table({"word": number, "pos": place, "tok": tok, "pair": pair}))
            ids = self.db.sql(_ENCODE).to_arrow_table().column("ids").combine_chunks()
            packed = ids.values.to_numpy().astype(np.int32).tobytes()
            ends = (4 * ids.offsets.to_numpy().astype(np.int64)).tolist()
            out += [packed[i:j] for i, j in pairwise(ends)]
        return out

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each row of packed ids stands for, looked up in the vocabulary."""
        ends = np.cumsum([0, *map(len, ids)]) // 4
        rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
        self._table("encoded", pa.table({"word": np.arange(len(ids)), "ids": rows}))
        found = self.db.sql(_DECODE).to_arrow_table()
        texts = [b""] * len(ids)
        for i, text in zip(found.column("word").to_pylist(), found.column("text").to_pylist(), strict=True):
            texts[i] = text
        return texts

    def learn(self, stretches: set[str]) -> None:
        """Encode the words not met yet, once each, and put the new stretches together from them.

        A word is a stretch too, as the pattern leaves it whole, so both are remembered alike.
        """
        new = stretches - self.known.keys()
        rows = {s: self.split.findall(s) for s in new if not _PLAIN(s)}
        words = (new - rows.keys()).union(*rows.values()) - self.known.keys()
        found, short, texts = {}, [], []
        for p in words:
            word = p.encode()
            if (rank := self.ranks.get(word)) is not None:
                found[p] = rank.to_bytes(4, "little")
            elif len(word) > _LONG:
                found[p] = np.array(self.merge_long(word), dtype="<i4").tobytes()
            else:
                short.append(p)
                texts.append(word)
        found.update(zip(short, self.encode_words(texts), strict=True))
        self.known |= found
        joined = {s: b"".join([self.known[p] for p in row]) for s, row in rows.items() if len(row) > 1}
        self.known |= joined
        self.held += sum(sum(map(len, part)) + sum(map(len, part.values())) + _ENTRY * len(part) for part in (found, joined))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        stretches = [_STRETCH.findall(t) for t in texts]
        if self.held > _REMEMBERED:
            self.forget()
        self.learn(set().union(*stretches))
        return [b"".join([self.known[s] for s in row]) for row in stretches]


def _shared_ranks(spark: SparkSession, rank_file: str | None):
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return spark.sparkContext.broadcast((ranks, coding_tables(ranks)))


def _slices(rows: Iterable[tuple[object, bytes | None]]) -> Iterator[list[tuple[object, str]]]:
    """Rows in groups of about ``_SLICE`` bytes; a longer text is a group of its own."""
    group, size = [], 0
    for key, text in rows:
        if group and size + len(text or b"") > _SLICE:
            yield group
            group, size = [], 0
        group.append((key, (text or b"").decode()))
        size += len(text or b"")
    if group:
        yield group


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode every text: doc_id, ids (token ids) and decoded (the bytes that the ids stand for).

    ``rank_file`` lists token bytes in base64 and their ranks; by default it is taken from the
    folder in the environment variable TOKENIZER_DIR.  Its size, a vocabulary, bounds what is
    broadcast.  The split pattern's matches are encoded separately, without special tokens.

    A NULL or empty text has no ids.  Repeated rows, and rows without a doc_id, are encoded like any
    other.  Other columns are ignored; an empty table gives an empty one.
    """
    ranks = _shared_ranks(docs.sparkSession, rank_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(Codec(*ranks.value)) as codec:
            for group in (group for batch in batches for group in _slices(columns(batch, "doc_id", "text"))):
                ids = codec.encode([t for _, t in group])
                ends = (np.cumsum([0, *map(len, ids)]) // 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([d for d, _ in group], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))),
                        pa.array(codec.decode(ids), pa.binary()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode token ids: doc_id and text, from doc_id and ids.  NULL or no ids give an empty text."""
    ranks = _shared_ranks(encoded.sparkSession, rank_file)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(Codec(*ranks.value)) as codec:
            for batch in batches:
                texts = codec.decode([np.array(row or [], dtype=np.int32).tobytes() for row in batch.column("ids").to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([t.decode(errors="replace") for t in texts], pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(decode, "doc_id long, text string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
