"""Token ids of many documents packed into rows of one length, ready to be read as matrices."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.byte_pair import RANK_FILE, SPLIT, WHITE, read_ranks
from orderflow.llm.repeats import columns


#: A run of white space so long that the split pattern's look-ahead could use up the stack.
_GAP = re.compile(f"[{WHITE}]{{1000,}}")


def encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """A function that encodes a text.  Long gaps are matched apart, by a pattern without look-ahead."""
    encoding = cache(lambda pattern: tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}))

    def encode(text: str) -> list[int]:
        ids, done = [], 0
        for gap in _GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))  # the last character belongs to the text that follows
            ids += encoding(SPLIT).encode_ordinary(text[done : gap.start()]) + encoding(r"\s+").encode_ordinary(text[gap.start() : end])
            done = end
        return ids + encoding(SPLIT).encode_ordinary(text[done:])

    return encode


class OpenRows:
    """Rows with space left, in a segment tree over the space: the tightest fit is found in log(length) steps."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def put(self, row: int, space: int) -> None:
        self.rows.setdefault(space, []).append(row)
        self._change(space, 1)

    def _change(self, space: int, by: int) -> None:
        at = space + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (row, space) of a row with the least space that holds ``size``."""
        at = size + self.leaves
        if not self.count[at]:
            # Up until a right neighbour has rows, then down to its leftmost one.
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        space = at - self.leaves
        self._change(space, -1)
        return self.rows[space].pop(), space


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Distribute pieces (each at most ``length``) over rows: the largest first, each into the tightest row."""
    rows: list[list[int]] = []
    spaces = OpenRows(length)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        row, space = spaces.take(size) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if space > size:
            spaces.put(row, space - size)
    return rows


def pack_documents(docs: DataFrame, length: int = 2048, rank_file: str | None = None, group_tokens: int = 4_000_000) -> DataFrame:
    """Encode all texts and pack their token ids into rows of ``length``.

    A document longer than a row is split into full rows and a rest, without loss.  Pieces are packed
    within groups of about ``group_tokens`` tokens of one task, so nothing is shuffled and memory is
    bounded by the group and the longest text.  Returns for each row:

    * ids: ``length`` token ids, as little-endian uint16 (uint32 for vocabularies over 65,535);
      the space left at the end repeats the first id beyond the vocabulary;
    * positions: ``length`` uint32 numbers that restart at 0 with each segment;
    * segment_ends: the cumulative segment lengths, from 0 on;
    * doc_ids and doc_starts: each segment's document and the number of its first token there.

    NULL and empty texts have no tokens, hence no segment.  Repeated rows are packed as often as they
    occur; a missing doc_id stays NULL.  Other columns are ignored; an empty table gives an empty one.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    filler = max(ranks.values()) + 1
    kind = np.dtype("<u2" if filler < 1 << 16 else "<u4")

    def packed(pieces: list[tuple[int | None, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows = best_fit_decreasing(np.array([len(ids) for _, _, ids in pieces]), length)
        for a in range(0, len(rows), 1000):
            out = []
            for row in rows[a : a + 1000]:
                ids, places = np.full(length, filler, dtype=kind), np.arange(length, dtype="<u4")
                ends = np.cumsum([0] + [len(pieces[i][2]) for i in row])
                for i, begin, end in zip(row, ends[:-1], ends[1:], strict=True):
                    ids[begin:end] = pieces[i][2]
                    places[begin:] = np.arange(length - begin)
                places[ends[-1] :] = np.arange(length - ends[-1])
                out.append((ids.tobytes(), places.tobytes(), ends.tolist(), [pieces[i][0] for i in row], [pieces[i][1] for i in row]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        pieces, tokens = [], 0
        for batch in batches:
            for doc, text in columns(batch, "doc_id", "text"):
                ids = np.array(encode((text or b"").decode()), dtype=kind)
                pieces += [(doc, a, ids[a : a + length]) for a in range(0, len(ids), length)]
                tokens += len(ids)
                if tokens >= group_tokens:
                    yield from packed(pieces)
                    pieces, tokens = [], 0
        if pieces:
            yield from packed(pieces)

    names = ["ids", "positions", "segment_ends", "doc_ids", "doc_starts"]
    kinds = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(pack, "ids binary, positions binary, segment_ends array<int>, doc_ids array<long>, doc_starts array<int>")


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids with their segments."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
