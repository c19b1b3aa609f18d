"""Finding passages that occur again, without comparing texts in pairs.

A *site* is a chosen position of a text, with the fingerprint of a short key there and of the
wider context around it.  Any two equal passages share a site at the same place within them, so
sites alone show where copies can lie:

1. Each task reports the sites of its texts, keyed by the key's fingerprint.  Sites whose whole
   context came earlier are settled; sites whose key came with another context are *open*.
2. Only around open sites is every window fingerprinted, to find the exact ends of the copies.

Both steps keep, of equal entries within one task, only the earliest one for the exchange.  So a
passage that a third of all texts share costs its receiving task one entry for each sending task.
Entries travel as packed arrays: 19 to 24 bytes each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import stage

#: Rows between the two steps of one search: packed entries for a bucket, or positions settled already.
_PACKED = "bucket int, payload binary, doc_id long, position int, open boolean"
_PACKED_ARROW = pa.schema(
    [("bucket", pa.int32()), ("payload", pa.binary()), ("doc_id", pa.int64()), ("position", pa.int32()), ("open", pa.bool_())]
)
_FOUND = "doc_id long, position int, open boolean"
_FOUND_ARROW = pa.schema([("doc_id", pa.int64()), ("position", pa.int32()), ("open", pa.bool_())])


@dataclass
class Entries:
    """Parallel arrays: fingerprint, context (0 where there is none), text, position, and whether others like it are open."""

    key: np.ndarray
    context: np.ndarray
    doc: np.ndarray
    position: np.ndarray
    marked: np.ndarray

    FIELDS = ("key", "context", "doc", "position", "marked")

    @classmethod
    def of(cls, key, context, doc, position) -> Entries:
        return cls(key, context.astype(np.uint64), doc, position.astype(np.int32), np.zeros(len(key), dtype=bool))

    @classmethod
    def joined(cls, parts: list[Entries]) -> Entries:
        return cls(*(np.concatenate([getattr(p, f) for p in parts]) for f in cls.FIELDS))

    def __len__(self) -> int:
        return len(self.key)

    def __getitem__(self, rows) -> Entries:
        return Entries(*(getattr(self, f)[rows] for f in self.FIELDS))

    def packed(self) -> bytes:
        """The arrays one after another, each in the narrowest type that holds its range."""
        low = int(self.doc.min())
        span = (self.doc - low).astype(np.uint64)
        narrow = [np.min_scalar_type(int(x.max())) for x in (span, self.position.astype(np.uint32))]
        head = np.array([len(self), low, narrow[0].itemsize, narrow[1].itemsize], dtype=np.int64)
        columns = (head, self.key, self.context, span.astype(narrow[0]), self.position.astype(narrow[1]), self.marked)
        return b"".join(c.tobytes() for c in columns)

    @classmethod
    def unpacked(cls, payload: bytes) -> Entries:
        n, low, *widths = (int(x) for x in np.frombuffer(payload, dtype=np.int64, count=4))
        at, columns = 32, []
        for kind in (np.uint64, np.uint64, f"u{widths[0]}", f"u{widths[1]}", np.bool_):
            columns.append(np.frombuffer(payload, dtype=kind, count=n, offset=at))
            at += columns[-1].nbytes
        key, context, doc, position, marked = columns
        return cls(key, context, doc.astype(np.int64) + low, position.astype(np.int32), marked)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """True where a sorted row differs from the one before it."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def sort_out(e: Entries, within: bool) -> tuple[Entries, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted entries, and which of them are settled as later copies, which are open, and which must travel on.

    ``within``: an earlier place of the same text counts as an earlier copy too.
    """
    e = e[np.lexsort((e.position, e.doc, e.context, e.key))]
    by_key, by_context = _starts(e.key), _starts(e.key, e.context)
    first = np.flatnonzero(by_context)[np.cumsum(by_context) - 1]
    later = (np.arange(len(e)) > first) if within else (e.doc > e.doc[first])
    group, begin = np.cumsum(by_key) - 1, np.flatnonzero(by_key)
    earliest = np.minimum.reduceat(e.doc, begin) if len(e) else e.doc
    mixed = np.add.reduceat(by_context, begin, dtype=np.int64) > 1 if len(e) else by_key
    if not within and len(e):
        mixed &= np.maximum.reduceat(e.doc, begin) > earliest
    if len(e):
        mixed |= np.logical_or.reduceat(e.marked, begin) & (np.diff(np.append(begin, len(e))) > 1)
    mixed = mixed[group] if len(e) else by_key
    opened = mixed & ~later & ~e.marked
    # Of a mixed key, one entry of its earliest text travels on, marked, and shows the others that the key is mixed.
    head = np.flatnonzero(mixed & (e.doc == earliest[group])) if len(e) else np.zeros(0, dtype=int)
    head = head[np.unique(group[head], return_index=True)[1]]
    onward = ~later & ~mixed
    onward[head] = True
    e.marked = e.marked | mixed
    return e, later, opened, onward


def _settled(e: Entries, later: np.ndarray, opened: np.ndarray) -> dict[str, np.ndarray]:
    rows = np.flatnonzero(later | opened)
    return {"doc_id": e.doc[rows], "position": e.position[rows], "open": opened[rows]}


def _send(parts: list[Entries], within: bool, buckets: int) -> Iterator[pa.RecordBatch]:
    if not (parts := [p for p in parts if len(p)]):
        return
    e, later, opened, onward = sort_out(Entries.joined(parts), within)
    found = _settled(e, later, opened)
    n = len(found["doc_id"])
    if n:
        where = pa.array((found["doc_id"] % buckets).astype(np.int32))
        yield pa.RecordBatch.from_arrays([where, pa.nulls(n, pa.binary()), *map(pa.array, found.values())], schema=_PACKED_ARROW)
    e = e[onward]
    bucket = (e.key >> np.uint64(20)) % np.uint64(buckets)
    e = e[order := np.argsort(bucket, kind="stable")]
    cuts = np.flatnonzero(_starts(bucket[order]))
    rows = [e[a:b].packed() for a, b in zip(cuts, [*cuts[1:], len(e)], strict=True)]
    n = len(rows)
    numbers = pa.array(bucket[order][cuts].astype(np.int32))
    yield pa.RecordBatch.from_arrays([numbers, pa.array(rows, pa.binary()), *(pa.nulls(n, f.type) for f in list(_PACKED_ARROW)[2:])], schema=_PACKED_ARROW)


Later = Callable[[list[Entries]], tuple[np.ndarray, np.ndarray]]


def _receive(batches: Iterable[pa.RecordBatch], within: bool, later_copies: Later | None) -> Iterator[pa.RecordBatch]:
    parts = []
    for batch in batches:
        packed = batch.column("payload").is_valid()
        done = batch.filter(pa.compute.invert(packed)).select(["doc_id", "position", "open"])
        if done.num_rows:
            yield done.cast(_FOUND_ARROW) if done.schema != _FOUND_ARROW else done
        parts += [Entries.unpacked(p) for p in batch.filter(packed).column("payload").to_pylist()]
    if not parts:
        return
    if later_copies:
        doc, position = later_copies(parts)
        found = {"doc_id": doc, "position": position, "open": np.zeros(len(doc), dtype=bool)}
    else:
        found = _settled(*sort_out(Entries.joined(parts), within)[:3])
    yield pa.RecordBatch.from_arrays(list(map(pa.array, found.values())), schema=_FOUND_ARROW)


def _exchange(rows: DataFrame, scan, within: bool, later_copies: Later | None = None) -> DataFrame:
    """Entries made by ``scan`` from each Arrow batch, settled: (doc_id, position, open)."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * partitions

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _send(list(scan(batch)), within, buckets)

    def receive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _receive(batches, within, later_copies)

    return rows.mapInArrow(send, _PACKED).repartition(partitions, "bucket").mapInArrow(receive, _FOUND)


def columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """Rows of a batch as tuples; texts come as UTF-8 bytes."""
    lists = []
    for name in names:
        c = batch.column(name)
        lists.append((c.cast(pa.binary()) if pa.types.is_string(c.type) else c).to_pylist())
    return zip(*lists, strict=True)


Sites = Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]]
Windows = Callable[[bytes, np.ndarray], tuple[np.ndarray, np.ndarray]]


def repeated_places(docs: DataFrame, sites: Sites, windows: Windows, within: bool, later_copies: Later | None = None) -> DataFrame:
    """Every text with the places where an earlier copy was found: (doc_id, text, sites, windows).

    ``sites(text)`` returns keys, contexts and positions; ``windows(text, open sites)`` the fingerprints
    and starts of the windows around them.  In the result, ``sites`` lists positions whose whole
    context came earlier and ``windows`` the starts of windows that came earlier; either may be NULL.
    Rows without a doc_id take no part in the search and are returned as they are.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def scan_sites(batch: pa.RecordBatch) -> Iterator[Entries]:
        for doc, text in columns(batch, "doc_id", "text"):
            if doc is not None and text:
                key, context, position = sites(text)
                yield Entries.of(key, context, np.full(len(key), doc, dtype=np.int64), position)

    def scan_windows(batch: pa.RecordBatch) -> Iterator[Entries]:
        for doc, text, opened in columns(batch, "doc_id", "text", "opened"):
            if opened:
                key, position = windows(text, np.unique(np.array(opened, dtype=np.int64)))
                yield Entries.of(key, np.zeros(len(key)), np.full(len(key), doc, dtype=np.int64), position)

    found = stage(_exchange(texts, scan_sites, within), "sites")
    opened = found.where("open").groupBy("doc_id").agg(F.collect_list("position").alias("opened"))
    ends = _exchange(texts.join(opened, "doc_id", "left"), scan_windows, within, later_copies)
    places = (
        found.where("not open").select("doc_id", "position", F.lit(True).alias("site"))
        .unionByName(ends.select("doc_id", "position", F.lit(False).alias("site")))
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("site"), F.col("position"))).alias("sites"),
            F.collect_list(F.when(~F.col("site"), F.col("position"))).alias("windows"),
        )
    )
    return texts.join(places, "doc_id", "left")


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` units lie in any of the given spans."""
    steps = np.zeros(length + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0
