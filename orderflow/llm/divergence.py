"""How the sources of each language differ in their use of terms, from exact counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.repeats import columns
from orderflow.session import stage

#: Bytes of text counted at once, and numbers in one table of terms by sources.
_SLICE, _CELLS = 8_000_000, 2_000_000

#: Shares are in parts of a thousand million, reached by three divisions that each fit 64 bits.
_STEP, _STEPS = 1000, 3

#: What each byte becomes within a term (A-Z in lower case), and 0 where it ends one.
_LOWER = np.zeros(256, dtype=np.uint8)
_LOWER[128:] = np.arange(128, 256)
_LOWER[97:123] = _LOWER[65:91] = np.arange(97, 123)

#: The bits of a packed word that its first 0 to 8 bytes take up.
_FIRST = np.array([(2**64 - 1) ^ (2 ** (64 - 8 * n) - 1) for n in range(9)], dtype=np.uint64)


def _radix_order(digits: Iterable[np.ndarray], n: int) -> np.ndarray:
    """The stable order by 16-bit digits, the least significant first; numpy sorts each by counting."""
    order = np.arange(n)
    for digit in digits:
        if n and digit.min() != digit.max():
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def _digits(number: np.ndarray) -> list[np.ndarray]:
    return [(number >> number.dtype.type(shift)).astype(np.uint16) for shift in range(0, 8 * number.itemsize, 16)]


def _runs(group: np.ndarray, doc: np.ndarray, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of sorted rows: where each (group, key) begins, how many rows it has, and how many documents."""
    new = np.append(True, group[1:] != group[:-1])
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    at = np.flatnonzero(new)
    return at, np.diff(np.append(at, len(group))), np.add.reduceat(new | np.append(True, doc[1:] != doc[:-1]), at, dtype=np.int64)


def _texts(chars: np.ndarray, size: np.ndarray) -> pa.Array:
    """The first ``size`` bytes of each row of ``chars`` as texts."""
    ends = np.cumsum(np.append(0, size)).astype(np.int64)
    data = chars[np.arange(chars.shape[1]) < size[:, None]]
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(ends), pa.py_buffer(data)).cast(pa.string())


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Count the terms of texts by group: batches of (group, term, occurrences, texts with the term).

    Terms are packed by length.  Up to 8 bytes make one number and up to 16 make two, which are
    sorted by their digits; longer terms of one length are sorted as bytes.  Equal terms then follow each other.
    """
    data = _LOWER[np.frombuffer(b" ".join([*texts, bytes(16)]), dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(data > 0, prepend=False))
    start, size = edges[::2], edges[1::2] - edges[::2]
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right").astype(np.int32)
    group = groups[doc].astype(np.uint32)
    eight = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))
    for low, high in ((0, 8), (8, 16)):
        rows = np.flatnonzero((size > low) & (size <= high))
        if not len(rows):
            continue
        words = [eight[start[rows] + k].astype(np.uint64) & _FIRST[np.minimum(size[rows] - k, 8)] for k in range(0, high, 8)]
        order = _radix_order([d for word in reversed(words) for d in _digits(word)] + _digits(group[rows]), len(rows))
        rows, words = rows[order], [word[order] for word in words]
        at, count, docs = _runs(group[rows], doc[rows], words)
        chars = np.stack([word[at] for word in words], axis=1).astype(">u8").view(np.uint8)
        yield group[rows[at]], _texts(chars, size[rows[at]]), count, docs
    rows = np.flatnonzero(size > 16)
    rows = rows[np.argsort(size[rows], kind="stable")]
    for rows in np.split(rows, np.flatnonzero(np.diff(size[rows])) + 1) if len(rows) else []:
        length = int(size[rows[0]])
        chars = np.lib.stride_tricks.sliding_window_view(data, length)[start[rows]]
        term = chars.view(f"S{length}").ravel()
        order = np.argsort(term, kind="stable")
        order = order[_radix_order(_digits(group[rows[order]]), len(rows))]
        rows, term = rows[order], term[order]
        at, count, docs = _runs(group[rows], doc[rows], [term])
        yield group[rows[at]], _texts(chars[order][at], np.full(len(at), length)), count, docs


def _counted(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each (lang, source), and documents that have it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, numbers, texts, held = {}, [], [], 0
            rows = list(columns(batch, "lang", "source", "text"))
            for i, (lang, source, text) in enumerate(rows):
                numbers.append(names.setdefault((lang, source), len(names)))
                texts.append(text)
                held += len(text)
                if held < _SLICE and i + 1 < len(rows):
                    continue
                langs, sources = (pa.array(n, pa.binary()).cast(pa.string()) for n in zip(*names, strict=True))
                for group, term, n, docs in count_terms(texts, np.array(numbers)):
                    yield pa.RecordBatch.from_arrays([langs.take(pa.array(group)), sources.take(pa.array(group)), term, pa.array(n), pa.array(docs)], names=fields)
                numbers, texts, held = [], [], 0

    fields = ["lang", "source", "term", "n", "docs"]
    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def shares(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * terms)), by long division."""
    whole = total + 2 * terms
    rest, share = count + 2, np.zeros(np.broadcast(count, whole).shape, dtype=np.int64)
    for _ in range(_STEPS):
        more, rest = np.divmod(rest * _STEP, whole)
        share = share * _STEP + more
    return share + 1


def difference(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How far two shares are apart: floor((p - q)**2 / (p + q))."""
    return (one - other) ** 2 // (one + other)


def compare_sources(count: np.ndarray, total: np.ndarray, terms: int, top: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each source (a row of ``count``): its differences from all sources, and its most typical terms with theirs from the language.

    ``count`` may hold a slice of the language's terms.  Ties with the last of the ``top`` terms are returned too.
    """
    share = shares(count, total[:, None], terms)
    overall = shares(count.sum(axis=0), total.sum(), terms)
    for own, times in zip(share, count, strict=True):
        typical = np.flatnonzero((times > 0) & (own > overall))
        value = difference(own[typical], overall[typical])
        last = np.partition(value, -top)[-top] if len(value) > top else 0
        yield difference(share, own).sum(axis=1), typical[value >= last], value[value >= last]


def _compared(kept: DataFrame, languages: dict[str, tuple[int, dict[str, int]]], top: int) -> DataFrame:
    """Rows (lang, source, part, item, value) for each slice of terms, from (lang, term, counts by source).

    ``languages`` has the number of terms and the total of each source.
    """
    shared = kept.sparkSession.sparkContext.broadcast(languages)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                terms, totals = shared.value[lang.as_py()]
                step = max(1, _CELLS // len(totals))
                for a in range(0, rows.num_rows, step):
                    yield from result(lang, rows.slice(a, step), terms, totals)

    def result(lang: pa.Scalar, rows: pa.RecordBatch, terms: int, totals: dict[str, int]) -> Iterator[pa.RecordBatch]:
        names, counts = pa.array(totals, pa.string()), rows.column("counts")
        source, n = counts.flatten().flatten()
        count = np.zeros((len(names), rows.num_rows), dtype=np.int64)
        count[pc.index_in(source, names).to_numpy(), pc.list_parent_indices(counts).to_numpy()] = n.to_numpy()
        compared = compare_sources(count, np.array(list(totals.values())), terms, top)
        for name, (apart, typical, value) in zip(names, compared, strict=True):
            for part, item, values in (("pair", names, apart), ("term", rows.column("term").take(pa.array(typical)), value)):
                head = [pa.repeat(x, len(item)) for x in (lang, name, pa.scalar(part))]
                yield pa.RecordBatch.from_arrays([*head, item, pa.array(values)], names=["lang", "source", "part", "item", "value"])

    return kept.mapInArrow(compare, "lang string, source string, part string, item string, value long")


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by the shares of their terms.

    Terms are runs of ASCII letters and other characters beyond ASCII, A-Z in lower case.  A language keeps
    the terms that ``min_docs`` of its documents have.  A term's share in a source, or in the whole language,
    is taken as if each kept term occurred twice more.  Returns lang, source, part, item, value and rank:

    * part ``pair``: how far the source is from each other source of its language (item), over all kept terms;
    * part ``term``: the ``top`` terms that set the source most apart from its language, of those it uses more.

    A NULL text, lang or source counts as an empty one; documents without terms still give their source its
    pairs, with value 0 if the language keeps no term.  Every row counts, repeated ones too.  Other columns are
    ignored; an empty table gives an empty one.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = stage(_counted(texts).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = stage(kept.where(F.col("docs") >= min_docs).select("lang", "term", "counts"), "kept")

    # One row a source of a language.  The result has one for every two of them, so these always fit the driver.
    totals = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    sources = stage(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left"), "sources")
    languages = {r["lang"]: (r["terms"], {}) for r in kept.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    for r in sources.collect():
        if r["lang"] in languages:
            languages[r["lang"]][1][r["source"]] = r["total"] or 0

    found = stage(_compared(kept, languages, top), "compared")
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("item <> source")
    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"]).withColumn("part", F.lit("pair"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs).unionByName(ranked(found.where("part = 'term'")).where(F.col("rank") <= top))


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of the documents differ most from each other, and the terms that set each one apart."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
