"""Quality rules whose cutoffs are chosen so that they wrongly reject few good documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.hashing import SpanHasher, as_bytes, run_hashes, word_bounds
from orderflow.llm.repeats import columns
from orderflow.session import stage

#: Characters that prose has few of.
SYMBOLS = "#*$%&|<>"

#: What is measured of a text, all as counts.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]

#: Each rule rejects what reaches its cutoff: a measure in parts of another one, counted in steps of this many to one.
RULES = {
    "symbols": ("n_symbols", "word_chars", 100),
    "marks": ("n_marks", "word_chars", 100),
    "capitals": ("n_capitals", "word_chars", 100),
    "repeated lines": ("n_dup_lines", "n_lines", 100),
    "repeated words": ("n_repeat_words", "n_words", 100),
    "long words": ("word_chars", "n_words", 4),
}
#: The highest level of a rule; what exceeds it counts as this.
TOP = 100

_WHITE, _SYMBOLS = [0x20, *range(0x09, 0x0E)], list(SYMBOLS.encode())
_MARKS = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]


def measure(text: bytes | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a text.  Words are runs of characters other than white space, unchanged."""
    data = as_bytes(text)
    begin, end = word_bounds(data)
    byte = np.bincount(data, minlength=256)
    spans = SpanHasher(data)

    breaks = np.flatnonzero(data == 10)
    start, stop = np.append(0, breaks + 1), np.append(breaks, len(data))
    worded = np.searchsorted(begin, stop) > np.searchsorted(begin, start)
    n_lines = np.count_nonzero(worded)
    n_dup_lines = n_lines - len(np.unique(spans(start[worded], stop[worded])))

    # A word is repeated if one of the three windows it lies in is found again.
    windows = run_hashes(spans(begin, end), 3)
    order = np.argsort(windows)
    again = np.zeros(len(windows) + 4, dtype=bool)
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    again[order[same] + 2] = again[order[same + 1] + 2] = True
    n_repeat_words = np.count_nonzero(again[2:] | again[1:-1] | again[:-2])

    word_chars = len(data) - byte[_WHITE].sum() - byte[128:192].sum()  # bytes 128 to 191 only continue a character
    found = (len(begin), word_chars, byte[_SYMBOLS].sum(), n_dup_lines, n_repeat_words, n_lines, byte[65:91].sum(), byte[_MARKS].sum())
    return tuple(map(int, found))


def measured(docs: DataFrame, stratum: str) -> DataFrame:
    """doc_id, stratum (empty for NULL) and the measures of every whole text."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(text) for (text,) in columns(batch, "text")], dtype=np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("stratum"), *map(pa.array, found.T.copy())], names=["doc_id", "stratum", *MEASURES])

    kind = ", ".join(f"{m} long" for m in MEASURES)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, stratum string, {kind}")


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def level(rule: str) -> Column:
    """The level of a text under a rule, from 0 to ``TOP``; 0 where there is nothing to measure by."""
    part, whole, steps = RULES[rule]
    return F.least(F.coalesce(F.expr(f"try_divide({part} * {steps}, {whole})"), F.lit(0)).cast("int"), F.lit(TOP))


def chance_of_at_most(k: int, n: int, risk: float) -> float:
    """The binomial probability of at most ``k`` hits in ``n`` tries, each with probability ``risk``."""
    i = np.arange(1, k + 1)
    steps = np.log((n - i + 1) / i * (risk / (1 - risk)))
    return float(min(1.0, np.exp(np.append(0, np.cumsum(steps)) + n * np.log1p(-risk)).sum()))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> int | None:
    """The cutoff of one rule, from the good and bad documents counted at each level; None for no rejection.

    Cutoffs are tested from the mildest on.  One is safe if so few good documents would reach it only with
    probability ``error``, were the rule to reject more than ``risk`` of them; the first that isn't ends the
    search, so testing many costs no certainty.  Of the safe ones, the mildest that does most good is chosen.
    """
    n, best, gain = int(good.sum()), None, 0
    for cutoff in range(TOP, 0, -1):
        wrong = int(good[cutoff:].sum())
        if wrong >= n * risk or chance_of_at_most(wrong, n, risk) > error:
            break
        if (right := int(bad[cutoff:].sum()) - wrong) > gain:
            best, gain = cutoff, right
    return best


def fit_cutoffs(found: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Cutoffs (stratum, rule, cutoff) that reject at most ``risk`` of a stratum's good documents.

    That holds for all strata together with probability 1 - ``error``: each rule gets its part of the risk,
    and each rule of each stratum its part of the error.  All labelled documents (quality 1: good, 0: bad)
    that pass the base rules are counted; nothing else is learned from them.  A stratum with too few good
    ones to prove a cutoff safe gets none.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).distinct()
    held = found.where(~base_failed()).join(marked, "doc_id")
    levels = F.explode(F.create_map(*(x for rule in RULES for x in (F.lit(rule), level(rule)))))
    counts = stage(held.select("stratum", "quality", levels.alias("rule", "level")).groupBy("stratum", "rule", "quality", "level").count(), "levels")
    tests = max(1, counts.select("stratum").distinct().count() * len(RULES))

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tally = np.zeros((2, TOP + 1), dtype=np.int64)
        np.add.at(tally, (rows["quality"], rows["level"]), rows["count"])
        cutoff = choose_cutoff(tally[1], tally[0], risk / len(RULES), error / tests)
        return pd.DataFrame([(*key, cutoff)] if cutoff else [], columns=["stratum", "rule", "cutoff"])

    # A group has at most one row for each level and label.
    return counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff int")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Judge every document by the base rules and by rules with cutoffs learned for its stratum.

    Returns doc_id, the ``MEASURES``, base_failed, failed (the names of the learned rules that reject it) and
    kept (no rule does).  See :func:`fit_cutoffs` for ``risk`` and ``error``.

    A NULL or empty text has no words, so the base rules reject it.  A NULL stratum is one of its own.
    Repeated rows, and rows without a doc_id, are judged like any other; the latter have no label.  Other
    columns are ignored; an empty table gives an empty one, and without labels only the base rules apply.
    """
    found = stage(measured(docs, stratum), "measures")
    cutoffs = fit_cutoffs(found, labels, risk, error).groupBy("stratum")
    cutoffs = cutoffs.agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    failed = F.array_compact(F.array(*(F.when(level(rule) >= F.col("cutoffs")[rule], F.lit(rule)) for rule in RULES)))
    judged = found.join(cutoffs, "stratum", "left").withColumns({"base_failed": base_failed(), "failed": failed})
    return judged.select("doc_id", *MEASURES, "base_failed", "failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what the quality rules measure, whether the base rules reject it, and whether it is kept."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return apply_quality_rules(docs, labels).select("doc_id", *MEASURES[:5], "base_failed", "kept")
