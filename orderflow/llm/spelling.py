"""Words that are one edit apart, grouped under their commonest spelling."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.repeats import columns
from orderflow.session import stage

#: Letters of words, once A-Z are in lower case: so few that all pairs of them fit any task.
LETTERS = "a-zÀ-ÿ"

#: Distinct words that a task counts before it passes them on.
_HELD = 200_000


def count_words(docs: DataFrame, min_chars: int) -> DataFrame:
    """How often each run of ``LETTERS`` with ``min_chars`` or more occurs in the whole texts: (word, n)."""
    run = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for (text,) in columns(batch, "text"):
                found.update(run.findall((text or b"").lower().decode()))  # bytes only lower A-Z
                if len(found) > _HELD:
                    yield flushed(found)
        yield flushed(found)

    def flushed(found: Counter[str]) -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
        found.clear()
        return rows

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def grams(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def gram_prefix(word: str, weight: dict[str, int]) -> list[tuple[int, int]]:
    """The word's three rarest pairs of letters, and all others as rare as the third: (position, weight) by position."""
    weights = [weight[g] for g in grams(word)]
    last = sorted(weights)[2]
    return [(i, w) for i, w in enumerate(weights) if w <= last]


def pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """The positions of the two pairs of letters with the least total weight that don't overlap.

    A dynamic program along the word: the best choice up to a pair is the best one before it, or this pair
    with the lightest that ends before it begins.
    """
    best, lightest, done = None, None, 0
    for position, weight in prefix:
        while prefix[done][0] + 2 <= position:
            lightest = min(lightest or prefix[done][::-1], prefix[done][::-1])
            done += 1
        if lightest and (best is None or lightest[0] + weight < best[0]):
            best = (lightest[0] + weight, lightest[1], position)
    return best[1:]


def _halves(word: str, at: int, length: int) -> tuple[str, str]:
    """What a word shares with another if both agree up to ``at``, the other has ``length`` letters after it, and one half of these is unchanged."""
    middle = at + length // 2
    return f"{at} {length} {word[:middle]}", f"{at} {length} {word[:at]} {word[len(word) - length + length // 2:]}"


def index_keys(word: str, weight: dict[str, int]) -> tuple[list[str], list[str]]:
    """The keys by which a word looks for others, and those by which it is found.

    One edit leaves one of two separate pairs of letters unchanged, with all letters on its far side from the
    edit.  So a word looks from both sides of its two pivots; of the letters on the edit's side, one half is
    unchanged too.  It is found from each pair in its prefix, by words that are as long or one letter off.
    """
    prefix, size = gram_prefix(word, weight), len(word)
    chosen, asks, offers = pivots(prefix), [], []
    for position, _ in prefix:
        for text, at in ((word, position + 2), (word[::-1], size - position)):
            side = "<" if text is word else ">"
            rest = size - at
            if position in chosen:
                asks += [side + key for key in _halves(text, at, rest)]
            offers += [side + key for length in (rest - 1, rest, rest + 1) if length >= 0 for key in _halves(text, at, length)]
    return asks, offers


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, n, near, near_n) of ``words`` (word, n) that are one inserted, deleted or replaced letter apart."""
    pairs = words.select(F.explode(F.expr("transform(sequence(1, char_length(word) - 1), i -> substr(word, i, 2))")).alias("gram"))
    # At most one row for every two letters.
    ranked = sorted((r["count"], r["gram"]) for r in pairs.groupBy("gram").count().collect())
    weight = words.sparkSession.sparkContext.broadcast({gram: i for i, (_, gram) in enumerate(ranked)})

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [index_keys(word, weight.value) for word in batch.column("word").to_pylist()]
            asks, offers = (pa.array([k[i] for k in keys], pa.list_(pa.string())) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), asks, offers], names=["word", "n", "asks", "offers"])

    indexed = stage(words.select("word", "n").mapInArrow(index, "word string, n long, asks array<string>, offers array<string>"), "indexed")
    hashed = lambda name: F.explode(F.array_distinct(F.transform(name, lambda key: F.xxhash64(key)))).alias("key")
    asking = indexed.select(hashed("asks"), "word", "n")
    found = indexed.select(hashed("offers"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = asking.join(found, "key").where(one_edit).select("word", "n", "near", "near_n")
    return pairs.unionByName(pairs.toDF("near", "near_n", "word", "n")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the end: (word, root).  Each round doubles the distance; forms must not run in circles."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stage(roots.join(ahead, "root", "left"), "roots")
        if step.where("next is not null").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(docs: DataFrame, min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Find words that are probably misspellings of others.

    Words are the runs of Latin letters (A-Z in lower case, and the accented ones up to U+00FF) with at least
    ``min_chars`` letters that occur ``min_count`` times or more.  A word's form is the commonest word one
    edit away (of equally common ones the first in code-point order), if that is ``times`` as common.  Returns
    word, form, root (where the forms lead in the end), n (occurrences), n_near (words one edit away), form_n.

    NULL and empty texts have no words; every row counts, repeated ones too.  Other columns are ignored, and an
    empty table gives an empty one.  ``min_chars`` must be 4 or more, so that a word has three pairs of letters,
    and ``times`` more than 1.
    """
    if min_chars < 4 or times <= 1:
        raise ValueError("min_chars must be at least 4 and times more than 1")
    words = stage(count_words(docs, min_chars).where(F.col("n") >= min_count), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    first = F.col("n") * times <= -F.col("best.col1")
    known = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(first, F.col("best.near")).alias("form"), F.when(first, -F.col("best.col1")).alias("form_n"))
    known = stage(known, "forms")
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
