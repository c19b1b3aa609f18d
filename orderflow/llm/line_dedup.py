"""Removal of runs of lines that came earlier, found by winnowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import stage


def _plain(line: Column) -> Column:
    """A line as it is compared: without surrounding white space."""
    return F.trim(F.regexp_replace(line, r"[\t\r]+", " "))


def _words(line: Column, enough: int) -> Column:
    """The words of a plain line, counted up to ``enough``; ten characters count as a word at least, for scripts without spaces."""
    return F.least(F.greatest(F.size(F.split(line, r"\s+", enough)), F.floor(F.char_length(line) / 10)), F.lit(enough)).cast("int")


def _windows(lines: Column, min_lines: int, min_words: int) -> Column:
    """The shortest runs from each line onwards, and back from it, that have enough lines or words.

    A run is one number: its start times ``min_lines``, plus its lines less one.
    """

    def width(i: Column, step: int) -> Column:
        words = [F.get(lines, i + step * k)["words"] for k in range(min_lines - 1)]
        return F.coalesce(*(F.when(sum(words[:k], F.lit(0)) >= min_words, k) for k in range(1, min_lines)), F.lit(min_lines))

    every = F.sequence(F.lit(0), F.size(lines) - 1)
    onwards = F.transform(every, lambda i: i * min_lines + width(i, 1) - 1)
    back = F.transform(every, lambda i: (i + 1) * min_lines - width(i, -1) * (min_lines - 1) - 1)
    inside = lambda w: (w >= 0) & (F.floor(w / min_lines) + w % min_lines + 1 <= F.size(lines))
    return F.filter(F.array_distinct(F.concat(onwards, back)), inside)


def _run(lines: Column, window: Column, min_lines: int) -> Column:
    return F.slice(lines, F.floor(window / min_lines).cast("int") + 1, window % min_lines + 1)


def _least(lines: Column, window: Column, min_lines: int) -> Column:
    """The place of a window's line with the smallest hash, the same one in every copy of the window."""
    hashes = _run(lines, window, min_lines)["hash"]
    return (F.floor(window / min_lines) + F.array_position(hashes, F.array_min(hashes)) - 1).cast("int")


def _matched(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with what was found about their key, of which ``copies`` rows exist.

    One line may make up much of a corpus.  Keys of more than a thousandth of all rows, of which there are
    fewer than 1,000, are therefore broadcast, and only the others are shuffled.
    """
    found = stage(found, "line-keys")
    common = F.col("copies") * 1000 > rows.count()
    often = F.broadcast(found.where(common))
    others = rows.join(F.broadcast(found.where(common).select(key)), key, "left_anti")
    return rows.join(often, key).unionByName(others.join(found.where(~common), key))


def repeated_line_numbers(docs: DataFrame, min_lines: int = 3, min_words: int = 8) -> DataFrame:
    """The 0-based numbers of the lines to delete: (doc_id, deleted), for documents that have any.

    A window is the shortest run from a line onwards, or back from a line, that has ``min_lines`` lines or
    ``min_words`` words.  Equal runs have equal windows, which cover all of their lines.  They are found by
    winnowing: the line with the smallest hash of each window is a mark, and equal windows have equal marks.
    Only where a mark's line occurs at several places is the match extended to the lines on both sides, and
    all but the earliest copy of each window around the mark are deleted.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = lambda line, i: F.when(line != "", F.struct(i.alias("line"), F.xxhash64(line).alias("hash"), _words(line, min_words).alias("words")))
    numbered = F.transform(F.transform(F.split("text", "\n"), _plain), described)
    lines = texts.where("doc_id is not null").select("doc_id", F.array_compact(numbered).alias("lines")).where(F.size("lines") > 0)

    # Each mark takes along the lines that a window around it can reach.
    reach = min_lines - 1
    near = lambda p: F.slice("lines", F.greatest(p - reach, F.lit(0)) + 1, F.least(p, F.lit(reach)) + min_lines)
    mark = lambda p: F.struct(F.get("lines", p)["hash"].alias("fingerprint"), F.least(p, F.lit(reach)).alias("at"), near(p).alias("near"))
    minima = F.array_distinct(F.transform(_windows(F.col("lines"), min_lines, min_words), lambda w: _least(F.col("lines"), w, min_lines)))
    marks = lines.select("doc_id", "lines", minima.alias("minima")).select("doc_id", F.explode(F.transform("minima", mark)).alias("mark"))
    marks = stage(marks.select("doc_id", "mark.*"), "line-marks")
    several = marks.groupBy("fingerprint").agg(F.count("*").alias("copies")).where("copies > 1")

    around = F.filter(_windows(F.col("near"), min_lines, min_words), lambda w: _least(F.col("near"), w, min_lines) == F.col("at"))

    def extended(w: Column) -> Column:
        run = _run(F.col("near"), w, min_lines)
        return F.struct(run["line"].alias("lines"), F.xxhash64(run["hash"]).alias("key"))

    windows = _matched(marks, several, "fingerprint").select("doc_id", F.explode(F.transform(around, extended)).alias("window"))
    windows = stage(windows.select("doc_id", "window.*"), "line-windows")
    place = F.struct("doc_id", "lines")
    earliest = windows.groupBy("key").agg(F.min(place).alias("earliest"), F.count("*").alias("copies")).where("copies > 1")
    later = _matched(windows, earliest, "key").where(place > F.col("earliest"))
    return later.select("doc_id", F.explode("lines").alias("line")).groupBy("doc_id").agg(F.collect_set("line").alias("deleted"))


def count_lines(text: Column) -> Column:
    """The number of lines that are not blank; 0 for NULL."""
    return F.coalesce(F.size(F.filter(F.split(text, "\n"), lambda line: _plain(line) != "")), F.lit(0)).cast("long")


def without_lines(text: Column, deleted: Column) -> Column:
    """The text without the lines of these numbers; NULL numbers delete nothing."""

    def left(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), deleted)
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    # The outer transform names the lines, so that the text is split once and not for each line.
    return F.when(deleted.isNull(), text).otherwise(F.get(F.transform(F.array(F.split(text, "\n")), left), 0))


def remove_repeated_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 8) -> DataFrame:
    """Delete every run of lines that also stands earlier, if it has ``min_words`` words or ``min_lines`` lines.

    So one long line is a run of its own, while a short one, which different texts may well share by
    chance, goes only with its neighbours.  Ten characters count as a word at least.
    Lines end at a line feed and are compared without surrounding white space; blank lines are skipped
    in runs and always stay.  Earlier means a smaller doc_id, or an earlier line of the same document.
    Returns doc_id, n_lines (not blank), n_removed and kept (the text that remains).

    A NULL text stays NULL.  Rows without a doc_id are returned whole.  Rows
    that share a doc_id lose the line numbers found in any of them.  Other columns are ignored; an
    empty table gives an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    both = texts.join(repeated_line_numbers(docs, min_lines, min_words), "doc_id", "left")
    kept = both.select("doc_id", count_lines(F.col("text")).alias("n_lines"), without_lines(F.col("text"), F.col("deleted")).alias("kept"))
    return kept.select("doc_id", "n_lines", (F.col("n_lines") - count_lines(F.col("kept"))).alias("n_removed"), "kept")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines deleted as part of repeated runs, and a digest of what remains."""
    kept = remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.withColumn("kept_sha256", F.sha2(F.coalesce("kept", F.lit("")), 256)).drop("kept")
