"""Benchmark decontamination: documents that contain passages of benchmark items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words after lower-casing A-Z: digits, a-z and every character outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The normalised words of a text; none for NULL."""
    # lower() is the faster of the two, but right for pure ASCII only.
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _small(df: DataFrame, most_rows: int) -> DataFrame:
    """``df``, marked for a broadcast if it has at most ``most_rows`` rows."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def _runs(column: str, size: int, step: int = 1) -> Column:
    """The 0-based starts of runs of ``size`` items of an array, every ``step`` items; none if it is shorter."""
    return F.when(F.size(column) >= size, F.sequence(F.lit(0), F.size(column) - size, F.lit(step)))


def _hits(docs: DataFrame, items: DataFrame, width: int, most_rows: int) -> DataFrame:
    """Occurrences (doc_id, start, width, item_id) of the windows of ``width`` words of the items.

    A window of a document contains a piece of half its size that starts at a multiple of ``step``.
    So only these pieces are looked up among all pieces of the items; the words around each match are
    then compared with whole windows.
    """
    piece = width // 2 + 1
    step = width - piece + 1
    cut = lambda i, size: F.slice("words", i + 1, size)
    pieces = items.select(F.explode(_runs("words", piece)).alias("i"), "words").select(F.xxhash64(cut(F.col("i"), piece)).alias("piece")).distinct()
    windows = items.select(F.explode(_runs("words", width)).alias("i"), "words", "item_id").select(F.array_join(cut(F.col("i"), width), " ").alias("window"), "item_id").distinct()
    places = F.transform(
        _runs("words", piece, step),
        lambda i: F.struct(
            F.xxhash64(cut(i, piece)).alias("piece"),
            F.greatest(i - step + 1, F.lit(0)).alias("first"),
            cut(F.greatest(i - step + 1, F.lit(0)), F.least(i, F.lit(step - 1)) + width).alias("words"),
        ),
    )
    near = docs.select("doc_id", F.explode(places).alias("at")).select("doc_id", "at.*").join(_small(pieces, most_rows), "piece")
    found = near.select("doc_id", "first", "words", F.explode(_runs("words", width)).alias("i"))
    found = found.select("doc_id", (F.col("first") + F.col("i")).alias("start"), F.array_join(cut(F.col("i"), width), " ").alias("window"))
    return found.join(_small(windows, most_rows), "window").select("doc_id", "start", F.lit(width).alias("width"), "item_id")


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, broadcast_rows: int = 500_000) -> DataFrame:
    """Find the words of each document that lie in a window of a benchmark item.

    A window is ``width`` consecutive words of an item; an item with fewer words, but not none, is one
    window.  Returns doc_id, n_words, n_hit (words inside any occurrence) and items (ids of the items
    found, as sorted strings).

    The items' windows are broadcast while they have at most ``broadcast_rows`` rows; beyond that, the
    same joins shuffle.  A NULL text has no words.  Documents without a doc_id have no hits; items without
    an item_id count as hits but are not listed.  Rows that share a doc_id share their hits.  Other
    columns are ignored; empty tables are fine on either side.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    split = texts.select("doc_id", words(F.col("text")).alias("words"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text").cast("string")).alias("words"))
    items = items.withColumn("width", F.least(F.size("words"), F.lit(width)))
    # At most ``width`` different values.
    widths = sorted(r.width for r in items.where("width > 0").select("width").distinct().collect())
    counted = texts.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long").alias("n_words"))
    if not widths:
        return counted.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    hits = reduce(DataFrame.unionByName, [_hits(split, items.where(F.col("width") == w), w, broadcast_rows) for w in widths])
    # Both lists are bounded by the document's length and the number of items.
    spans = hits.groupBy("doc_id").agg(F.collect_set(F.struct("start", "width")).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
    inside = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["width"] - 1))))
    hit = spans.select("doc_id", F.size(inside).cast("long").alias("n_hit"), "items")
    return counted.join(hit, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contaminated(hits: DataFrame, percent: int = 5) -> Column:
    """Whether benchmark passages make up at least ``percent`` of a document's words."""
    return (hits["n_hit"] > 0) & (100 * hits["n_hit"] >= percent * hits["n_words"])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found, and the verdict."""
    hits = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated(hits).alias("contaminated"),
    )
