"""Bounded samples of documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows (doc_id, label) of each class: those with the smallest hashes of doc_id.

    Hashes that are surely too large for their class's size are left out before the ranking, so that
    what is ranked doesn't grow with the table.
    """
    hashed = rows.select("doc_id", label, F.xxhash64("doc_id").bitwiseAND(2**53 - 1).alias("hash"))
    sizes = rows.groupBy(label).agg(F.count("*").alias("size"))
    # One row a class, so that the rows of a large class are not brought together before the filter.
    low = hashed.join(F.broadcast(sizes), label).where(F.col("hash") <= F.lit(4.0 * per_class * 2**53) / F.col("size"))
    order = Window.partitionBy(label).orderBy("hash", "doc_id")
    return low.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_class).select("doc_id", label)
