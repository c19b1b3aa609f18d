"""Small input tables for the text operators."""

from __future__ import annotations


def frame(spark, rows, columns="doc_id long, text string"):
    """Documents with a further column whose name also occurs in results."""
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, columns).withColumn("n_removed", F.lit("extra"))
