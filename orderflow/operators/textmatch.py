"""Exact multi-value substring deletion for vocabularies too large for one regular expression.

Matching runs on the distinct texts only (far fewer than rows), as joins:
every substring whose length equals some vocabulary length is looked up in
the vocabulary, and the matches of one text are then applied left to right,
longest first at each position, by a SQL ``aggregate`` over that text's
match list (at most length x distinct-lengths entries, so bounded per row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def strip_values_by_join(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Delete every occurrence of the ``value`` strings from ``column``, leftmost-longest, literal."""
    vocab = values.select("value").where(F.length("value") > 0).distinct()
    # The distinct value lengths, one small array (bounded by the longest value), attached to
    # every text through a one-row broadcast on a constant key.
    lengths = vocab.agg(F.sort_array(F.collect_set(F.length("value"))).alias("_lengths")).withColumn("_k", F.lit(1))
    texts = df.select(F.col(column).alias("_text")).where(F.col("_text").isNotNull()).distinct()

    # Candidate spans: (text, start, length) for every vocabulary length that fits.
    spans = (
        texts.withColumn("_k", F.lit(1))
        .join(F.broadcast(lengths), "_k")
        .withColumn("L", F.explode(F.filter("_lengths", lambda n: n <= F.length("_text"))))
        .withColumn("p", F.explode(F.sequence(F.lit(1), F.length("_text") - F.col("L") + 1)))
        .withColumn("value", F.substring(F.col("_text"), F.col("p"), F.col("L")))
    )
    hits = spans.join(vocab, "value", "left_semi").select("_text", "p", "L")
    per_text = hits.groupBy("_text").agg(
        F.sort_array(F.collect_list(F.struct(F.col("p"), (-F.col("L")).alias("negL")))).alias("m")
    )
    init = F.struct(F.lit(1).alias("pos"), F.lit("").alias("out"))
    folded = F.aggregate(
        "m",
        init,
        lambda acc, m: F.when(
            m["p"] >= acc["pos"],
            F.struct(
                (m["p"] - m["negL"]).alias("pos"),
                F.concat(acc["out"], F.substring(F.col("_text"), acc["pos"], m["p"] - acc["pos"])).alias("out"),
            ),
        ).otherwise(acc),
        lambda acc: F.concat(acc["out"], F.substring(F.col("_text"), acc["pos"], F.lit(1 << 30))),
    )
    stripped = per_text.select("_text", folded.alias("_stripped"))
    out = df.join(stripped, df[column] == stripped["_text"], "left")
    return out.withColumn(column, F.coalesce(F.col("_stripped"), F.col(column))).drop("_text", "_stripped")
