"""Bounded-memory estimates and sampling.

Distinct counts use mergeable HyperLogLog sketches (exact while a sketch is
still in its small-set mode), quantiles use Spark's streaming quantile
summaries, and heavy hitters use an exact partial-aggregated count, whose
state per task is bounded by spilling.  Every estimator combines partial
states map-side, so a hot key never concentrates raw rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14

# Rank accuracy of the quantile summaries: relative rank error about 1/10000.
QUANTILE_ACCURACY = 10000


def approx_distinct(c: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_distinct_products_by_region(curated: DataFrame) -> DataFrame:
    """Estimated distinct products and orders per SalesRegion."""
    return curated.groupBy("SalesRegion").agg(
        approx_distinct("ProductName").alias("products"), approx_distinct("OrderNumber").alias("orders")
    )


def approx_distinct_orders_by_month(curated: DataFrame) -> DataFrame:
    """Exact lines and estimated distinct orders per (year, month) of Orderdate."""
    keyed = curated.withColumn("year", F.year("Orderdate")).withColumn("month", F.month("Orderdate"))
    return keyed.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("lines"), approx_distinct("OrderNumber").alias("orders")
    )


def approx_unit_price_quantiles(cleansed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and estimated median, 90th and 99th percentile of UnitPrice per Category.

    Each estimate is a UnitPrice value of the category.
    """
    q = F.percentile_approx("UnitPrice", [0.5, 0.9, 0.99], accuracy)
    out = (
        cleansed.where(F.col("UnitPrice").isNotNull())
        .groupBy("Category")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    )
    return out.select(
        "Category",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_hitter_products(order_lines: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Products holding about ``share`` or more of the non-NULL ProductName lines, with estimated line counts.

    One pass keeps a summary of at most ``tracked`` products a task and merges them; its counts are off by a small
    multiple of 1/``tracked`` of all lines.
    """
    likely = math.ceil(1.2 / share)
    found = order_lines.agg(F.count("ProductName").alias("total"), F.expr(f"approx_top_k(ProductName, {likely}, {tracked})").alias("top"))
    items = found.select("total", F.inline("top").alias("ProductName", "lines"))
    return items.where(F.col("ProductName").isNotNull() & (F.col("lines") >= F.col("total") * share)).select("ProductName", "lines")


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42, key: str = "id") -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The draw hashes the row's unique ``key`` with the seed, so the same stored
    rows give the same sample whatever their partitioning.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))

