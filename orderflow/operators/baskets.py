"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.cleanse import NA_TOKEN
from orderflow.session import stage

#: Order lines of one part of an order; larger orders are split by product.
PART = 200


def _parts(lines: DataFrame, size: int) -> DataFrame:
    """Orders in parts: OrderNumber, part, parts and the sorted distinct products of the part."""
    large = lines.groupBy("OrderNumber").count().where(F.col("count") > size).select("OrderNumber", F.ceil(F.col("count") / size).cast("int").alias("parts"))
    spread = lines.join(large, "OrderNumber", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    spread = spread.withColumn("part", F.pmod(F.xxhash64("ProductName"), "parts").cast("int"))
    return spread.groupBy("OrderNumber", "parts", "part").agg(F.sort_array(F.collect_set("ProductName")).alias("products"))


def products_bought_together(cleansed: DataFrame, part_size: int = PART) -> DataFrame:
    """Pairs of products with a common order: product_a, product_b, orders_both, orders_a, orders_b and lift.

    An order holds a product once, however many of its lines repeat it.  Lift is how many times more often the
    two meet than they would by chance.  Lines whose order or product is missing are left out.

    Orders with the same products are combined before their pairs are listed.  An order of more than
    ``part_size`` lines is split by product, and any two of its parts meet in a task of their own.
    """
    known = (F.col("OrderNumber") != NA_TOKEN) & (F.col("ProductName") != NA_TOKEN)
    parts = stage(_parts(cleansed.where(known).select("OrderNumber", "ProductName"), part_size), "baskets")
    orders = parts.select("OrderNumber").distinct().count()

    baskets = stage(parts.groupBy("products").count(), "distinct_baskets")
    within = baskets.select("count", F.inline(F.expr("flatten(transform(products, (a, i) -> transform(slice(products, i + 2, size(products)), b -> struct(a, b))))")).alias("a", "b"))
    split = parts.where("parts > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("part <> other")
    met = ["OrderNumber", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]
    low, high = (split.where(side).select(*met, F.col("products").alias(name)) for side, name in (("part < other", "one"), ("part > other", "two")))
    across = low.join(high, ["OrderNumber", "low", "high"]).groupBy("one", "two").count()
    across = across.select("count", F.explode("one").alias("one"), "two").select("count", "one", F.explode("two").alias("two"))
    across = across.select("count", F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"))
    pairs = within.unionByName(across).groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b")).agg(F.sum("count").alias("orders_both"))

    sold = baskets.select("count", F.explode("products").alias("product")).groupBy("product").agg(F.sum("count").alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_both") * F.lit(float(orders)) / chance
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


# The same in DuckDB SQL over a ``cleansed`` view.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
, held AS (SELECT DISTINCT OrderNumber AS o, ProductName AS p FROM cleansed WHERE OrderNumber <> 'NA' AND ProductName <> 'NA'),
sold AS (SELECT p, count(*) AS n FROM held GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_both, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT o) FROM held)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.o = b.o AND a.p < b.p JOIN sold x ON x.p = a.p JOIN sold y ON y.p = b.p GROUP BY ALL"""
