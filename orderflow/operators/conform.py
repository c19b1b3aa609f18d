"""One agreed spelling for every product, colour, category, promotion, region and order number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.quality import normal_name, order_number_of
from orderflow.session import stage

SPELLED_COLUMNS = ["ProductName", "Color", "Category", "Subcategory", "PromotionName", "SalesRegion"]


def agreed_spellings(rows: DataFrame) -> DataFrame:
    """(column, value, agreed): every spelling to replace, with the commonest of those equal but for case and white space.

    Equally common spellings give way to the least in code-point order.  All columns are counted in one
    pass, combined within each task first.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in SPELLED_COLUMNS)))
    counts = rows.select(pairs.alias("pair")).select("pair.*").where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n"))
    counts = stage(counts.withColumn("normal", normal_name("value")), "spellings")
    agreed = counts.groupBy("column", "normal").agg(F.min(F.struct((-F.col("n")).alias("rank"), "value"))["value"].alias("agreed"))
    return counts.join(agreed, ["column", "normal"]).where("value != agreed").select("column", "value", "agreed")


def conform_spellings(rows: DataFrame) -> DataFrame:
    """The rows with agreed spellings, and order numbers as ``SO`` and the number without leading zeros.

    An order number that isn't ``SO`` and a number stays as it is.  Conforming rows twice changes nothing more.
    """
    spellings = stage(agreed_spellings(rows), "agreed_spellings")
    out = rows
    for c in SPELLED_COLUMNS:
        known = spellings.where(F.col("column") == c).select(F.col("value").alias("_spelled"), F.col("agreed").alias("_agreed"))
        out = out.join(known, F.col(c) == F.col("_spelled"), "left").withColumn(c, F.coalesce("_agreed", c)).drop("_spelled", "_agreed")
    number = F.concat(F.lit("SO"), order_number_of("OrderNumber").cast("string"))
    return out.withColumn("OrderNumber", F.coalesce(number, "OrderNumber")).select(*rows.columns)
