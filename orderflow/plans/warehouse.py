"""Copying the stored datasets into an external warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.plans.layers import LayerTargets
from orderflow.sinks import read_warehouse, write_warehouse
from orderflow.sources import scan_datasets

#: Folder of each stored dataset, and the warehouse table it replaces.
WAREHOUSE_TABLES = {
    "raw_layer_retail": "Raw_layer_retail",
    "clean_layer_retail": "clean_layer_retail",
    "curated_layer_retail": "curated_layer_retail",
    "category": "category",
    "product": "product",
}

#: Columns of each dimension of the sales facts.
DIMENSIONS = {
    "product": ["ProductName", "Color", "Category", "Subcategory", "ListPrice"],
    "promotion": ["PromotionName"],
    "region": ["SalesRegion"],
}


def read_stored_datasets(spark: SparkSession, targets: LayerTargets) -> dict[str, DataFrame]:
    """The five stored datasets read from their CSV folders, typed as stored (schema from the catalog tables)."""
    cleansed = spark.table(targets.cleansed_table).schema
    added = [T.StructField("DiscountAmount_Y/N", T.StringType()), T.StructField("salesamt-pstded", T.DecimalType(32, 6))]
    schemas = {
        "raw_layer_retail": spark.table(targets.raw_table).schema,
        "clean_layer_retail": cleansed,
        "curated_layer_retail": T.StructType([*cleansed.fields, *added]),
        "category": spark.table(targets.category_table).schema,
        "product": spark.table(targets.product_table).schema,
    }
    found = scan_datasets(spark, targets.root, schemas)
    return {table: found[folder] for folder, table in WAREHOUSE_TABLES.items()}


def profile_datasets(frames: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and column: rows, NULLs and distinct values.

    Every value becomes one (column, value) pair, so all columns are counted in one pass; equal pairs are
    combined in each task, and no value is too common for the task that counts it.
    """

    def profile(name: str, df: DataFrame) -> DataFrame:
        texts = df.select(*(F.col(f"`{c}`").cast("string").alias(c) for c in df.columns))
        values = texts.unpivot([], [F.col(f"`{c}`") for c in df.columns], "column_name", "value").groupBy("column_name", "value").agg(F.count("*").alias("n"))
        rows, nulls = F.sum("n"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
        counts = values.groupBy("column_name").agg(rows.alias("rows"), nulls.alias("nulls"), F.count("value").alias("distinct_values"))
        # A dataset without rows still has its columns.
        columns = df.sparkSession.createDataFrame([(name, c) for c in df.columns], "dataset string, column_name string")
        return columns.join(counts, "column_name", "left").na.fill(0).select("dataset", "column_name", "rows", "nulls", "distinct_values")

    return reduce(DataFrame.unionByName, (profile(name, df) for name, df in frames.items()))


def _same(one: DataFrame, other: DataFrame, names: list[str]) -> Column:
    return reduce(Column.__and__, (one[c].eqNullSafe(other[c]) for c in names))


def export_star_schema(curated: DataFrame, options: dict, format: str = "jdbc") -> DataFrame:
    """Store the curated rows as sales facts with product, promotion and region dimensions.

    A dimension has one row, with a key of its own, for each combination of its columns, NULL being a value like
    any other; the facts keep the keys and all other columns.  Returns the stored facts with the dimensions'
    columns looked up again.
    """
    spark, facts = curated.sparkSession, curated
    for name, names in DIMENSIONS.items():
        # Keys are drawn once: the facts are looked up in the dimension as stored.
        rows = curated.select(*names).distinct().select(F.monotonically_increasing_id().alias(f"{name}_key"), *names)
        write_warehouse(rows, f"dim_{name}", options, format)
        stored = read_warehouse(spark, f"dim_{name}", options, format)
        facts = facts.join(stored, _same(facts, stored, names)).drop(*(facts[c] for c in names)).drop(*(stored[c] for c in names))
    keys = [f"{name}_key" for name in DIMENSIONS]
    inside = {c for names in DIMENSIONS.values() for c in names}
    write_warehouse(facts.select(*keys, *(c for c in curated.columns if c not in inside)), "fact_sales", options, format)
    found = read_warehouse(spark, "fact_sales", options, format)
    for name in DIMENSIONS:
        found = found.join(read_warehouse(spark, f"dim_{name}", options, format), f"{name}_key")
    return found.select(*keys, *curated.columns)


def export_layers(frames: dict[str, DataFrame], options: dict, format: str = "jdbc") -> DataFrame:
    """Replace each warehouse table with its dataset; return target_table and the row count it holds after.

    There is no transaction across the tables: a failure may leave some
    replaced.  Connection options (URL, credentials) are the caller's.
    """
    spark = next(iter(frames.values())).sparkSession
    rows = []
    for table, df in frames.items():
        write_warehouse(df, table, options, format)
        rows.append((table, read_warehouse(spark, table, options, format).count()))
    schema = T.StructType([T.StructField("target_table", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema).select("target_table", F.col("row_count"))
