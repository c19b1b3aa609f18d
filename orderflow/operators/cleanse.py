"""Cleansed layer: deduplicate, repair names and quantities, recompute sales, profile, fill.

Plus the optional name clean-up steps (size split, colour counts, colour
vocabulary, colour stripping), which are off in the default pipeline.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.schema import ORDER_COLUMNS, ROW_ID, TEXT_COLUMNS

NA_TOKEN = "NA"


def deduplicate(df: DataFrame, ignore: Iterable[str] = (), unique_key: str | None = ROW_ID) -> DataFrame:
    """Keep one row of each group of rows equal in every column not in ``ignore``.

    NULL equals NULL.  When ``unique_key`` is present and compared, rows can
    never be equal, so the frame is returned as is and no shuffle is planned.
    """
    ignore = set(ignore)
    subset = [c for c in df.columns if c not in ignore]
    if unique_key is not None and unique_key in subset:
        return df
    return df.dropDuplicates(subset)


def normalize_product_name(df: DataFrame) -> DataFrame:
    """Replace every comma in ProductName with a hyphen; following spaces stay."""
    return df.withColumn("ProductName", F.translate("ProductName", ",", "-"))


def default_quantity(df: DataFrame, value: int = 1) -> DataFrame:
    """Set a NULL OrderQuantity to ``value``; zero and negative quantities stay."""
    return df.withColumn("OrderQuantity", F.coalesce(F.col("OrderQuantity"), F.lit(value).cast(T.IntegerType())))


def recompute_sales(df: DataFrame) -> DataFrame:
    """Replace SalesAmount by OrderQuantity x UnitPrice, exact decimal (NULL with a NULL price)."""
    return df.withColumn("SalesAmount", F.col("OrderQuantity") * F.col("UnitPrice"))


def missing_counts(df: DataFrame) -> list:
    """Aggregate columns counting, per column, NULLs (and the text ``NaN`` in text columns)."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            missing = c.isNull() | (c == F.lit("NaN"))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = c.isNull() | F.isnan(c)
        else:
            missing = c.isNull()
        aggs.append(F.count_if(missing).alias(field.name))
    return aggs


def profile_missing(df: DataFrame) -> DataFrame:
    """One row with, per column, the count of NULLs (and of the text ``NaN`` in text columns).

    Dates, numbers and ids count only NULL; the text ``NA`` does not count.
    One aggregate pass with map-side partial counts.
    """
    return df.agg(*missing_counts(df))


def fill_missing_text(df: DataFrame, token: str = NA_TOKEN, columns: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Fill NULL in the text columns with ``token``; NULL dates and amounts stay NULL."""
    cols = [c for c in columns if c in df.columns]
    return df.fillna(token, subset=cols)


def repair(df: DataFrame, dedup_ignore: Iterable[str] = (), dedup: bool = True) -> DataFrame:
    """Deduplicate, then repair names, quantities and sales (the state the profile sees).

    ``dedup=False`` skips the deduplication, for rows without a row id whose
    default deduplication (which compares the id) would remove nothing anyway.
    """
    deduped = deduplicate(df, dedup_ignore) if dedup else df
    # normalize_product_name, default_quantity and recompute_sales in one projection.
    quantity = F.coalesce(F.col("OrderQuantity"), F.lit(1).cast(T.IntegerType()))
    return deduped.withColumns(
        {
            "ProductName": F.translate("ProductName", ",", "-"),
            "OrderQuantity": quantity,
            "SalesAmount": quantity * F.col("UnitPrice"),
        }
    )


def cleansed_layer(raw: DataFrame, dedup_ignore: Iterable[str] = (), dedup: bool = True) -> DataFrame:
    """Build the cleansed layer from the raw layer (see :func:`cleansed_with_profile`)."""
    return repair(raw, dedup_ignore, dedup).transform(fill_missing_text)


def cleansed_with_profile(raw: DataFrame, dedup_ignore: Iterable[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The cleansed layer and its missing-value profile, taken after repair and before the NA fill."""
    repaired = repair(raw, dedup_ignore)
    return repaired.transform(fill_missing_text), profile_missing(repaired)


def _without_id(df: DataFrame) -> DataFrame:
    return df.drop(ROW_ID) if ROW_ID in df.columns else df


def split_size(df: DataFrame, sep: str = "-") -> DataFrame:
    """Split ProductName at the first ``sep``: text before it stays the name, text up to
    the second ``sep`` becomes ``size`` (untrimmed, NULL without a separator).

    Text after a second separator is lost.  Matching is literal and case-sensitive.
    """
    name = F.col("ProductName")
    has_sep = F.instr(name, sep) > 0
    size = F.when(has_sep, F.substring_index(F.substring_index(name, sep, 2), sep, -1))
    return _without_id(df).withColumns({"size": size, "ProductName": F.substring_index(name, sep, 1)})


def color_counts(df: DataFrame) -> DataFrame:
    """Rows per distinct Color value (exact text)."""
    return df.groupBy("Color").agg(F.count(F.lit(1)).alias("count"))


def color_vocabulary(df: DataFrame) -> DataFrame:
    """Distinct non-NULL Color values."""
    return df.select("Color").where(F.col("Color").isNotNull()).distinct()


def strip_colors(df: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Delete every vocabulary value from ProductName, then every '- ' pair.

    Values are plain, case-sensitive substrings; at each position the longest
    value is deleted and scanning resumes after it.  The vocabulary defaults
    to :func:`color_vocabulary` of ``df``.
    """
    from orderflow.operators.textmatch import strip_values_by_join

    vocab = color_vocabulary(df) if vocabulary is None else vocabulary
    stripped = strip_values_by_join(_without_id(df), "ProductName", vocab.select(F.col("Color").alias("value")))
    return stripped.withColumn("ProductName", F.replace(F.col("ProductName"), F.lit("- "), F.lit("")))


def dormant_name_cleanup(cleansed: DataFrame, sep: str = "-") -> tuple[DataFrame, DataFrame]:
    """Split off the size, count colours, then strip colour words from the split names.

    Returns the cleaned rows and the colour counts (a side output).
    """
    split = split_size(cleansed, sep)
    counts = color_counts(split)
    return strip_colors(split, color_vocabulary(split)), counts


__all__ = [
    "cleansed_layer",
    "cleansed_with_profile",
    "color_counts",
    "color_vocabulary",
    "deduplicate",
    "default_quantity",
    "dormant_name_cleanup",
    "fill_missing_text",
    "normalize_product_name",
    "profile_missing",
    "recompute_sales",
    "split_size",
    "strip_colors",
]


# The cleansed layer (default options) in DuckDB SQL over a ``raw`` view.
CLEANSED_LAYER_SQL = (
    "SELECT "
    + ", ".join(
        "coalesce(replace(ProductName, ',', '-'), 'NA') AS ProductName"
        if c == "ProductName"
        else "coalesce(OrderQuantity, 1) AS OrderQuantity"
        if c == "OrderQuantity"
        else "coalesce(OrderQuantity, 1) * UnitPrice AS SalesAmount"
        if c == "SalesAmount"
        else f"coalesce({c}, 'NA') AS {c}"
        if c in TEXT_COLUMNS
        else c
        for c in ORDER_COLUMNS
    )
    + " FROM raw"
)

# Missing values after repair and before the NA fill, over a ``raw`` view.
MISSING_VALUE_PROFILE_SQL = (
    "SELECT 0::BIGINT AS id, "
    + ", ".join(
        f"count_if(replace(ProductName, ',', '-') IS NULL OR replace(ProductName, ',', '-') = 'NaN') AS {c}"
        if c == "ProductName"
        else "0::BIGINT AS OrderQuantity"
        if c == "OrderQuantity"
        else "count_if(UnitPrice IS NULL) AS SalesAmount"
        if c == "SalesAmount"
        else f"count_if({c} IS NULL OR {c} = 'NaN') AS {c}"
        if c in TEXT_COLUMNS
        else f"count_if({c} IS NULL) AS {c}"
        for c in ORDER_COLUMNS
    )
    + " FROM raw"
)

COLOR_COUNTS_SQL = "SELECT Color, count(*) AS count FROM cleansed GROUP BY Color"
COLOR_VOCABULARY_SQL = "SELECT DISTINCT Color FROM cleansed WHERE Color IS NOT NULL"
SPLIT_SIZE_SQL = (
    "SELECT "
    + ", ".join(
        "split_part(ProductName, '-', 1) AS ProductName" if c == "ProductName" else c for c in ORDER_COLUMNS
    )
    + ", CASE WHEN strpos(ProductName, '-') > 0 THEN split_part(ProductName, '-', 2) END AS size FROM cleansed"
)

# The cleansed layer with duplicates removed (id ignored), over a ``raw`` view without ids.
CLEANSED_LAYER_DEDUP_SQL = CLEANSED_LAYER_SQL.replace(" FROM raw", " FROM (SELECT DISTINCT * FROM raw)")
