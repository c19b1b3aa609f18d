"""Curated layer: discount flag and net sales after tax, freight and discount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.schema import FLAG_COLUMN, NET_COLUMN, STORED_NAMES


def discount_flag(null_as: str = "YES") -> Column:
    """NO when DiscountAmount equals zero, otherwise YES; a NULL discount gets ``null_as``."""
    d = F.col("DiscountAmount")
    return F.when(d.isNull(), F.lit(null_as)).when(d == 0, F.lit("NO")).otherwise(F.lit("YES"))


def net_sales() -> Column:
    """SalesAmount - TaxAmount - Freight - DiscountAmount, exact decimal; NULL when any is NULL."""
    return F.col("SalesAmount") - F.col("TaxAmount") - F.col("Freight") - F.col("DiscountAmount")


def flag_discount(df: DataFrame, null_as: str = "YES") -> DataFrame:
    """Add the discount flag: NO when DiscountAmount equals zero, otherwise YES.

    A negative discount is YES; a NULL discount gets ``null_as``.
    """
    return df.withColumn(FLAG_COLUMN, discount_flag(null_as))


def add_net_sales(df: DataFrame) -> DataFrame:
    """Add net sales: SalesAmount - TaxAmount - Freight - DiscountAmount, exact decimal.

    One NULL among the four makes the result NULL; negative results stay.
    """
    return df.withColumn(NET_COLUMN, net_sales())


def curated_layer(cleansed: DataFrame, null_as: str = "YES") -> DataFrame:
    """Build the curated layer: every cleansed column, then the flag and net sales (one projection)."""
    return cleansed.withColumns({FLAG_COLUMN: discount_flag(null_as), NET_COLUMN: net_sales()})


def to_stored_names(df: DataFrame) -> DataFrame:
    """Rename frame columns to the names kept in files and tables (``DiscountAmount_Y/N``, ``salesamt-pstded``)."""
    return df.withColumnsRenamed({k: v for k, v in STORED_NAMES.items() if k in df.columns})


def from_stored_names(df: DataFrame) -> DataFrame:
    """Inverse of :func:`to_stored_names`."""
    back = {v: k for k, v in STORED_NAMES.items()}
    return df.withColumnsRenamed({k: v for k, v in back.items() if k in df.columns})


# The curated layer in DuckDB SQL over a ``cleansed`` view.
CURATED_LAYER_SQL = (
    "SELECT *, CASE WHEN DiscountAmount = 0 THEN 'NO' ELSE 'YES' END AS DiscountAmount_Y_N, "
    "SalesAmount - TaxAmount - Freight - DiscountAmount AS salesamt_pstded FROM cleansed"
)
