"""Column names and types of the order-line data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of an order-line export, in the export's column order.
ORDER_COLUMNS = [
    "OrderNumber",
    "ProductName",
    "Color",
    "Category",
    "Subcategory",
    "ListPrice",
    "Orderdate",
    "Duedate",
    "Shipdate",
    "PromotionName",
    "SalesRegion",
    "OrderQuantity",
    "UnitPrice",
    "SalesAmount",
    "DiscountAmount",
    "TaxAmount",
    "Freight",
]

TEXT_COLUMNS = [
    "OrderNumber",
    "ProductName",
    "Color",
    "Category",
    "Subcategory",
    "PromotionName",
    "SalesRegion",
]
DATE_COLUMNS = ["Orderdate", "Duedate", "Shipdate"]
MONEY_COLUMNS = ["ListPrice", "UnitPrice", "SalesAmount", "DiscountAmount", "TaxAmount", "Freight"]
QUANTITY_COLUMN = "OrderQuantity"

ROW_ID = "id"
MONEY_TYPE = T.DecimalType(18, 6)
PRICE_STEP_TYPE = T.DecimalType(20, 6)

# Columns the curated layer adds.  The frame uses SQL-friendly names; files and
# tables keep the historical names with '/' and '-'.
FLAG_COLUMN = "DiscountAmount_Y_N"
NET_COLUMN = "salesamt_pstded"
STORED_NAMES = {FLAG_COLUMN: "DiscountAmount_Y/N", NET_COLUMN: "salesamt-pstded"}

TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ORDER_COLUMNS])


def typed_field(name: str) -> T.DataType:
    """Type of an order-line column in the raw layer."""
    if name in DATE_COLUMNS:
        return T.DateType()
    if name in MONEY_COLUMNS:
        return MONEY_TYPE
    if name == QUANTITY_COLUMN:
        return T.IntegerType()
    return T.StringType()


TYPED_SCHEMA = T.StructType([T.StructField(c, typed_field(c), True) for c in ORDER_COLUMNS])
RAW_SCHEMA = T.StructType([T.StructField(ROW_ID, T.LongType(), False)] + list(TYPED_SCHEMA.fields))
