"""Missing values recovered from the line's own amounts and from other lines of the same order or product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.schema import MONEY_TYPE, ORDER_COLUMNS

#: Columns that all lines of one order, or of one product, normally share.
SHARED = {"OrderNumber": ["Orderdate", "Duedate", "SalesRegion"], "ProductName": ["Category", "Subcategory", "ListPrice"]}
AMOUNTS = ["OrderQuantity", "UnitPrice", "SalesAmount"]


def _from_amounts() -> dict[str, Column]:
    """The one missing amount of SalesAmount = OrderQuantity x UnitPrice; NULL where it can't be told."""
    quantity, price, sales = (F.col(c) for c in AMOUNTS)
    whole = F.when((price != 0) & (sales % price == 0), (sales / price).try_cast("int"))
    return {
        "OrderQuantity": F.coalesce(quantity, whole),
        "UnitPrice": F.coalesce(price, F.when(quantity != 0, F.round(sales / quantity, 6)).try_cast(MONEY_TYPE)),
        "SalesAmount": F.coalesce(sales.cast("decimal(29,6)"), quantity * price),
    }


def recover_missing(raw: DataFrame) -> DataFrame:
    """Fill NULLs of the raw layer's 17 columns where other values tell them; ``recovered`` names the columns filled.

    What the lines of an order or product share comes from the most frequent value among them, the least of
    equally frequent ones.  A missing amount follows from the other two.  Recovered values serve no further
    recovery.  Only rows that lack a shared value are shuffled to look it up; the others stay where they are.
    """
    rows = raw.select(*ORDER_COLUMNS)
    shared = [c for columns in SHARED.values() for c in columns]
    lacking = F.lit(False)
    for key, columns in SHARED.items():
        lacking |= F.col(key).isNotNull() & F.greatest(*(F.col(c).isNull() for c in columns))
    found = rows.where(lacking)
    for key, columns in SHARED.items():
        usual = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"{key}_usual")).agg(*(F.mode(c, deterministic=True).alias(f"{c}_usual") for c in columns))
        found = found.join(usual, F.col(key) == F.col(f"{key}_usual"), "left").drop(f"{key}_usual")
    none = {f"{c}_usual": F.lit(None).cast(rows.schema[c].dataType) for c in shared}
    every = found.unionByName(rows.where(~lacking).withColumns(none))
    filled = _from_amounts() | {c: F.coalesce(F.col(c), F.col(f"{c}_usual")) for c in shared}
    names = F.array_compact(F.array(*(F.when(F.col(c).isNull() & filled[c].isNotNull(), F.lit(c)) for c in ORDER_COLUMNS if c in filled)))
    return every.select(*(filled.get(c, F.col(c)).alias(c) for c in ORDER_COLUMNS), names.alias("recovered"))


def _sql_usual(key: str, column: str) -> str:
    return (
        f"(SELECT {key} AS k, {column} AS v FROM raw WHERE {key} IS NOT NULL AND {column} IS NOT NULL GROUP BY {key}, {column} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column}) = 1) AS usual_{column} ON usual_{column}.k = r.{key}"
    )


# Amounts are compared as whole millionths, so that the division is exact.
_SQL_FILLED = {
    "OrderQuantity": "CASE WHEN price <> 0 AND sales % price = 0 THEN TRY_CAST(sales // price AS INTEGER) END",
    "UnitPrice": "CASE WHEN OrderQuantity <> 0 THEN CAST(sign(sales) * sign(OrderQuantity) * ((2 * abs(sales) + abs(OrderQuantity)) // (2 * abs(OrderQuantity))) AS DECIMAL(29,0)) * 0.000001 END",
    "SalesAmount": "CAST(OrderQuantity AS DECIMAL(10,0)) * UnitPrice",
} | {c: f"usual_{c}.v" for columns in SHARED.values() for c in columns}
RECOVER_MISSING_SQL = (
    "SELECT "
    + ", ".join(f"coalesce(r.{c}, {_SQL_FILLED[c]}) AS {c}" if c in _SQL_FILLED else f"r.{c}" for c in ORDER_COLUMNS)
    + ", list_filter(["
    + ", ".join(f"CASE WHEN r.{c} IS NULL AND ({_SQL_FILLED[c]}) IS NOT NULL THEN '{c}' END" for c in ORDER_COLUMNS if c in _SQL_FILLED)
    + "], lambda x: x IS NOT NULL) AS recovered FROM (SELECT *, CAST(SalesAmount * 1000000 AS HUGEINT) AS sales, CAST(UnitPrice * 1000000 AS HUGEINT) AS price FROM raw) AS r "
    + " ".join(f"LEFT JOIN {_sql_usual(key, c)}" for key, columns in SHARED.items() for c in columns)
)
