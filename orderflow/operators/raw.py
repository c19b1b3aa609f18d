"""Raw layer: add a row id, keep the 17 export columns and type them.

Nothing is repaired here: a value that does not follow its column's typing
rule becomes NULL, every row (repeats included) is kept, and the whole layer
is one projection, so it runs inside a single scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.parsing import clean_text, parse_date_mdy, parse_money, parse_quantity
from orderflow.schema import (
    DATE_COLUMNS,
    MONEY_COLUMNS,
    ORDER_COLUMNS,
    QUANTITY_COLUMN,
    ROW_ID,
    TEXT_COLUMNS,
)


def add_row_id(df: DataFrame, name: str = ROW_ID) -> DataFrame:
    """Add a unique 64-bit row id (neither dense nor stable between runs).

    Store the result before handing it to several consumers, so every
    consumer sees the same ids.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def project_order_lines(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the row id (when present), the 17 order columns in export order and ``keep``.

    Columns are bound by name; a missing order column is an error.
    """
    missing = [c for c in ORDER_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks order-line columns: {missing}")
    lead = [ROW_ID] if ROW_ID in df.columns else []
    return df.select(*lead, *ORDER_COLUMNS, *keep)


def parse_dates(df: DataFrame, columns=DATE_COLUMNS, fmt: str = "M/d/yyyy") -> DataFrame:
    """Convert date text columns to dates; text not naming a real date in ``fmt`` becomes NULL."""
    if fmt == "M/d/yyyy":
        return df.withColumns({c: parse_date_mdy(c) for c in columns})
    return df.withColumns({c: F.try_to_date(F.col(c), fmt) for c in columns})


def typed_column(name: str) -> Column:
    """The typing rule of one order-line column applied to its text."""
    if name in DATE_COLUMNS:
        return parse_date_mdy(name)
    if name in MONEY_COLUMNS:
        return parse_money(name)
    if name == QUANTITY_COLUMN:
        return parse_quantity(name)
    if name in TEXT_COLUMNS:
        return clean_text(name)
    raise KeyError(name)


def conform_types(df: DataFrame) -> DataFrame:
    """Type the 17 text columns in one projection; other columns pass unchanged."""
    return df.select(*[typed_column(c).alias(c) if c in ORDER_COLUMNS else F.col(c) for c in df.columns])


def raw_layer(order_lines: DataFrame) -> DataFrame:
    """Build the raw layer from order-line text rows: id, then the 17 typed columns.

    The same as :func:`add_row_id`, :func:`project_order_lines` and
    :func:`conform_types` in turn, written as one projection.
    """
    missing = [c for c in ORDER_COLUMNS if c not in order_lines.columns]
    if missing:
        raise ValueError(f"input lacks order-line columns: {missing}")
    return order_lines.select(
        F.monotonically_increasing_id().alias(ROW_ID), *[typed_column(c).alias(c) for c in ORDER_COLUMNS]
    )


# The raw layer stated in DuckDB SQL over the ``order_lines`` view, without the
# row id; tests compare the Spark layer against it.
def _sql_typed(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    if c in DATE_COLUMNS:
        return (
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
        )
    money = (
        f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST({trimmed} AS DECIMAL(18,6)) END"
    )
    if c in MONEY_COLUMNS:
        return money
    if c == QUANTITY_COLUMN:
        return f"TRY_CAST(trunc({money}) AS INTEGER)"
    return f"NULLIF({trimmed}, '')"


RAW_LAYER_SQL = "SELECT " + ", ".join(f"{_sql_typed(c)} AS {c}" for c in ORDER_COLUMNS) + " FROM order_lines"
