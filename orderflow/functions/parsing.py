"""Typing rules for order-line text fields, as JVM-side column expressions.

All rules are total: a value that does not follow the rule becomes NULL
instead of raising, whatever ``spark.sql.ansi.enabled`` says, because every
cast is a ``try_`` form guarded by a pattern check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.schema import MONEY_TYPE

# Characters treated as surrounding white space.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MDY_FORMAT = "M/d/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True for NULL or text that is empty after removing surrounding white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def clean_text(c: str | Column) -> Column:
    """Trimmed text; an empty result becomes NULL.  Case and inner spaces are kept."""
    return F.nullif(strip_ws(c), F.lit(""))


def parse_date_mdy(c: str | Column) -> Column:
    """Read ``M/d/yyyy`` text naming a real calendar date; anything else is NULL.

    Surrounding spaces are not tolerated.  Impossible dates (2/30/2012) and
    other layouts (ISO, words) give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, MDY_FORMAT))


def parse_money(c: str | Column, dtype: T.DecimalType = MONEY_TYPE) -> Column:
    """Read a plain decimal number, surrounding spaces ignored, rounded half up to the type's scale.

    NaN, placeholders, thousands separators and exponents give NULL, as do
    values too large for the type.
    """
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def parse_quantity(c: str | Column) -> Column:
    """A number by the money rule, truncated toward zero to an int; else NULL."""
    return parse_money(c).try_cast(T.IntegerType())


def format_mdy(c: str | Column) -> Column:
    """Write a date as month/day/year without leading zeros (7/4/2012)."""
    return F.date_format(_col(c), MDY_FORMAT)
