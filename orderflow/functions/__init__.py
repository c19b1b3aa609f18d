"""Column-expression helpers: typing rules for order-line text and CSV tokenising."""

from orderflow.functions.parsing import (
    clean_text,
    format_mdy,
    is_blank,
    parse_date_mdy,
    parse_money,
    parse_quantity,
    strip_ws,
)

__all__ = [
    "clean_text",
    "format_mdy",
    "is_blank",
    "parse_date_mdy",
    "parse_money",
    "parse_quantity",
    "strip_ws",
]
