"""A small hand-made order-line table covering the edge cases of every layer.

The rows are invented for the tests; expected values are derived by hand.
"""

from __future__ import annotations

from orderflow.schema import ORDER_COLUMNS, TEXT_SCHEMA

ROWS = [
    ("SO100", "Trail Vest, S", "Blue", "Clothing", "Vests", "60", "7/4/2011", "7/16/2011", "7/11/2011", "No Discount", "North", "2", "50", "100", "0", "8", "2.5"),
    ("SO100", "Trail Vest, S", "Blue", "Clothing", "Vests", "60", "7/4/2011", "7/16/2011", "7/11/2011", "No Discount", "North", "2", "50", "100", "0", "8", "2.5"),
    ("SO101", "Peak-200 Black, 38", "Black", "Bikes", "Mountain Bikes", "1200", "12/2/2011", "12/14/2011", "12/9/2011", "Volume Discount", "South", None, "1000", "9999", "50", "80", "25"),
    ("SO102", "Logo Cap", None, "Clothing", "Caps", "9", "2/30/2011", "3/12/2011", "3/7/2011", "No Discount", "North", "3", "5.00001", "15", "0", "1.2", "0.375"),
    ("SO103", "City Helmet, Red", "Red", "Accessories", "Helmets", "35", "1/1/2012", "1/13/2012", "1/8/2012", None, "West", "4", "20", "80", None, "6.4", "2"),
    ("SO104", "Logo Cap", None, "Accessories", "Caps", "9", "3/5/2012", "3/17/2012", "3/12/2012", "No Discount", "West", "2.7", "10", "27", "0", "1.6", "0.5"),
    ("SO105", "Trail Vest, S", "Blue", "Clothing", "Vests", "60", "4/9/2012", "4/21/2012", "4/16/2012", "Clearance", "South", "0", "50", "0", "-5", "0", "0"),
    ("SO106", "City Helmet, Red", "Red", "Accessories", "Helmets", "35", "5/6/2012", "5/18/2012", "5/13/2012", "No Discount", "North", "1", "abc", "20", "0", "1.6", "0.5"),
]


def frame(spark):
    return spark.createDataFrame(ROWS, TEXT_SCHEMA)


__all__ = ["ORDER_COLUMNS", "ROWS", "frame"]
