"""Region reports over hand-built lines: the category pivot and the year-over-year comparison."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from orderflow.operators import reports
from orderflow.schema import NET_COLUMN

SCHEMA = StructType(
    [
        StructField("SalesRegion", StringType()),
        StructField("Category", StringType()),
        StructField(NET_COLUMN, DecimalType(32, 6)),
    ]
)

# Odd rows on purpose: a NULL region, a NULL category, a NULL net, categories
# that differ only in case, and a region with lines in one category only.
ROWS = [
    ("East", "Bikes", Decimal("10.5")),
    ("East", "Bikes", Decimal("2.25")),
    ("East", "BIKES", Decimal("1")),
    ("East", "Clothing", None),
    ("West", "Clothing", Decimal("-3")),
    ("West", None, Decimal("7")),
    (None, "Bikes", Decimal("4")),
    ("North", "Clothing", Decimal("0")),
]


def _expected(rows):
    cells = defaultdict(lambda: None)
    totals = defaultdict(lambda: None)
    for region, category, net in rows:
        if net is None:
            continue
        totals[region] = (totals[region] or 0) + net
        if category is not None:
            cells[(region, category)] = (cells[(region, category)] or 0) + net
    return cells, totals


def test_pivot_matches_python(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = reports.net_sales_pivot(df)
    assert out.columns == ["SalesRegion", "BIKES", "Bikes_1", "Clothing", "total"]
    cells, totals = _expected(ROWS)
    got = {r["SalesRegion"]: r for r in out.collect()}
    assert set(got) == {"East", "West", None, "North"}
    for region, row in got.items():
        assert row["BIKES"] == cells[(region, "BIKES")]
        assert row["Bikes_1"] == cells[(region, "Bikes")]
        assert row["Clothing"] == cells[(region, "Clothing")]
        assert row["total"] == totals[region]


def test_pivot_with_given_values(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = reports.net_sales_pivot(df, values=["Clothing", "Helmets", "Clothing"])
    assert out.columns == ["SalesRegion", "Clothing", "Helmets", "total"]
    west = out.where("SalesRegion = 'West'").first()
    assert west["Clothing"] == Decimal("-3") and west["Helmets"] is None and west["total"] == Decimal("4")


def test_pivot_takes_any_number_of_categories(spark):
    rows = spark.range(1200).selectExpr("'West' AS SalesRegion", "concat('c', id) AS Category", "CAST(id AS DECIMAL(32,6)) AS salesamt_pstded")
    assert len(reports.net_sales_pivot(rows).columns) == 1202


def test_distinct_names_ignore_case():
    assert reports._distinct_names(["a", "A", "a_1", "B"], taken=["b"]) == ["a", "A_1", "a_1_1", "B_1"]


def test_year_over_year_skips_gaps_and_keeps_null_region(spark):
    import datetime as dt

    schema = StructType(
        [
            StructField("SalesRegion", StringType()),
            StructField("Orderdate", DateType()),
            StructField(NET_COLUMN, DecimalType(32, 6)),
        ]
    )
    rows = [
        ("East", dt.date(2011, 3, 5), Decimal("10")),
        ("East", dt.date(2012, 3, 9), Decimal("15")),
        ("East", dt.date(2012, 3, 20), Decimal("5")),
        ("East", dt.date(2014, 3, 1), Decimal("8")),  # 2013 missing: no prior
        ("East", dt.date(2012, 4, 1), Decimal("0")),
        ("East", dt.date(2013, 4, 1), Decimal("3")),  # prior is 0: no ratio
        (None, dt.date(2011, 3, 1), Decimal("2")),
        (None, dt.date(2012, 3, 1), Decimal("1")),
        ("East", None, Decimal("99")),  # no order date: left out
    ]
    out = reports.net_sales_year_over_year(spark.createDataFrame(rows, schema))
    got = {(r.SalesRegion, r.year, r.month): (r.lines, r.net, r.prior_net, r.change, r.change_ratio) for r in out.collect()}
    assert got == {
        ("East", 2011, 3): (1, Decimal("10"), None, None, None),
        ("East", 2012, 3): (2, Decimal("20"), Decimal("10"), Decimal("10"), 1.0),
        ("East", 2014, 3): (1, Decimal("8"), None, None, None),
        ("East", 2012, 4): (1, Decimal("0"), None, None, None),
        ("East", 2013, 4): (1, Decimal("3"), Decimal("0"), Decimal("3"), None),
        (None, 2011, 3): (1, Decimal("2"), None, None, None),
        (None, 2012, 3): (1, Decimal("1"), Decimal("2"), Decimal("-1"), -0.5),
    }
