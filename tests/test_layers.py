"""The three layers and both reports on the hand-made edge-case table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from orderflow.operators import cleanse, curate, raw, reports
from orderflow.schema import FLAG_COLUMN, NET_COLUMN
from tests import fixture

D = Decimal


def _curated(spark):
    return curate.curated_layer(cleanse.cleansed_layer(raw.raw_layer(fixture.frame(spark))))


def test_raw_layer_types_without_repair(spark):
    rows = raw.raw_layer(fixture.frame(spark)).collect()
    assert len(rows) == 8
    assert len({r.id for r in rows}) == 8
    by_order = {r.OrderNumber: r for r in rows}
    assert by_order["SO102"].Orderdate is None  # 2/30 is not a date
    assert by_order["SO102"].UnitPrice == D("5.00001")
    assert by_order["SO101"].OrderQuantity is None
    assert by_order["SO104"].OrderQuantity == 2  # 2.7 truncated
    assert by_order["SO106"].UnitPrice is None  # 'abc'
    assert by_order["SO105"].DiscountAmount == D("-5")


def test_raw_typing_rules(spark):
    # Made-up values exercising each typing rule.
    values = [
        (" 7/4/2012", "1,234.5", " 35 ", "  Trail  "),
        ("07/04/2012", "NaN", "-2.5", ""),
        ("2012-07-04", "5.1234565", "3.", " "),
        ("13/5/2012", "+3", "two", None),
    ]
    df = spark.createDataFrame(values, "d string, m string, q string, t string")
    from orderflow.functions import clean_text, parse_date_mdy, parse_money, parse_quantity

    got = df.select(
        parse_date_mdy("d").alias("d"), parse_money("m").alias("m"), parse_quantity("q").alias("q"), clean_text("t").alias("t")
    ).collect()
    assert [r.d for r in got] == [None, __import__("datetime").date(2012, 7, 4), None, None]
    assert [r.m for r in got] == [None, None, D("5.123457"), D("3")]
    assert [r.q for r in got] == [35, -2, None, None]
    assert [r.t for r in got] == ["Trail", None, None, None]


def test_cleansed_and_curated_rows(spark):
    rows = _curated(spark).collect()
    assert len(rows) == 8  # the default dedup compares the id and keeps both SO100 copies
    by = {}
    for r in rows:
        by.setdefault(r.OrderNumber, r)
    assert by["SO100"].ProductName == "Trail Vest- S"
    assert by["SO100"][NET_COLUMN] == D("89.5")
    assert by["SO101"].OrderQuantity == 1 and by["SO101"].SalesAmount == D("1000")
    assert by["SO101"][FLAG_COLUMN] == "YES" and by["SO101"][NET_COLUMN] == D("845")
    assert by["SO102"].SalesAmount == D("15.00003") and by["SO102"].Color == "NA"
    assert by["SO102"][NET_COLUMN] == D("13.42503")
    assert by["SO103"][FLAG_COLUMN] == "YES" and by["SO103"][NET_COLUMN] is None
    assert by["SO103"].PromotionName == "NA"
    assert by["SO104"].SalesAmount == D("20") and by["SO104"][NET_COLUMN] == D("17.9")
    assert by["SO105"][FLAG_COLUMN] == "YES" and by["SO105"][NET_COLUMN] == D("5")
    assert by["SO106"].SalesAmount is None and by["SO106"][FLAG_COLUMN] == "NO"


def test_dedup_ignoring_id(spark):
    rawdf = raw.raw_layer(fixture.frame(spark))
    assert cleanse.deduplicate(rawdf).count() == 8
    deduped = cleanse.deduplicate(rawdf, ignore=["id"])
    assert deduped.count() == 7
    # Idempotent.
    assert cleanse.deduplicate(deduped, ignore=["id"]).count() == 7


def test_missing_value_profile(spark):
    repaired = cleanse.repair(raw.raw_layer(fixture.frame(spark)))
    p = cleanse.profile_missing(repaired).first().asDict()
    assert p["Color"] == 2
    for c in ["Orderdate", "PromotionName", "UnitPrice", "SalesAmount", "DiscountAmount"]:
        assert p[c] == 1, c
    for c in ["id", "OrderNumber", "ProductName", "OrderQuantity", "ListPrice", "Freight", "TaxAmount"]:
        assert p[c] == 0, c


def test_top_products_report(spark):
    rows = reports.top_products(_curated(spark)).collect()
    assert [(r.ProductName, r[NET_COLUMN], r.SalesAmount) for r in rows] == [
        ("Peak-200 Black- 38", D("845"), D("1000")),
        ("Trail Vest- S", D("184"), D("200")),
        ("Logo Cap", D("31.32503"), D("35.00003")),
        ("City Helmet- Red", None, D("80")),
    ]


def test_top_product_categories_report(spark):
    rows = reports.top_product_categories(_curated(spark)).collect()
    assert [(r.ProductName, r.Category, r[NET_COLUMN]) for r in rows] == [
        ("Peak-200 Black- 38", "Bikes", D("845")),
        ("Trail Vest- S", "Clothing", D("184")),
        ("Logo Cap", "Accessories", D("17.9")),
        ("Logo Cap", "Clothing", D("13.42503")),
        ("City Helmet- Red", "Accessories", None),
    ]


def test_top_n_tie_break_and_limit(spark):
    # Made-up totals: three products tie at rank two; ties break on the name.
    df = spark.createDataFrame(
        [("b", D("5")), ("a", D("5")), ("c", D("5")), ("z", D("9")), ("n", None)],
        f"ProductName string, {NET_COLUMN} decimal(32,6)",
    ).withColumn("SalesAmount", F.lit(D("1")).cast("decimal(29,6)"))
    rows = reports.top_products(df, n=3).collect()
    assert [r.ProductName for r in rows] == ["z", "a", "b"]
    assert [r.ProductName for r in reports.top_products(df, n=10).collect()] == ["z", "a", "b", "c", "n"]


def test_empty_input(spark):
    empty = fixture.frame(spark).limit(0)
    cur = curate.curated_layer(cleanse.cleansed_layer(raw.raw_layer(empty)))
    assert reports.top_products(cur).count() == 0
    assert cleanse.profile_missing(cur).first()["id"] == 0


def test_color_steps(spark):
    cleansed = cleanse.cleansed_layer(raw.raw_layer(fixture.frame(spark)))
    counts = {r.Color: r["count"] for r in cleanse.color_counts(cleansed).collect()}
    assert counts == {"Blue": 3, "NA": 2, "Red": 2, "Black": 1}
    split = {r.ProductName: r.size for r in cleanse.split_size(cleansed).select("ProductName", "size").collect()}
    assert split == {"Trail Vest": " S", "Peak": "200 Black", "Logo Cap": None, "City Helmet": " Red"}
    stripped = {r.ProductName for r in cleanse.strip_colors(cleansed).collect()}
    assert stripped == {"Trail VestS", "Peak-200 38", "Logo Cap", "City Helmet"}


def test_strip_colors_regex_characters_and_longest_match(spark):
    # Made-up names and colours with regex metacharacters and overlapping values.
    df = spark.createDataFrame(
        [("Bar Silver/Black (matte)- x", "Silver/Black"), ("Redwood Red+", "Red+"), ("Cap", "Red"), ("A.B", "(matte)")],
        "ProductName string, Color string",
    )
    got = [r.ProductName for r in cleanse.strip_colors(df).collect()]
    assert got == ["Bar  x", "wood ", "Cap", "A.B"]


def test_strip_by_join_matches_regex(spark):
    from orderflow.operators.textmatch import strip_values_by_join

    df = spark.createDataFrame(
        [("Bar Silver/Black (matte) x",), ("Redwood Red+",), ("Cap",), ("RedRed",), (None,)], "ProductName string"
    )
    vocab = spark.createDataFrame([("Silver/Black",), ("Silver",), ("Red",), ("Red+",), ("(matte)",)], "value string")
    got = [r.ProductName for r in strip_values_by_join(df, "ProductName", vocab).orderBy("ProductName").collect()]
    assert sorted(got, key=lambda x: (x is None, x)) == sorted(["Bar   x", "wood ", "Cap", "", None], key=lambda x: (x is None, x))
