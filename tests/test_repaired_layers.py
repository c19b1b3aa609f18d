"""Recovered values, agreed spellings, and order files sent through a topic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from orderflow import jobs
from orderflow.operators import raw
from orderflow.operators.conform import SPELLED_COLUMNS, conform_spellings
from orderflow.operators.recover import recover_missing
from orderflow.schema import ORDER_COLUMNS, RAW_SCHEMA
from tests.compare import canon


def raw_rows(spark, *rows):
    """Raw rows, made up for the test, of the named values; all others are NULL."""
    return spark.createDataFrame([(i, *(row.get(c) for c in ORDER_COLUMNS)) for i, row in enumerate(rows)], RAW_SCHEMA)


def test_amounts_are_recovered_from_the_other_two(spark):
    from decimal import Decimal as D

    cases = [  # quantity, price, sales; then what was missing, or None if it can't be told
        ((None, D("2.5"), D("10")), 4), ((None, D("3"), D("10")), None), ((None, D(0), D(0)), None), ((None, D("0.000001"), D("99999999999")), None),
        ((3, None, D("10")), D("3.333333")), ((-3, None, D("20")), D("-6.666667")), ((0, None, D("5")), None), ((64, None, D("0.000032")), D("0.000001")),
        ((3, D("1.5"), None), D("4.5")), ((3, None, None), None),
    ]
    names = ["OrderQuantity", "UnitPrice", "SalesAmount"]
    rows = raw_rows(spark, *({"OrderNumber": str(i), **dict(zip(names, given))} for i, (given, _) in enumerate(cases)))
    got = {int(r.OrderNumber): r for r in recover_missing(rows).collect()}
    for i, (given, expected) in enumerate(cases):
        missing = names[given.index(None)]
        assert got[i][missing] == expected
        assert got[i].recovered == ([missing] if expected is not None else [])


def test_shared_values_are_the_most_frequent_and_then_the_least(spark):
    rows = raw_rows(spark, *({"OrderNumber": "a", "SalesRegion": r} for r in ("West", "East", "West", "East", "North", None)), {"SalesRegion": None}, {"SalesRegion": "South"})
    got = Counter((r.OrderNumber, r.SalesRegion, tuple(r.recovered)) for r in recover_missing(rows).collect())
    assert got[("a", "East", ("SalesRegion",))] == 1 and got[("a", "East", ())] == 2 and got[(None, None, ())] == 1
    assert recover_missing(rows.limit(0)).count() == 0


def test_conformed_rows_have_the_commonest_spelling(spark, small_dir):
    before = jobs.curated_rows(spark, small_dir).drop("id")
    normal = lambda v: re.sub(r"\s+", " ", v.strip()).lower()
    agreed = {}
    source = before.collect()
    for c in SPELLED_COLUMNS:
        groups = defaultdict(Counter)
        for r in source:
            groups[normal(r[c])][r[c]] += 1
        agreed[c] = {k: min(v, key=lambda s: (-v[s], s.encode())) for k, v in groups.items()}

    def expected(r):
        number = re.fullmatch(r"(?i)so([0-9]+)", r.OrderNumber.strip())
        return r.asDict() | {c: agreed[c][normal(r[c])] for c in SPELLED_COLUMNS} | {"OrderNumber": f"SO{int(number[1])}" if number else r.OrderNumber}

    after = jobs.conformed_layer(spark, small_dir)
    assert canon(after.collect()) == canon([expected(r) for r in source])
    assert canon(conform_spellings(after).collect()) == canon(after.collect())
