"""Export files against the rows loaded from them, and files loaded again."""

from __future__ import annotations

import csv
from collections import Counter, defaultdict

import pytest

from orderflow import jobs
from orderflow.operators import raw
from orderflow.schema import ORDER_COLUMNS
from orderflow.sinks import replace_parts


def parsed(spark, folder):
    """Per file: the 17 fields of each good line, and the number of malformed lines, by Python's csv reader."""
    files = defaultdict(dict)
    for r in spark.read.parquet(f"{folder}/export_file_lines.parquet").collect():
        files[r.file_name][r.line_no] = r.value.removesuffix("\r")
    good, bad = defaultdict(list), Counter()
    for name, lines in files.items():
        sep = "\t" if name.endswith(".tsv") else ","
        header = [h.strip() for h in lines[1].removeprefix("﻿").split(sep)] if 1 in lines else None
        for number, line in lines.items():
            if number == 1 or not line.strip():
                continue
            try:
                (fields,) = csv.reader([line], delimiter=sep, strict=True)
            except (csv.Error, ValueError):
                fields = []
            if line.startswith("#") or not header or len(fields) != len(header):
                bad[name] += 1
            else:
                row = dict(zip(header, fields))
                good[name].append(tuple(row.get(c) or None for c in ORDER_COLUMNS))
    return good, bad


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_reconciliation(spark, request, data):
    folder = request.getfixturevalue(data)
    good, bad = parsed(spark, folder)
    loaded = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/order_lines.parquet").select("file_name", *ORDER_COLUMNS).collect():
        loaded[r[0]].append(tuple(r)[1:])
    want = {}
    for name in {*good, *bad, *loaded}:
        matched = (Counter(good[name]) & Counter(loaded[name])).total()
        a, b = len(good[name]), len(loaded[name])
        want[name] = (a, bad[name], b, matched, a - matched, b - matched)
    got = jobs.order_file_reconciliation(spark, folder)
    assert got.columns == ["file_name", "data_lines", "malformed_lines", "loaded_rows", "matched", "not_loaded", "not_in_file"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


def test_parts_are_replaced_by_value(spark, tmp_out):
    """A second run leaves the same rows, and values may be empty, odd or unlike anything a path can hold."""
    rows = lambda *r: spark.createDataFrame(list(r), "name string, n int")
    stored = lambda: sorted((r.name, r.n) for r in spark.read.parquet(f"{tmp_out}/t").collect())
    replace_parts(rows(("", 1), ("a/b=%", 2), ("2012", 3), ("2012", 3), ("x" * 300, 4)), f"{tmp_out}/t", "name")
    for _ in range(2):
        replace_parts(rows(("2012", 5), ("02012", 6)), f"{tmp_out}/t", "name")
        assert stored() == [("", 1), ("02012", 6), ("2012", 5), ("a/b=%", 2), ("x" * 300, 4)]
