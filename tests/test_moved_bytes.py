"""Jobs over many order lines move and store no more than they need."""

from __future__ import annotations

import os
from orderflow.schema import ORDER_COLUMNS
from orderflow.sinks import write_csv
from orderflow.sources import scan_csv


def _lines(spark, *names):
    """Order lines made up for the test: a product name, all other fields NULL or the same."""
    rows = [(f"f{i % 2}", "SO1", name, *[None] * (len(ORDER_COLUMNS) - 2)) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["file_name", *ORDER_COLUMNS]))


def _exchanges(df):
    """The shuffles of the plan of ``df``, one line each, before it runs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_csv_folders_are_compressed_and_read_back_alike(spark, tmp_out):
    df = spark.createDataFrame([(f"a \"b\", c\n{i % 7}", "x" * 50) for i in range(2000)], "p string, q string").coalesce(1)
    for how, options in {"plain": {"compression": "none"}, "usual": {}}.items():
        write_csv(df, f"{tmp_out}/{how}", **options)
    size = lambda how: sum(os.path.getsize(f"{tmp_out}/{how}/{f}") for f in os.listdir(f"{tmp_out}/{how}"))
    assert size("usual") * 5 < size("plain")
    back = scan_csv(spark, f"{tmp_out}/usual", multiLine="true", lineSep="\n")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_folders_are_smaller_than_with_fast_compression(spark, tmp_out):
    words = "split('Seasonal Clearance,No Discount,Loyalty Reward,Floor Pump,Fender Set,Clothing,Accessories,Southeast', ',')"
    fields = ["1000 + id div 3", f"{words}[id * id % 8]", f"{words}[id * 7 % 11 % 8]", f"{words}[id * id * id % 13 % 8]", "id * 31 % 1009", "concat_ws('/', id div 90 % 12 + 1, id div 3 % 28 + 1, 2012)"]
    lines = spark.range(5000).selectExpr(*(f"{field} AS c{i}" for i, field in enumerate(fields))).coalesce(1)
    for how, options in {"fast": {"zlib.compress.level": "BEST_SPEED"}, "usual": {}}.items():
        write_csv(lines, f"{tmp_out}/{how}", **options)
    size = lambda how: sum(os.path.getsize(f"{tmp_out}/{how}/{f}") for f in os.listdir(f"{tmp_out}/{how}") if f.endswith(".gz"))
    assert size("usual") * 1.1 < size("fast")
