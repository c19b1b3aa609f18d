"""Properties of the layers and reports: the text fill is idempotent, and reports do not depend on how the input is partitioned."""

from __future__ import annotations

from collections import Counter

import pytest

from orderflow.operators import cleanse, curate, raw, reports
from tests.compare import canon

REPORTS = [
    lambda c: reports.top_products(c),
    lambda c: reports.top_product_categories(c),
    lambda c: reports.net_sales_by_region(c),
    lambda c: reports.monthly_net_sales(c),
    lambda c: reports.net_sales_rollup(c),
    lambda c: reports.top_products_per_category(c),
    lambda c: reports.pareto_products(c),
    lambda c: reports.net_sales_pivot(c),
    lambda c: reports.net_sales_year_over_year(c),
]


def _order_lines(spark, folder):
    return spark.read.parquet(f"{folder}/order_lines.parquet")


def _curated(order_lines):
    return curate.curated_layer(cleanse.cleansed_layer(raw.raw_layer(order_lines)))


def test_fill_is_idempotent(spark, odd_dir):
    repaired = cleanse.repair(raw.raw_layer(_order_lines(spark, odd_dir)))
    once = cleanse.fill_missing_text(repaired)
    twice = cleanse.fill_missing_text(once)
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())


@pytest.mark.parametrize("index", range(len(REPORTS)))
def test_report_ignores_input_partitioning(spark, odd_dir, index):
    report = REPORTS[index]
    lines = _order_lines(spark, odd_dir)
    a = report(_curated(lines))
    b = report(_curated(lines.repartition(7)))
    assert a.columns == b.columns
    assert canon(a.collect()) == canon(b.collect())
