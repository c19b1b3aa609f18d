"""Physical plans: JVM-only expressions, pruned scans, partial aggregation, no single-task windows."""

from __future__ import annotations

import contextlib
import io

import pytest

from orderflow import jobs

REPORTS = [
    "top_products",
    "top_product_categories",
    "net_sales_by_category",
    "top_subcategories",
    "top_products_per_category",
    "top_products_per_region",
    "net_sales_by_region",
    "sales_by_promotion",
    "discount_flag_summary",
    "monthly_net_sales",
    "net_sales_rollup",
    "order_totals",
    "largest_orders",
    "distinct_products_by_region",
    "product_first_last_order",
    "running_net_sales_by_region",
    "color_share_by_category",
    "product_category_conflicts",
    "ship_delay_by_region",
    "stale_sales_amounts",
    "deduplicate_order_lines",
    "quantity_anomalies",
    "invalid_dates_by_file",
    "late_arriving_rows",
    "duplicate_lines_report",
    "order_number_collisions",
    "product_name_variants",
    "approx_distinct_products_by_region",
    "approx_unit_price_quantiles",
    "approx_heavy_hitter_products",
    "file_line_stats",
    "late_message_report",
    "net_sales_region_category_pivot",
    "net_sales_year_over_year",
]


GLOBAL_TOTALS = {"approx_heavy_hitter_products"}


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_on_the_jvm(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, node
    if name in GLOBAL_TOTALS:
        # What is gathered is one bounded summary per task, never the rows themselves.
        assert "partial_approx_top_k" in text
    else:
        assert "SinglePartition" not in text


def test_top_products_plan(spark, small_dir):
    text = plan(jobs.top_products(spark, small_dir))
    assert "partial_sum" in text
    assert "TakeOrderedAndProject" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("Color" not in r and "Subcategory" not in r and "Shipdate" not in r for r in read)


def test_per_group_top_n_limits_before_shuffle(spark, small_dir):
    text = plan(jobs.top_products_per_category(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_ordinal_uses_no_window(spark, small_dir):
    text = plan(jobs.add_ordinal(spark, small_dir))
    assert "Window" not in text and "SinglePartition" not in text


def test_pareto_has_no_single_partition_window(spark, small_dir):
    text = plan(jobs.pareto_products(spark, small_dir))
    assert "SinglePartition" not in text


def test_filters_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    df = jobs.order_lines(spark, small_dir).where(F.col("file_name") == "x").select("OrderNumber")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,x)]" in text
