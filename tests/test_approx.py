"""Estimates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.operators import approx, reports


def test_distinct_estimates_within_five_percent(spark, mid_dir):
    cur = jobs.curated_rows(spark, mid_dir)
    exact = {r.SalesRegion: r for r in reports.distinct_products_by_region(cur).collect()}
    est = {r.SalesRegion: r for r in approx.approx_distinct_products_by_region(cur).collect()}
    assert set(exact) == set(est)
    for k, e in exact.items():
        for c in ("products", "orders"):
            want, got = getattr(e, c), getattr(est[k], c)
            if want <= 100:
                assert got == want, (k, c, got, want)
            assert abs(got - want) <= 0.05 * want, (k, c, got, want)


def test_orders_by_month_estimate(spark, mid_dir):
    cur = jobs.curated_rows(spark, mid_dir)
    exact = {(r.year, r.month): r for r in reports.monthly_net_sales(cur).collect()}
    est = {(r.year, r.month): r for r in approx.approx_distinct_orders_by_month(cur).collect()}
    assert set(exact) == set(est)
    for k, e in exact.items():
        assert est[k].lines == e.lines
        assert abs(est[k].orders - e.orders) <= 0.05 * e.orders


def test_quantiles_within_rank_bound(spark, mid_dir):
    cl = jobs.cleansed_rows(spark, mid_dir).where(F.col("UnitPrice").isNotNull())
    values = {}
    for r in cl.select("Category", "UnitPrice").collect():
        values.setdefault(r.Category, []).append(r.UnitPrice)
    for r in approx.approx_unit_price_quantiles(jobs.cleansed_rows(spark, mid_dir)).collect():
        vs = sorted(values[r.Category])
        n = len(vs)
        assert r.rows == n
        tol = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = vs.index(got) + 1
            hi = n - vs[::-1].index(got)
            assert lo - tol <= target <= hi + tol, (r.Category, q, got, lo, hi, target)


def test_heavy_hitters_bounds(spark, mid_dir):
    lines = jobs.order_lines(spark, mid_dir)
    exact = {r.ProductName: r["count"] for r in lines.where(F.col("ProductName").isNotNull()).groupBy("ProductName").count().collect()}
    n = sum(exact.values())
    got = {r.ProductName: r.lines for r in approx.approx_heavy_hitter_products(lines).collect()}
    for p, c in exact.items():
        if c >= 0.011 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n


def test_sample_is_reproducible_and_sized(spark, mid_dir):
    rawdf = jobs.raw_rows(spark, mid_dir).cache()
    n = rawdf.count()
    a = approx.sample_rows(rawdf, 0.01, seed=3)
    b = approx.sample_rows(rawdf.repartition(5), 0.01, seed=3)
    ids_a = sorted(r.id for r in a.select("id").collect())
    assert ids_a == sorted(r.id for r in b.select("id").collect())
    assert len(ids_a) == len(set(ids_a))
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(len(ids_a) - 0.01 * n) <= 5 * sd
    rawdf.unpersist()
