"""The stored pipeline reads its layers no more often than its outputs need."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from orderflow.operators import cleanse, curate, raw, reports
from orderflow.plans import layers
from orderflow.schema import ORDER_COLUMNS, TEXT_SCHEMA
from orderflow.sinks import count_table, replace_table
from tests import fixture


@pytest.fixture
def targets(spark, tmp_out):
    database = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_out}/catalog'")
    return layers.LayerTargets.under(tmp_out, database)


def _jobs(spark, run) -> int:
    """Number of Spark jobs that ``run`` starts."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "")
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_rows_are_counted_while_they_are_written(spark, targets):
    # One job stores the table, one writes the folder and counts.
    assert _jobs(spark, lambda: layers.run_raw_layer(fixture.frame(spark), targets)) == 2
    for rows in (fixture.frame(spark), fixture.frame(spark).where("false")):
        replace_table(rows, targets.raw_table)
        seen = []
        assert count_table(spark, targets.raw_table, lambda df: seen.extend(df.collect())) == count_table(spark, targets.raw_table) == len(seen) == rows.count()


def test_pipeline_without_rows(spark, targets):
    result = layers.run_pipeline(spark.createDataFrame([], TEXT_SCHEMA), targets)
    assert set(result.counts.values()) == {0} and len(result.counts) == 4
    assert result.category.isEmpty() and result.product.isEmpty() and result.curated.isEmpty()
    assert set(result.profile.first()) == {0} and set(ORDER_COLUMNS) < set(result.raw.columns)


def test_reports_share_one_pass_over_the_layer(spark, targets, monkeypatch):
    """Made-up rows in which a product has several categories, and NULL names, categories and amounts."""
    lines = fixture.frame(spark).withColumn("Category", F.expr("nullif(Category, 'Bikes')"))
    lines = lines.union(lines.withColumns({"ProductName": F.lit(None).cast("string"), "TaxAmount": F.lit("x")}))
    cleansed = cleanse.repair(raw.raw_layer(lines))
    given = []
    for name in ("top_products", "top_product_categories"):
        monkeypatch.setattr(reports, name, lambda df, n, report=getattr(reports, name): given.append(df) or report(df, n))
    result = layers.run_curated_layer(cleansed, targets, n=5)
    monkeypatch.undo()
    assert given[0] is given[1] and "TaxAmount" not in given[0].columns
    layer = curate.curated_layer(cleansed)
    for got, want in ((result.category, reports.top_products(layer, 5)), (result.product, reports.top_product_categories(layer, 5))):
        assert got.dtypes == want.dtypes and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
