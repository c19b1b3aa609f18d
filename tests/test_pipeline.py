"""The stored pipeline: sinks, rerun behaviour, shared ids and the warehouse export."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.operators import curate
from orderflow.plans.layers import LayerTargets, read_order_lines, run_pipeline
from orderflow.plans.warehouse import export_layers, read_stored_datasets
from orderflow.schema import NET_COLUMN
from orderflow.sinks import write_csv
from orderflow.sources import scan_csv, scan_datasets
from tests import fixture


def _targets(spark, root):
    db = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/catalog'")
    return LayerTargets.under(root, db)


def test_pipeline_from_csv_twice(spark, tmp_out):
    src = os.path.join(tmp_out, "input")
    write_csv(fixture.frame(spark), src, single_file=True)
    targets = _targets(spark, tmp_out)
    for _ in range(2):
        result = run_pipeline(read_order_lines(spark, src), targets)
        assert result.counts == {
            targets.raw_table: 8,
            targets.cleansed_table: 8,
            targets.category_table: 4,
            targets.product_table: 5,
        }
    # Every CSV folder holds the same rows as its table, ids included.
    raw_csv = scan_csv(spark, targets.raw_csv)
    raw_tab = spark.table(targets.raw_table)
    assert sorted(r.id for r in raw_csv.select(F.col("id").cast("long")).collect()) == sorted(
        r.id for r in raw_tab.select("id").collect()
    )
    cleansed_ids = {r.id for r in spark.table(targets.cleansed_table).select("id").collect()}
    assert cleansed_ids == {r.id for r in raw_tab.select("id").collect()}
    report = scan_csv(spark, targets.category_csv)
    assert report.columns == ["ProductName", "salesamt-pstded", "SalesAmount"]
    assert report.count() == 4
    assert len([f for f in os.listdir(targets.category_csv) if f.endswith(".csv")]) == 1
    curated = scan_csv(spark, targets.curated_csv)
    assert curated.columns[-2:] == ["DiscountAmount_Y/N", "salesamt-pstded"]
    profile = result.profile.first()
    assert profile["Color"] == 2 and profile["OrderQuantity"] == 0


def test_stored_names_round_trip(spark):
    df = curate.curated_layer(jobs.cleansed_rows(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    stored = curate.to_stored_names(df)
    assert "salesamt-pstded" in stored.columns and NET_COLUMN not in stored.columns
    assert curate.from_stored_names(stored).columns == df.columns


def test_warehouse_export_replaces_tables(spark, tmp_out):
    src = os.path.join(tmp_out, "input")
    write_csv(fixture.frame(spark), src)
    targets = _targets(spark, tmp_out)
    run_pipeline(read_order_lines(spark, src), targets)
    frames = read_stored_datasets(spark, targets)
    options = {"path": os.path.join(tmp_out, "warehouse")}
    for _ in range(2):
        out = {r.target_table: r.row_count for r in export_layers(frames, options, format="parquet").collect()}
        assert out == {"Raw_layer_retail": 8, "clean_layer_retail": 8, "curated_layer_retail": 8, "category": 4, "product": 5}
    stored = spark.read.parquet(os.path.join(tmp_out, "warehouse", "category"))
    assert stored.schema == frames["category"].schema


def test_scan_datasets(spark, tmp_out):
    for name in ("a", "b"):
        write_csv(fixture.frame(spark), os.path.join(tmp_out, name))
    frames = scan_datasets(spark, "file://" + tmp_out, dict.fromkeys(["a", "b"]))
    assert {k: v.count() for k, v in frames.items()} == {"a": 8, "b": 8}
    assert frames["a"].filter(F.col("ProductName") == "Trail Vest, S").count() == 3


def test_order_flow_run_job(spark, small_dir):
    from orderflow.statements import EXPECTED_SQL
    from tests.compare import assert_same

    assert_same(jobs.order_flow_run(spark, small_dir), small_dir, EXPECTED_SQL["order_flow_run"])


def test_layer_jobs_keep_every_row(spark, small_dir):
    from orderflow.operators.raw import RAW_LAYER_SQL
    from orderflow.statements import layered
    from tests.compare import assert_same

    assert_same(jobs.raw_layer(spark, small_dir), small_dir, RAW_LAYER_SQL, drop=("id",))
    assert_same(jobs.curated_layer(spark, small_dir), small_dir, layered("SELECT * FROM curated"), drop=("id",))


def test_csv_round_trip_keeps_text(spark, tmp_out):
    # Made-up values with spaces, quotes and commas; an empty string reads back as NULL, the CSV convention.
    rows = [(" a ", 'say "hi", ok'), ("", None), ("x", "  ")]
    df = spark.createDataFrame(rows, "a string, b string")
    path = os.path.join(tmp_out, "rt")
    write_csv(df, path)
    write_csv(df, path)
    back = scan_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        [(" a ", 'say "hi", ok'), (None, None), ("x", "  ")], key=repr
    )


def test_cleansed_layer_job_matches_statement(spark, small_dir):
    from orderflow.statements import layered
    from tests.compare import assert_same

    assert_same(jobs.cleansed_layer(spark, small_dir), small_dir, layered("SELECT * FROM cleansed"), drop=("id",))


def test_cli_fails_with_status_one_and_writes_nothing_later(spark, tmp_out):
    from orderflow.plans import cli

    missing = os.path.join(tmp_out, "no-such-input")
    out = os.path.join(tmp_out, "layers")
    assert cli.main(["pipeline", "--input", missing, "--output", out]) == 1
    assert not os.path.exists(os.path.join(out, "clean_layer_retail"))


def test_cli_runs_pipeline(spark, tmp_out):
    from orderflow.plans import cli

    src = os.path.join(tmp_out, "input")
    write_csv(fixture.frame(spark), src)
    db = f"cli_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_out}/catalog'")
    out = os.path.join(tmp_out, "layers")
    assert cli.main(["pipeline", "--input", src, "--output", out, "--database", db]) == 0
    assert spark.table(f"{db}.category").count() == 4
