"""The raw -> cleansed -> curated pipeline with all of its outputs.

Each layer is computed once, written to its catalog table, read back, and
every further sink (CSV folder, row count, the next layer) reads the stored
rows.  Row ids are therefore the same in the table, the CSV folder and the
next layer, and a lost executor never recomputes ids differently.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators import cleanse, curate, raw, reports
from orderflow.schema import NET_COLUMN
from orderflow.sinks import count_table, replace_table, write_csv
from orderflow.sources import scan_csv


@dataclass
class LayerTargets:
    """Where the pipeline writes.  Every location and table name is the caller's choice."""

    root: str
    raw_csv: str
    cleansed_csv: str
    curated_csv: str
    profile_csv: str
    category_csv: str
    product_csv: str
    raw_table: str = "Raw_layer_retail"
    cleansed_table: str = "Cleansed_layer_retail"
    category_table: str = "category"
    product_table: str = "product"

    @classmethod
    def under(cls, root: str, database: str | None = None) -> "LayerTargets":
        """Targets as sub-folders of ``root``; tables optionally qualified by ``database``."""
        root = root.rstrip("/")
        q = (lambda t: f"{database}.{t}") if database else (lambda t: t)
        return cls(
            root=root,
            raw_csv=f"{root}/raw_layer_retail",
            cleansed_csv=f"{root}/clean_layer_retail",
            curated_csv=f"{root}/curated_layer_retail",
            profile_csv=f"{root}/missing_value_profile",
            category_csv=f"{root}/category",
            product_csv=f"{root}/product",
            raw_table=q("Raw_layer_retail"),
            cleansed_table=q("Cleansed_layer_retail"),
            category_table=q("category"),
            product_table=q("product"),
        )


@dataclass
class RunResult:
    """Frames read back from the stored outputs, and the table row counts."""

    raw: DataFrame | None = None
    cleansed: DataFrame | None = None
    profile: DataFrame | None = None
    curated: DataFrame | None = None
    category: DataFrame | None = None
    product: DataFrame | None = None
    counts: dict[str, int] = field(default_factory=dict)


def _store(df: DataFrame, table: str, csv_path: str, single_file: bool = False) -> tuple[DataFrame, int]:
    spark = df.sparkSession
    replace_table(curate.to_stored_names(df), table)
    rows = count_table(spark, table, lambda stored: write_csv(stored, csv_path, single_file=single_file))
    return curate.from_stored_names(spark.table(table)), rows


def run_raw_layer(order_lines: DataFrame, targets: LayerTargets, result: RunResult | None = None) -> RunResult:
    """Raw layer: type the order lines, store table and CSV folder, count the table."""
    result = result or RunResult()
    layer = raw.raw_layer(order_lines)
    result.raw, result.counts[targets.raw_table] = _store(layer, targets.raw_table, targets.raw_csv)
    return result


def run_cleansed_layer(
    raw_layer: DataFrame, targets: LayerTargets, dedup_ignore=(), result: RunResult | None = None
) -> RunResult:
    """Cleansed layer from the stored raw layer, with its missing-value profile as a side output.

    The profile is observed while the layer is written (``DataFrame.observe``),
    so it costs no extra pass over the rows.
    """
    result = result or RunResult()
    spark = raw_layer.sparkSession
    repaired = cleanse.repair(raw_layer, dedup_ignore)
    observation = Observation("missing_value_profile")
    layer = repaired.observe(observation, *cleanse.missing_counts(repaired)).transform(cleanse.fill_missing_text)
    result.cleansed, result.counts[targets.cleansed_table] = _store(
        layer, targets.cleansed_table, targets.cleansed_csv
    )
    counts = observation.get
    profile_schema = T.StructType([T.StructField(c, T.LongType(), False) for c in repaired.columns])
    profile = spark.createDataFrame([tuple(int(counts[c]) for c in repaired.columns)], profile_schema)
    write_csv(profile, targets.profile_csv, single_file=True)
    result.profile = spark.read.schema(profile_schema).option("header", "true").csv(targets.profile_csv)
    return result


def run_curated_layer(
    cleansed_layer: DataFrame, targets: LayerTargets, n: int = 10, result: RunResult | None = None
) -> RunResult:
    """Curated layer and both top-n reports, stored as files and tables."""
    result = result or RunResult()
    layer = curate.curated_layer(cleansed_layer)
    write_csv(curate.to_stored_names(layer), targets.curated_csv)
    result.curated = layer
    # Both reports add up the same amounts, so the layer is read once for their finest groups.
    sums = [F.sum(c).alias(c) for c in (NET_COLUMN, "SalesAmount")]
    totals = layer.groupBy("ProductName", "Category").agg(*sums).persist()
    result.category, result.counts[targets.category_table] = _store(
        reports.top_products(totals, n), targets.category_table, targets.category_csv, single_file=True
    )
    result.product, result.counts[targets.product_table] = _store(
        reports.top_product_categories(totals, n), targets.product_table, targets.product_csv, single_file=True
    )
    totals.unpersist()
    return result


def run_pipeline(order_lines: DataFrame, targets: LayerTargets, dedup_ignore=(), n: int = 10) -> RunResult:
    """Run raw, cleansed and curated layers in order; each layer reads the previous one as stored."""
    result = run_raw_layer(order_lines, targets)
    run_cleansed_layer(result.raw, targets, dedup_ignore, result)
    run_curated_layer(result.cleansed, targets, n, result)
    return result


def read_order_lines(spark: SparkSession, path: str, format: str = "csv") -> DataFrame:
    """Read order-line input: CSV with a header (all text) or a columnar table of text columns."""
    if format == "csv":
        return scan_csv(spark, path)
    return spark.read.format(format).load(path)
