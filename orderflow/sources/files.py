"""File scans.

CSV exports are read with their header and every column as text; typing is
left to :mod:`orderflow.operators.raw`, which binds by name and never relies
on the reader's lenient casts.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.session import stage


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` (a file or a folder) stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: CSV as others write it: a quote inside a value is doubled.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}

#: The CSV folders of this library, whose values may hold line breaks.  One task reads a whole file, so the
#: writer bounds the rows of each.
STORED_CSV_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "lineSep": "\n"}


def scan_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Scan a CSV file or folder with a header; every column is a string.

    Quotes are ``"`` and a doubled ``""`` inside a quoted field stands for one.
    """
    opts = {**CSV_OPTIONS, "inferSchema": "false", **{k: str(v) for k, v in options.items()}}
    return spark.read.options(**opts).csv(path)


def _files_by_header(spark: SparkSession, path: str) -> tuple[dict[str, list[str]], list[str]]:
    """The files under ``path`` by their first line, and the columns that folder names give."""
    lines = spark.read.text(path)
    start = lines.where("_metadata.file_block_start = 0").select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("nth"))
    first = start.groupBy("file").agg(F.min_by("value", "nth").alias("header"))
    found: dict[str, list[str]] = {}
    for row in first.orderBy("file").collect():
        found.setdefault(row["header"].rstrip("\r"), []).append(unquote(row["file"]))
    return found, lines.columns[1:]


def _common_type(types: set[T.DataType]) -> T.DataType:
    """The type that holds values of all ``types``: their own if they agree, a number for numbers, or else text."""
    if len(types) == 1:
        return next(iter(types))
    whole = all(isinstance(t, T.IntegralType) for t in types)
    return T.LongType() if whole else T.DoubleType() if all(isinstance(t, T.NumericType) for t in types) else T.StringType()


def scan_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0, **options) -> DataFrame:
    """Scan CSV letting the reader infer each column's type from the data.

    Files may differ in their headers: columns are bound by name, and are NULL
    where a file lacks them.  A header with tabs and no commas marks a
    tab-separated file.  Files with the same header are scanned together.

    Finding the headers and inferring the types cost a pass over the input
    each (the latter over ``sampling_ratio`` of it); prefer :func:`scan_csv`
    plus explicit typing for production loads.
    """
    layouts, folder_columns = _files_by_header(spark, path)
    if not layouts:
        return spark.read.options(**CSV_OPTIONS).schema(T.StructType()).csv(path)
    base = {"basePath": path} if folder_columns else {}
    scans, types = [], {}
    for header, files in layouts.items():
        sep = {"sep": "\t"} if "\t" in header and "," not in header else {}
        opts = {**CSV_OPTIONS, **sep, **base, **{k: str(v) for k, v in options.items()}}
        inferred = spark.read.options(**opts, inferSchema="true", samplingRatio=str(sampling_ratio)).csv(files)
        fields = [f for f in inferred.schema if f.name not in folder_columns]
        scans.append((opts, files, [f.name for f in fields]))
        for f in fields:
            types.setdefault(f.name, set()).add(f.dataType)
    schema = lambda names: T.StructType([T.StructField(n, _common_type(types[n])) for n in names])
    read = [spark.read.options(**opts).schema(schema(names)).csv(files) for opts, files, names in scans]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), read)


def scan_lines(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Scan text files, one ``value`` row per line, as a batch or a stream."""
    reader = spark.readStream if streaming else spark.read
    return reader.options(**options).text(path)


def number_lines(spark: SparkSession, path: str, keep: Iterable[str] = ()) -> DataFrame:
    """Scan text files as lines numbered from 1 within their file: file_path, ``keep``, line_no and value.

    Only a line feed ends a line, and a byte-order mark at the start of a file is dropped.  ``keep`` names text
    columns that folder names give (``file_name=...``).  Files are read in as many parts as the reader likes: the
    lines before each part are counted, and only these counts are sorted.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("value", *keep)])
    lines = spark.read.schema(schema).option("lineSep", "\n").text(path)
    part = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("part")]
    # Stored, so that the parts and the numbers within them stay as they are.
    read = stage(lines.select(*keep, *part, F.monotonically_increasing_id().alias("nth"), "value"), "lines")
    parts = read.groupBy("file_path", "part").agg(F.min("nth").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset = (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("offset")
    numbered = read.join(parts.select("file_path", "part", offset), ["file_path", "part"])
    return numbered.select("file_path", *keep, (F.col("nth") + F.col("offset")).alias("line_no"), "value")


def scan_datasets(spark: SparkSession, root_uri: str, schemas: dict[str, T.StructType | None]) -> dict[str, DataFrame]:
    """Scan CSV datasets of this library, stored as sibling folders under one root (any Hadoop URI), by name.

    A dataset without a schema is read as text.
    """
    root = root_uri.rstrip("/")
    reader = lambda schema: spark.read.schema(schema) if schema else spark.read
    return {name: reader(schema).options(**STORED_CSV_OPTIONS).csv(f"{root}/{name}") for name, schema in schemas.items()}
