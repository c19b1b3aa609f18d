"""Writers for the pipeline's outputs.

All writers replace their target (save mode ``overwrite``) so a rerun leaves
the same rows.  CSV folders are written in parallel, one part file per task;
only small reports are collapsed to a single file on request.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_csv(df: DataFrame, path: str, single_file: bool = False, **options) -> None:
    """Replace the folder ``path`` with ``df`` as CSV with a header.

    Values are written as they are (no trimming of surrounding spaces) and a
    quote inside a value is doubled.  The part files are compressed with gzip,
    which CSV readers undo by themselves; ``compression="none"`` leaves them
    plain.  ``single_file`` collapses the output to one plain part file; use
    it only for bounded results such as top-n reports, since it funnels every
    row through one task.
    """
    opts = {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "1000000",
        "compression": "none" if single_file else "gzip",
    }
    opts.update({k: str(v) for k, v in options.items()})
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**opts).csv(path)


def replace_table(df: DataFrame, name: str, **options) -> None:
    """Replace catalog table ``name`` with the rows of ``df`` (Parquet by default)."""
    df.write.mode("overwrite").options(**options).saveAsTable(name)


def replace_parts(df: DataFrame, path: str, by: str) -> None:
    """Replace, in the Parquet folder ``path``, the rows of every ``by`` value that ``df`` has; others stay untouched.

    Rows lie in a sub-folder for each value, named by its digest: values may be empty, long or unfit for a path.
    A run that fails leaves the stored rows as they were, and a second run leaves the same rows as one.
    """
    parts = df.withColumn(f"{by}_digest", F.md5(by))
    # Rebalancing brings a value's rows together and splits the largest, so that files are neither many nor huge.
    writer = parts.hint("rebalance", f"{by}_digest").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(f"{by}_digest").parquet(path)


def count_table(spark: SparkSession, name: str, write: Callable[[DataFrame], None] | None = None) -> int:
    """Row count of a catalog table, read from the table as stored.

    ``write``, which must write the rows it is given once and whole, gets the stored rows; they are counted on
    their way, so that the table is not read again.
    """
    stored = spark.table(name)
    if write is None:
        return stored.count()
    seen = Observation()
    write(stored.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]


FILE_FORMATS = {"parquet", "orc", "csv", "json", "avro"}


def _target_options(table: str, options: dict, fmt: str) -> dict:
    opts = {k: str(v) for k, v in options.items()}
    if fmt in FILE_FORMATS:
        # ``path`` names the warehouse root, one folder per table.
        opts["path"] = f"{opts.pop('path').rstrip('/')}/{table}"
    else:
        opts["dbtable"] = table
    return opts


def write_warehouse(df: DataFrame, table: str, options: dict, format: str = "jdbc") -> None:
    """Replace ``table`` in an external warehouse through a connector.

    Connection options (URL, user, secrets) come from the caller; nothing is
    built into the code.  With a file format, ``options['path']`` is the root
    folder holding one sub-folder per table.
    """
    df.write.format(format).options(**_target_options(table, options, format)).mode("overwrite").save()


def read_warehouse(spark: SparkSession, table: str, options: dict, format: str = "jdbc") -> DataFrame:
    """Read back a warehouse table written by :func:`write_warehouse`."""
    return spark.read.format(format).options(**_target_options(table, options, format)).load()


def publish_messages(
    df: DataFrame,
    options: dict,
    format: str = "kafka",
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Publish the ``value`` column of ``df`` as unkeyed messages, with its ``headers`` if it has that column.

    A batch frame is written once.  A streaming frame is started with a
    checkpoint, so a restarted run resumes after the last committed batch
    (at-least-once for brokers, exactly-once for file sinks); the started
    query is returned.
    """
    payload = df.select("value", *(c for c in df.columns if c == "headers"))
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint location")
        writer = payload.writeStream.format(format).options(**options).option("checkpointLocation", checkpoint)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()
    payload.write.format(format).options(**options).mode("append").save()
    return None
