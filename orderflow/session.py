"""Session-level helpers: the shared scratch folder and staged (materialised) frames."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  It
    is only filled in here when it is unset and the session runs in local
    mode, where a folder on the one machine is shared by construction.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage reachable by all executors"
            )
        root = tempfile.mkdtemp(prefix="orderflow-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique location under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = "/".join([root, "orderflow", *parts, uuid.uuid4().hex])
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: later actions read the stored rows instead of
    recomputing them, so non-deterministic columns (row ids, ordinals) keep
    their values and a lost executor only costs re-reading files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def target_partitions(df: DataFrame, scan_splits: bool = False) -> int:
    """Number of partitions for a user-sized shuffle (range partitioning) of ``df``.

    ``spark.sql.shuffle.partitions``, which a cluster sizes for its data;
    adaptive execution merges neighbouring ranges that come out small.  With
    ``scan_splits``, at least as many as the frame's input splits, which
    ``spark.sql.files.maxPartitionBytes`` makes grow with the files read.
    Use it only on frames that read files without a shuffle: to count the
    partitions of a frame with a shuffle, Spark would run that shuffle first.
    """
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(base, df.rdd.getNumPartitions()) if scan_splits else base
