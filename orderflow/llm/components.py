"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (node, component), from links (a, b) of long numbers.

    Each round takes the smallest label among the neighbours, then the label's own label, so the
    rounds grow with the logarithm of a component's diameter.  Links are combined within each task
    before they are exchanged.
    """
    both = stage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lowered = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        heads = labels.select(F.col("node").alias("lower"), F.col("component").alias("head"))
        step = lowered.join(heads, "lower").select("node", F.least("lower", "head").alias("component"), (F.least("lower", "head") < F.col("component")).alias("changed"))
        step = stage(step, "labels")
        labels = step.select("node", "component")
        if step.where("changed").isEmpty():
            return labels
