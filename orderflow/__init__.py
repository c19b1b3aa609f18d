"""orderflow: a Spark-native pipeline for retail sales order lines.

The package takes raw order-line exports through three layers (raw, cleansed,
curated), produces sales reports over the curated rows, amplifies order files
for volume tests, decodes and publishes order-line messages, and runs the
same work incrementally with Structured Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's public DataFrame API, so Catalyst plans, prunes and pushes down the
whole chain.  I/O (files, catalog tables, warehouses, topics) sits at the
edges in :mod:`orderflow.sources` and :mod:`orderflow.sinks`, and the
end-to-end jobs live in :mod:`orderflow.plans`.
"""

__all__ = ["schema"]
