"""Order-line messages: encoding lines as JSON arrays, decoding them back, and topic health reports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.functions.csvline import csv_split
from orderflow.schema import ORDER_COLUMNS


def encode_messages(lines: DataFrame, sep: str = "\t", column: str = "value") -> DataFrame:
    """Replace ``column`` by a JSON array of strings: the line split at every ``sep``.

    No quote handling and no trimming (a trailing carriage return stays in the
    last string); an empty line gives ``[]``.
    """
    c = F.col(column)
    parts = F.split(c, re.escape(sep), -1)
    arr = F.when(c == "", F.array().cast("array<string>")).otherwise(parts)
    return lines.withColumn(column, F.to_json(arr))


#: What a message's headers tell about the line it carries.
LINE_KEY = ["file_name", "line_no"]
MESSAGE_SCHEMA = "value string, headers array<struct<key: string, value: binary>>"


def with_line_headers(lines: DataFrame) -> DataFrame:
    """Add message ``headers`` that name each line by its file and number."""
    header = lambda c: F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
    return lines.withColumn("headers", F.array(*map(header, LINE_KEY)))


def decode_lines(messages: DataFrame, sep: str = "\t") -> DataFrame:
    """The lines that :func:`encode_messages` split at ``sep``, whole again: file_name, line_no, value.

    One row for each message, so a line that was delivered twice comes twice.
    """
    header = lambda c: F.get(F.filter("headers", lambda h: h["key"] == c), 0)["value"].cast("string")
    line = F.array_join(F.from_json("value", "array<string>"), sep)
    return messages.select(header("file_name").alias("file_name"), header("line_no").cast("long").alias("line_no"), line.alias("value"))


def delivered_once(lines: DataFrame) -> DataFrame:
    """Each line once, however often it was delivered; equal lines at different places all stay."""
    return lines.groupBy(*LINE_KEY).agg(F.min("value").alias("value"))


def tag_messages(messages: DataFrame) -> DataFrame:
    """Add ``_fields`` (the 17 decoded fields, or NULL) and ``reason`` (NULL for a good message).

    Built in small steps that refer to earlier steps by column name, so each
    expensive parse (JSON, CSV tokenising) runs once per message.
    """
    value = F.col("value")
    step = messages.withColumns(
        {
            "_is_str_array": F.schema_of_variant(F.try_parse_json(value)).isin("ARRAY<STRING>", "ARRAY<VOID>"),
            "_arr": F.from_json(value, "array<string>"),
        }
    )
    whole = F.coalesce(~F.exists("_arr", lambda x: x.isNull()), F.lit(True))
    step = step.withColumn("_is_str_array", F.col("_is_str_array") & whole)
    step = step.withColumn("_n", F.when(F.col("_is_str_array"), F.size("_arr")))
    step = step.withColumn("_line", F.when(F.col("_n") == 1, F.element_at("_arr", 1)))
    step = step.withColumn("_one", csv_split(F.col("_line"), ","))
    step = step.withColumn(
        "_fields",
        F.when(F.col("_n") == 1, F.col("_one")).when(
            F.col("_n") == len(ORDER_COLUMNS), F.transform("_arr", lambda x: F.nullif(x, F.lit("")))
        ),
    )
    reason = (
        F.when(value.isNull(), F.lit("null value"))
        .when(F.col("_arr").isNull(), F.lit("invalid json"))
        .when(~F.col("_is_str_array"), F.lit("not an array of strings"))
        .when(F.col("_n") == 0, F.lit("empty"))
        .when((F.col("_n") == 1) & F.col("_one").isNull(), F.lit("malformed csv line"))
        .when(F.col("_fields").isNull() | (F.size("_fields") != len(ORDER_COLUMNS)), F.lit("wrong field count"))
        .when(F.element_at("_fields", 1) == "OrderNumber", F.lit("header"))
    )
    return step.withColumn("reason", reason).drop("_is_str_array", "_arr", "_n", "_line", "_one")


def decode_messages(messages: DataFrame, keep_value: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decode message values into the 17 order-line fields.

    Returns (decoded rows with topic, kafka_partition, msg_offset, ts and the
    fields, plus the raw value when ``keep_value``; quarantined messages with
    their coordinates, value and reason).  Empty arrays and header lines are
    dropped, not quarantined.  A frame already tagged by :func:`tag_messages`
    (for instance a stored copy, so both outputs share one decoding pass) is
    split as it is.
    """
    tagged = tag_messages(messages) if "reason" not in messages.columns else messages
    decoded = tagged.where(F.col("reason").isNull()).select(
        "topic", "kafka_partition", "msg_offset", "ts",
        *[F.col("_fields")[i].alias(c) for i, c in enumerate(ORDER_COLUMNS)],
        *(["value"] if keep_value else []),
    )
    quarantine = tagged.where(~F.col("reason").isin("empty", "header") & F.col("reason").isNotNull()).select(
        "topic", "kafka_partition", "msg_offset", "ts", "value", "reason"
    )
    return decoded, quarantine


def late_message_report(messages: DataFrame, lag: str = "1 hour", block: int = 1 << 16) -> DataFrame:
    """Messages whose ts lies more than ``lag`` behind the greatest ts of earlier offsets of their partition.

    The running maximum is split into offset blocks: a window within each
    (topic, partition, block) plus the maximum of all earlier blocks, taken
    from a small per-block aggregate.  No task ever holds a whole partition.
    """
    keyed = messages.select("topic", "kafka_partition", "msg_offset", "ts").withColumn(
        "_block", F.floor(F.col("msg_offset") / block)
    )
    per_block = keyed.groupBy("topic", "kafka_partition", "_block").agg(F.max("ts").alias("_block_max"))
    earlier = Window.partitionBy("topic", "kafka_partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = per_block.withColumn("_before", F.max("_block_max").over(earlier)).drop("_block_max")
    within = Window.partitionBy("topic", "kafka_partition", "_block").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = keyed.withColumn("_local", F.max("ts").over(within)).join(
        prefix, ["topic", "kafka_partition", "_block"], "left"
    )
    prior = F.greatest(F.col("_local"), F.col("_before"))
    out = rows.withColumn("prior_max_ts", prior).where(
        F.col("prior_max_ts") - F.col("ts") > F.expr(f"INTERVAL {lag}")
    )
    lag_seconds = F.floor(
        (F.unix_micros(F.col("prior_max_ts")) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000)
    ).cast("bigint")
    return out.select(
        "topic", "kafka_partition", "msg_offset", "ts", "prior_max_ts", lag_seconds.alias("lag_seconds")
    )


def message_counts_by_window(messages: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Messages, NULL values and UTF-8 payload bytes per topic and ``width`` window of ts.

    Works on a batch or a streaming frame alike.
    """
    w = F.window("ts", width)
    agg = messages.groupBy("topic", w.alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("payload_bytes"),
    )
    return agg.select("topic", F.col("w.start").alias("window_start"), "messages", "null_values", "payload_bytes")


def mark_redeliveries(decoded: DataFrame, within: str = "15 minutes") -> DataFrame:
    """Add ``redelivery``: another message with the identical value came earlier by at most ``within``.

    Earlier means smaller (ts, kafka_partition, msg_offset), on any topic.
    Messages are grouped by value and by ``within``-wide buckets of ts: every
    message but the first of its bucket has an earlier copy less than
    ``within`` before it, and the first one only needs the latest copy of the
    previous bucket.  Both come from aggregates (combined map-side), so a
    value repeated very often is never gathered into one task or one window.
    """
    width = F.expr(f"INTERVAL {within}")
    micros = F.unix_micros(F.timestamp_seconds(F.lit(0)) + width)
    order = F.struct("ts", "kafka_partition", "msg_offset", "topic")
    keyed = decoded.withColumn("_b", F.floor(F.unix_micros("ts") / micros))
    buckets = keyed.groupBy("value", "_b").agg(F.min(order).alias("_first"), F.max("ts").alias("_last_ts"))
    previous = buckets.select("value", (F.col("_b") + 1).alias("_b"), F.col("_last_ts").alias("_prev_last"))
    firsts = buckets.join(previous, ["value", "_b"], "left").select(
        "value",
        "_b",
        "_first",
        F.coalesce(F.col("_first.ts") - F.col("_prev_last") <= width, F.lit(False)).alias("_first_redelivered"),
    )
    marked = keyed.join(firsts, ["value", "_b"])
    is_first = order == F.col("_first")
    return marked.withColumn(
        "redelivery", F.when(is_first, F.col("_first_redelivered")).otherwise(F.lit(True))
    ).drop("_b", "_first", "_first_redelivered")


# The same reports in DuckDB SQL over the ``order_messages`` view.
LATE_MESSAGE_REPORT_SQL = """
SELECT topic, kafka_partition, msg_offset, ts, prior_max_ts,
       floor((epoch_us(prior_max_ts) - epoch_us(ts)) / 1000000)::BIGINT AS lag_seconds
FROM (SELECT topic, kafka_partition, msg_offset, ts,
             max(ts) OVER (PARTITION BY topic, kafka_partition ORDER BY msg_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
      FROM order_messages)
WHERE prior_max_ts - ts > INTERVAL 1 HOUR"""

MESSAGE_COUNTS_BY_WINDOW_SQL = """
SELECT topic, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS messages,
       count_if(value IS NULL) AS null_values, coalesce(sum(octet_length(encode(value))), 0)::BIGINT AS payload_bytes
FROM order_messages GROUP BY ALL"""
