"""Order-file parsing and message decoding against plain-Python readings of the same rules."""

from __future__ import annotations

import csv
import io
import json
import re
from collections import Counter, defaultdict

import pytest

from orderflow.operators import messages
from orderflow.schema import ORDER_COLUMNS


def _py_fields(text, sep):
    """Strict CSV tokenising of one line; None when malformed."""
    f = '"(?:[^"]|"")*"|[^"{s}][^{s}]*|'.format(s=re.escape(sep))
    if not re.fullmatch(f"(?:{f})(?:{re.escape(sep)}(?:{f}))*", text, flags=re.S):
        return None
    row = next(csv.reader(io.StringIO(text), delimiter=sep, quotechar='"', doublequote=True, strict=True))
    return [None if v == "" else v for v in row] if text != "" else [None]


def _py_parse(rows):
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["file_name"]].append(r)
    good, bad, stats = [], [], {}
    for name, lines in by_file.items():
        lines.sort(key=lambda r: r["line_no"])
        sep = "\t" if name.endswith(".tsv") else ","
        header_text = re.sub("\r$", "", lines[0]["value"]).lstrip("﻿")
        header = [h.strip() if h else h for h in (_py_fields(header_text, sep) or [])]
        seen, data, blank, malformed, repeated = {}, 0, 0, 0, 0
        for r in lines[1:]:
            text = re.sub("\r$", "", r["value"])
            kind = "data"
            fields = None
            if text.strip(" \t\n\r\f\v") == "":
                kind = "blank"
            elif text.startswith("#"):
                kind = "comment"
            else:
                fields = _py_fields(text, sep)
                if fields is None or len(fields) != len(header):
                    kind = "malformed"
            if kind == "data":
                data += 1
                if r["value"] in seen or r["value"] == lines[0]["value"]:
                    repeated += 1
                good.append(
                    (name, r["line_no"], *[fields[header.index(c)] if c in header else None for c in ORDER_COLUMNS])
                )
            elif kind == "blank":
                blank += 1
            else:
                malformed += 1
                bad.append((name, r["line_no"]))
            seen.setdefault(r["value"], True)
        stats[name] = (name, len(lines), len(header), data, blank, malformed, repeated)
    return good, bad, stats


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _py_decode(value):
    if value is None:
        return "quarantine", None
    try:
        arr = json.loads(value)
    except ValueError:
        return "quarantine", None
    if not isinstance(arr, list) or any(not (isinstance(x, str) or x is None) for x in arr):
        return "quarantine", None
    if len(arr) == 0:
        return "drop", None
    if len(arr) == 1:
        if arr[0] is None:
            return "quarantine", None
        fields = _py_fields(arr[0], ",")
    elif len(arr) == len(ORDER_COLUMNS):
        fields = [None if x == "" else x for x in arr]
    else:
        return "quarantine", None
    if fields is None or len(fields) != len(ORDER_COLUMNS):
        return "quarantine", None
    if fields[0] == "OrderNumber":
        return "drop", None
    return "keep", fields


def test_decode_messages(spark, folder):
    src = spark.read.parquet(f"{folder}/order_messages.parquet")
    keep, quarantine = Counter(), Counter()
    for r in src.collect():
        kind, fields = _py_decode(r.value)
        if kind == "keep":
            keep[(r.topic, r.kafka_partition, r.msg_offset, *fields)] += 1
        elif kind == "quarantine":
            quarantine[(r.topic, r.kafka_partition, r.msg_offset)] += 1
    decoded, bad = messages.decode_messages(src)
    assert Counter(tuple(x for i, x in enumerate(r) if i != 3) for r in decoded.collect()) == keep
    assert Counter((r.topic, r.kafka_partition, r.msg_offset) for r in bad.collect()) == quarantine


def test_encode_messages_round_trip(spark, small_dir):
    src = spark.read.parquet(f"{small_dir}/order_file_lines.parquet")
    got = {(r.file_name, r.line_no): json.loads(r.value) for r in messages.encode_messages(src, "\t").collect()}
    for r in src.collect():
        want = [] if r.value == "" else r.value.split("\t")
        assert got[(r.file_name, r.line_no)] == want


def test_redeliveries_match_definition(spark, small_dir):
    src = spark.read.parquet(f"{small_dir}/order_messages.parquet")
    decoded, _ = messages.decode_messages(src, keep_value=True)
    rows = decoded.collect()
    marked = {(r.topic, r.kafka_partition, r.msg_offset): r.redelivery for r in messages.mark_redeliveries(decoded).collect()}
    import datetime as dt

    for r in rows:
        want = any(
            o.value == r.value
            and (o.ts, o.kafka_partition, o.msg_offset) < (r.ts, r.kafka_partition, r.msg_offset)
            and r.ts - o.ts <= dt.timedelta(minutes=15)
            for o in rows
            if o is not r
        )
        assert marked[(r.topic, r.kafka_partition, r.msg_offset)] == want


def test_late_messages_independent_of_block_size(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/order_messages.parquet")
    a = Counter(tuple(r) for r in messages.late_message_report(src, block=7).collect())
    b = Counter(tuple(r) for r in messages.late_message_report(src).collect())
    assert a == b and len(a) > 0


def test_redeliveries_at_bucket_edges(spark):
    import datetime as dt

    # Made-up messages: copies of one value around the 15-minute edges, and a chain of copies.
    t0 = dt.datetime(2014, 8, 1, 0, 0, 0)
    rows = [
        ("t", 0, 1, t0 + dt.timedelta(minutes=14, seconds=59), "A"),
        ("t", 0, 2, t0 + dt.timedelta(minutes=15, seconds=1), "A"),
        ("t", 1, 1, t0, "B"),
        ("t", 1, 2, t0 + dt.timedelta(minutes=15), "B"),
        ("t", 2, 1, t0, "C"),
        ("t", 2, 2, t0 + dt.timedelta(minutes=15, microseconds=1), "C"),
        ("t", 3, 1, t0, "D"),
        ("t", 3, 2, t0 + dt.timedelta(minutes=10), "D"),
        ("t", 3, 3, t0 + dt.timedelta(minutes=20), "D"),
        ("u", 3, 1, t0 + dt.timedelta(minutes=20), "D"),
        ("t", 4, 9, t0 + dt.timedelta(hours=2), "E"),
        ("t", 5, 1, t0 + dt.timedelta(hours=2), "E"),
    ]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, ts timestamp, value string")
    got = {(r.topic, r.kafka_partition, r.msg_offset): r.redelivery for r in messages.mark_redeliveries(df).collect()}
    assert got == {
        ("t", 0, 1): False, ("t", 0, 2): True,
        ("t", 1, 1): False, ("t", 1, 2): True,
        ("t", 2, 1): False, ("t", 2, 2): False,
        ("t", 3, 1): False, ("t", 3, 2): True, ("t", 3, 3): True, ("u", 3, 1): True,
        ("t", 4, 9): False, ("t", 5, 1): True,
    }
