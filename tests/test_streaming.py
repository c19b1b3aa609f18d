"""Streaming jobs survive a stop and restart and end with the batch result."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from orderflow import jobs
from orderflow.operators import messages, raw
from orderflow.schema import ORDER_COLUMNS
from orderflow.sinks import publish_messages


def _land(table, key, order_key, folder):
    """Write one landing file per ``key`` value, modification times in ``order_key`` order."""
    groups = {}
    for value in pc.unique(table[key]).to_pylist():
        part = table.filter(pc.equal(table[key], value))
        groups[value] = (pc.min(part[order_key]).as_py(), part)
    paths = []
    for i, (value, (_first, part)) in enumerate(sorted(groups.items(), key=lambda kv: (kv[1][0], kv[0]))):
        path = os.path.join(folder, f"{i:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_500_000_000 + i, 1_500_000_000 + i))
        paths.append(path)
    return paths


def _hold_back(paths, keep, holding):
    os.makedirs(holding, exist_ok=True)
    held = []
    for p in paths[keep:]:
        st = os.stat(p)
        dst = os.path.join(holding, os.path.basename(p))
        os.replace(p, dst)
        held.append((dst, p, st.st_mtime))
    return held


def _release(held):
    for dst, original, mtime in held:
        os.replace(dst, original)
        os.utime(original, (mtime, mtime))


@pytest.fixture()
def order_landing(small_dir, tmp_out):
    table = pq.read_table(os.path.join(small_dir, "order_lines.parquet"))
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    paths = _land(table, "file_name", "received_at", landing)
    return landing, paths


@pytest.fixture()
def message_landing(small_dir, tmp_out):
    table = pq.read_table(os.path.join(small_dir, "order_messages.parquet"))
    block = pc.cast(pc.divide(table["msg_offset"], 50), "int64")
    key = pc.binary_join_element_wise(table["topic"], pc.cast(table["kafka_partition"], "string"), pc.cast(block, "string"), "-")
    table = table.append_column("_block", key)
    landing = os.path.join(tmp_out, "mlanding")
    os.makedirs(landing)
    paths = _land(table, "_block", "ts", landing)
    return landing, paths


def test_publish_stream_restart(spark, small_dir, tmp_out):
    import json

    from orderflow.sinks import publish_messages

    table = pq.read_table(os.path.join(small_dir, "order_file_lines.parquet"))
    landing = os.path.join(tmp_out, "lines")
    os.makedirs(landing)
    paths = _land(table, "file_name", "line_no", landing)
    held = _hold_back(paths, 1, os.path.join(tmp_out, "held"))
    schema = spark.read.parquet(os.path.join(small_dir, "order_file_lines.parquet")).schema
    topic, ckpt = os.path.join(tmp_out, "topic"), os.path.join(tmp_out, "ckpt")
    for step in range(2):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        encoded = messages.encode_messages(stream, "\t").select("value")
        publish_messages(encoded, {"path": topic}, format="json", checkpoint=ckpt).awaitTermination()
        if step == 0:
            _release(held)
    sent = Counter(json.dumps(json.loads(r.value)) for r in spark.read.json(topic).collect())
    want = Counter(json.dumps([] if v == "" else v.split("\t")) for v in table["value"].to_pylist())
    assert sent == want


def test_publish_order_lines_job(spark, small_dir):
    out = jobs.publish_order_lines(spark, small_dir)
    src = jobs.order_file_lines(spark, small_dir)
    assert out.count() == src.count()
    assert out.columns == ["file_name", "line_no", "value"]


def test_a_table_stored_as_a_folder_is_published_whole(spark, small_dir, tmp_out):
    lines = spark.read.parquet(f"{small_dir}/order_file_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_out}/order_file_lines.parquet")
    stream = jobs.table_stream(spark, tmp_out, "order_file_lines")
    publish_messages(stream, {"path": f"{tmp_out}/topic"}, format="json", checkpoint=f"{tmp_out}/checkpoint").awaitTermination()
    assert spark.read.json(f"{tmp_out}/topic").count() == lines.count() > 0
