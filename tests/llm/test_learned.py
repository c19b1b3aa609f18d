"""Held-out accuracy of the learned operators over the sample documents, and odd rows."""

import zlib

from pyspark.sql import functions as F

from orderflow.llm.language import document_language, fit_language, identify_language
from orderflow.llm.quality import document_quality, fit_quality, score_quality, train

from tests.llm.helpers import frame


def test_quality_of_held_out_documents(spark, mid_dir):
    scored = document_quality(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").collect()
    held = [r for r in scored if r.held_out]
    assert len(held) > 40 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    assert sum(r.predicted == r.quality for r in held) / len(held) > 0.95


def test_quality_of_odd_rows(spark):
    model = train([(b"good words here", 1), (b"bad bad bad", 0)] * 20)
    rows = [(1, "bad bad bad bad"), (2, "good words"), (3, None), (3, None), (4, ""), (None, "x"), (5, "bad " * 50_000)]
    got = {r.doc_id: r.predicted for r in score_quality(frame(spark, rows), model).collect()}
    assert got.keys() == {1, 2, 3, 4, 5, None} and (got[1], got[2], got[5]) == (0, 1, 0)
    empty = frame(spark, [])
    unlearned = fit_quality(empty, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(empty, unlearned).count() == 0
    assert {r.score for r in score_quality(frame(spark, rows), unlearned).collect()} == {0.5}


def test_language_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    held = document_language(spark, mid_dir).where("held_out").join(docs, "doc_id").collect()
    assert len(held) > 150 and sum(r.lang_pred == r.lang for r in held) / len(held) > 0.95


def test_language_of_odd_rows(spark):
    learn = frame(spark, [(i, text) for i, text in enumerate(["the cat and the dog", "der Hund und die Katze"] * 30)])
    model = fit_language(learn.withColumn("lang", F.when(F.col("text").startswith("the"), "en").otherwise("de")))
    rows = [(1, "the dog"), (2, "die Katze"), (3, None), (4, ""), (5, "12 34 !"), (5, "12 34 !"), (6, "the cat " * 50_000), (None, "und der Hund")]
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(frame(spark, rows), model).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en", None: "de"}
    assert all(0 <= score <= 1 for _, score in got.values())
    none = fit_language(frame(spark, []).withColumn("lang", F.lit("en")))
    assert none is None and identify_language(frame(spark, rows[:1]), none).head().lang_pred == "und"
