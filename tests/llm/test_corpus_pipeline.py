import corpus_pipeline
from pyspark.sql import functions as F


def test_decisions_take_effect(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").withColumn("kept", F.lit(7)).cache()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    before, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for name, apply in corpus_pipeline.STAGES[:-1]:
        after = apply(spark, docs, mid_dir).cache()
        assert after.columns == columns, name
        ids = [r.doc_id for r in after.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) < before, name
        if name == "quality classifier":
            dropped = [labels[d] for d in before - set(ids) if d in labels]
            assert sum(dropped) <= 0.05 * len(dropped)
            assert sum(labels.get(d) == 0 for d in ids) <= 0.02 * len(ids)
        assert after.where(F.char_length("text") != F.col("n_chars")).isEmpty()
        before, docs = set(ids), after
    tokens = corpus_pipeline.encode(spark, docs, mid_dir)
    assert {(r.doc_id, r.text) for r in tokens.collect()} == {(r.doc_id, r.text) for r in docs.collect()}


def test_odd_tables(spark, odd_dir):
    """NULLs in every column, repeated rows, and no rows at all."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.limit(150).unionByName(docs.limit(1).select(*(F.lit(None).cast(t).alias(c) for c, t in docs.dtypes))).cache()
    for rows in (docs, docs.where("false")):
        for _, apply in corpus_pipeline.STAGES:
            out = apply(spark, rows, odd_dir)
            assert out.count() <= rows.count()
