"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.byte_pair import encode_documents
from orderflow.llm.contamination import contaminated, find_contamination
from orderflow.llm.line_dedup import count_lines, repeated_line_numbers, without_lines
from orderflow.llm.near_duplicates import near_duplicates
from orderflow.llm.quality import fit_quality, keep_good
from orderflow.session import stage


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among those dropped; rows without a doc_id stay."""
    gone = dropped.select(F.col("doc_id").alias("_dropped_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_dropped_id"], "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from the folder's labels, does not reject."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that came earlier; those of which nothing remains go."""
    found = repeated_line_numbers(docs).select(F.col("doc_id").alias("_cut_id"), F.col("deleted").alias("_cut_lines"))
    cut = docs.join(found, docs["doc_id"] == found["_cut_id"], "left")
    text = without_lines(docs["text"], F.col("_cut_lines"))
    cut = cut.withColumn("_cut_text", text).where(F.col("_cut_lines").isNull() | (count_lines(F.col("_cut_text")) > 0))
    new = {"text": F.col("_cut_text"), "n_chars": F.when(F.col("_cut_lines").isNull(), F.col("n_chars")).otherwise(F.char_length("_cut_text"))}
    return cut.select(*(new[c].cast(t).alias(c) if c in new else docs[c] for c, t in docs.dtypes))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    hits = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, hits.where(contaminated(hits)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    encoded = encode_documents(docs)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
