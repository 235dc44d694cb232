"""Turn raw documents into training tokens, stage by stage.

``run(spark, base_dir)`` reads ``documents.parquet`` below ``base_dir`` and applies
the stages in order.  Each stage takes what the one before it kept and its result
is written to shared storage first, so a lost executor costs one stage at most.
All stages but the last return the columns of the documents.

Rows that share a doc_id are copies of one document.  A row without a doc_id is
named by its text instead, so only rows with the same text are its copies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, jobs, mixing, neardup, quality, secrets
from eventlens.session import run_folder


def document_key() -> Column:
    """The doc_id, or else a number above 2^62 that follows from the text."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62)))


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    jobs.bound_batches(spark)
    model = quality.fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return docs.where(quality.judge(F.col("text"), model)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: the smallest doc_id, or a row without one if none has any."""
    jobs.bound_batches(spark)
    kept = neardup.near_duplicates(docs.select(document_key().alias("doc_id"), "text")).where("kept")
    return (docs.withColumn("_key", document_key()).join(kept.select(F.col("doc_id").alias("_key")), "_key", "left_semi")
            .dropDuplicates(["_key"]).select(docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    found = secrets.find_secrets(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    clean = found.select("doc_id", secrets.redact(F.col("text"), F.col("secrets")).alias("text"), "others.*")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample documents towards flatter source, language and topic shares."""
    jobs.bound_batches(spark)
    kept = mixing.mix_documents(docs.withColumn("doc_id", document_key())).where("kept")
    return (docs.withColumn("_key", document_key()).join(kept.select(F.col("doc_id").alias("_key")), "_key", "left_semi")
            .select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Byte-level token ids per document, and whether they decode to its text."""
    jobs.bound_batches(spark)
    tokenizer = bpe.tokenizer_from_ranks(os.path.join(jobs.tokenizer_folder(), jobs.BYTE_RANKS))
    found = docs.select("doc_id", "source", "lang", "text", bpe.round_trip(F.col("text"), tokenizer).alias("found"))
    same = F.col("found.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return found.select("doc_id", "source", "lang", F.size("found.ids").alias("n_tokens"), "found.ids", same.alias("round_trips"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the document table and return the last one's result."""
    folder, docs = run_folder(spark, "corpus_pipeline"), jobs.documents(spark, base_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
