"""Jobs that apply the corpus operators to whole tables."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    bpe, chat, contextmix, embeddings, langid, mixing, neardup, periodic, quality, records, repeats, secrets)
from eventlens.session import run_folder

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_TOKENIZER_END = 2
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def bound_batches(spark: SparkSession) -> None:
    """Hand Python a few megabytes of text at a time, unless the session sets its own bound.

    Spark's default counts rows, and ten thousand texts are too much for a small executor.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document table."""
    bound_batches(spark)
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def tokenizer_folder() -> str:
    """Folder with the vocabulary files, from the environment."""
    return os.environ["TOKENIZER_DIR"]


def byte_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again.

    Both digests are SHA-256: of the decimal ids joined by spaces, and of the decoded bytes.
    """
    tokenizer = bpe.tokenizer_from_ranks(os.path.join(tokenizer_folder(), BYTE_RANKS))
    found = documents(spark, base_dir).select("doc_id", bpe.round_trip(F.col("text"), tokenizer).alias("found"))
    return found.select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("found.ids", " "), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"))


def _crc32_of_ids(ids: Column) -> Column:
    @F.arrow_udf("long")
    def crc(rows: pa.Array) -> pa.Array:
        values, ends = rows.values.to_numpy().astype("<u4"), rows.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], type=pa.int64())

    return crc(ids)


def token_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as checksummed token records and report what is read back."""
    folder = run_folder(spark, "token_records")
    tokenizer = bpe.read_tokenizer(os.path.join(tokenizer_folder(), WORD_TOKENIZER))
    index = records.write_token_records(documents(spark, base_dir), tokenizer, folder, WORD_TOKENIZER_END)
    return records.read_records(index, folder).select(
        "doc_id", "start", "n_tokens", _crc32_of_ids(F.col("ids")).alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by its lines, with the label table as training data."""
    docs = documents(spark, base_dir)
    model = quality.fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return (docs.select("doc_id", quality.judge(F.col("text"), model).alias("found"))
            .select("doc_id", *(f"found.{name}" for name in (*quality.STATS, "base_failed", "kept"))))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the base rules' spans."""
    found = secrets.find_secrets(documents(spark, base_dir).select("doc_id", "text")).select("doc_id", "secrets")
    kinds = [rule.kind for rule in secrets.BASE_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(secrets.span_list(of(*kinds)), 256).alias("base_sha256"), secrets.span_list(F.col("secrets")).alias("spans"))


def vector_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups among all vectors of the embedding table, whatever their labels."""
    return embeddings.near_duplicate_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; the smallest doc_id of each is kept."""
    return neardup.near_duplicates(documents(spark, base_dir))


def mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents to keep for flatter source, language and topic shares."""
    return mixing.mix_documents(documents(spark, base_dir))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the words that stay."""
    return repeats.remove_repeats(documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _remainder(divisor: int) -> Column:
    """CRC-32 of doc_id, written as text, modulo ``divisor``: a stable way to hold documents out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language from its text; a third of the documents is not learned from."""
    docs, held_out = documents(spark, base_dir), _remainder(3) == 1
    model = langid.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), langid.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is not learned from."""
    docs, held_out = documents(spark, base_dir), F.coalesce(_remainder(7) == 2, F.lit(False))
    scores = contextmix.score_texts(docs.select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), read them back, and digest what was read."""
    found = chat.format_conversations(chat.as_trees(conversations)).select(
        F.col("tree_id").alias("conv_id"), "text", chat.read_turns(F.col("text")).alias("turns"),
        F.array_join(chat.read_learned(F.col("text"), F.col("loss_spans")), "").alias("learned"))
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with the most periods, and digests.

    Digests cover all runs as ``start,length,period`` lines, and the text without repeats.
    """
    found = periodic.collapse_runs(docs)
    # Fractions are compared exactly: a/b > c/d where a*d > c*b.  On a tie the earlier run stays.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", *(run[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
