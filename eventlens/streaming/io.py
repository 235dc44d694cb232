"""Stream sources, per-batch outputs and the run loop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from eventlens.session import run_folder
from eventlens.sources.tables import BEHAVIOR_FEED, SCHEMAS

RECORD_KEYS = {BEHAVIOR_FEED: ["topic_part", "msg_offset"]}


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """The tables ``<name>*.parquet`` of ``base_dir`` as a stream, oldest file first.

    A table is one file or a folder of files.  New files that land beside it or in its
    folder are picked up by later micro-batches.  Each
    record passes once: Spark's state store keeps the keys seen, so a redelivered
    copy is dropped whenever it comes, and a record that was never seen is not.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet").dropDuplicates(RECORD_KEYS.get(name, ["seq"]))


def kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A Kafka topic as a stream (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load())


def write_batch(df: DataFrame, folder: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    writer = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: StructType | str,
                 before: int | None = None, with_batch: bool = False) -> DataFrame:
    """All rows written by ``write_batch`` to ``folder``, optionally of batches before ``before``.

    ``with_batch`` keeps the ``batch_id`` column.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    full = StructType(list(schema.fields)).add("batch_id", LongType())
    df = spark.read.schema(full).option("recursiveFileLookup", "true").parquet(folder)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df if with_batch else df.drop("batch_id")


def ensure_folder(spark: SparkSession, folder: str, schema: StructType | str) -> None:
    """Create ``folder`` with an empty batch so later reads find a table."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    empty = spark.createDataFrame([], StructType(list(schema.fields)))
    write_batch(empty, folder, -1)


def read_upserts(spark: SparkSession, folder: str, schema: str, partition_by: str) -> DataFrame:
    """The table whose partitions micro-batches replace; no rows where no input has come yet."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_by).parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str) -> None:
    """Process everything available now, one ``foreachBatch`` call per micro-batch, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


class StreamRun:
    """One stream job's folder: checkpoint, state and outputs."""

    def __init__(self, spark: SparkSession, job: str, work_dir: str | None):
        self.spark = spark
        self.job = job
        self.dir = (work_dir or run_folder(spark, job)).rstrip("/")

    def path(self, part: str) -> str:
        return f"{self.dir}/{part}"

    def run(self, stream: DataFrame, process) -> None:
        def each(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                process(batch, batch_id)
            finally:
                batch.unpersist()
        run_until_caught_up(stream, each, self.path("checkpoint"), f"{self.job}_{abs(hash(self.dir))}")
