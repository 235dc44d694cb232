"""Loading the raw text files of the logs into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import run_folder
from eventlens.sources import records
from eventlens.sources.access_log import split_access_lines
from eventlens.sources.tables import ACCESS_LOG, AD_CLICK_LOG, BEHAVIOR_LOG, LOGIN_LOG, ORDER_LOG, RECEIPT_LOG

LOADED, REJECTED = "loaded", "rejected"
DAY = 86_400
RECORDS = {BEHAVIOR_LOG: records.BEHAVIOR, AD_CLICK_LOG: records.AD_CLICK, LOGIN_LOG: records.LOGIN,
           ORDER_LOG: records.ORDER, RECEIPT_LOG: records.RECEIPT}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of UTF-8 text files (column ``line``).  Only a line feed ends a line: a carriage return is part of it."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def decode_lines(lines: DataFrame, source: str) -> DataFrame:
    """Typed columns of the log ``source`` with ``line`` and ``reason`` (null on valid lines)."""
    if source == ACCESS_LOG:
        return split_access_lines(lines.withColumn("seq", F.lit(None).cast("bigint"))).drop("seq").withColumnRenamed("time_sec", "ts_sec")
    return records.decode(lines, "line", RECORDS[source], [])


def load_text_files(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load ``<text_dir>/<log>`` of all six logs and report the lines per day.

    Each log is parsed and written once, to ``<out_dir>/<log>``, with valid lines below
    ``status=loaded`` and bad ones, with their reason, below ``status=rejected``.  Returns source, status,
    event_day (null for bad lines and for times beyond the calendar) and line_count.
    """
    out_dir = out_dir or run_folder(spark, "load_text_files")
    reports = []
    for source in (ACCESS_LOG, *RECORDS):
        decoded = decode_lines(read_lines(spark, f"{text_dir}/{source}"), source)
        status = F.when(F.col("reason").isNull(), LOADED).otherwise(REJECTED)
        rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
        typed = decoded.withColumn("line", rejected_line).withColumn("status", status)
        typed.write.partitionBy("status").parquet(f"{out_dir}/{source}")
        day = F.when(F.col("status") == LOADED, F.floor(F.col("ts_sec") / DAY).try_cast("int"))
        written = spark.read.schema(typed.schema).parquet(f"{out_dir}/{source}")
        reports.append(written.groupBy(F.lit(source).alias("source"), "status", F.date_from_unix_date(day).alias("event_day"))
                       .agg(F.count(F.lit(1)).alias("line_count")))
    return reduce(DataFrame.unionByName, reports)
