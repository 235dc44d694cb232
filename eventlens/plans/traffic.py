"""Traffic: page views and visitors per hour.

Hours are whole UTC hours ``[end - 1 h, end)``.  Visitors are counted
exactly, through the hashed bitmap offset (which may undercount when two
users share an offset), approximately with a fixed-size sketch, and as a
running count after every page view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.hashing import DEFAULT_BITS, bitmap_offset
from eventlens.operators.distinct import (
    approx_distinct, bitmap_distinct, exact_distinct, first_in_group, running_sum)
from eventlens.plans.behavior import page_view_events
from eventlens.session import run_folder

HOUR = 3600
# Block of the running count inside one hour, in seconds.
RUNNING_BLOCK = 60


def _with_hour(df: DataFrame, size: int = HOUR) -> DataFrame:
    return df.withColumn("hour_idx", F.floor(F.col("ts_sec") / F.lit(size)) + 1)


def _hour_end(size: int = HOUR):
    return F.timestamp_seconds(F.col("hour_idx") * F.lit(size)).alias("window_end")


def page_views(spark: SparkSession, base_dir: str, size: int = HOUR) -> DataFrame:
    """Page views per hour."""
    pv = _with_hour(page_view_events(spark, base_dir, ("seq", "ts_sec")), size)
    return pv.groupBy("hour_idx").agg(F.count(F.lit(1)).alias("count")).select(
        _hour_end(size), "count")


def unique_visitors(spark: SparkSession, base_dir: str, size: int = HOUR) -> DataFrame:
    """Exact distinct users with page views per hour."""
    pv = _with_hour(page_view_events(spark, base_dir, ("seq", "user_id", "ts_sec")), size)
    return exact_distinct(pv, ["hour_idx"], "user_id").select(_hour_end(size), "count")


def _bitmap_events(spark: SparkSession, base_dir: str, size: int, bits: int) -> DataFrame:
    pv = _with_hour(page_view_events(spark, base_dir, ("seq", "user_id", "ts_sec")), size)
    return pv.withColumn("offset", bitmap_offset(F.col("user_id"), bits))


def unique_visitors_bitmap(spark: SparkSession, base_dir: str, size: int = HOUR,
                           bits: int = DEFAULT_BITS, table_dir: str | None = None) -> DataFrame:
    """Distinct hashed-bitmap offsets per hour, kept as the latest count per hour.

    ``table_dir`` names a lasting table: a run replaces the hours it counts and leaves all
    others.  Without it, the table is written to a fresh folder.
    """
    counts = bitmap_distinct(_bitmap_events(spark, base_dir, size, bits), ["hour_idx"], "offset")
    table_dir = table_dir or run_folder(spark, "unique_visitors_bitmap")
    (counts.select("count", "hour_idx").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour_idx").parquet(table_dir))
    return spark.read.schema("count bigint, hour_idx bigint").parquet(table_dir).select(_hour_end(size), "count")


def unique_visitors_running(spark: SparkSession, base_dir: str, size: int = HOUR,
                            bits: int = DEFAULT_BITS) -> DataFrame:
    """Running distinct-offset count of the hour after every page view.

    An event raises the count when it is the first of its offset in the
    hour by (ts_sec, seq).  The first events come from a partial
    aggregation; the cumulative sum runs per (hour, minute) block.
    """
    ev = _bitmap_events(spark, base_dir, size, bits)
    firsts = first_in_group(ev, ["hour_idx", "offset"], ["ts_sec", "seq"], "seq").select(
        "seq", F.lit(1).alias("is_first"))
    flagged = ev.join(firsts, "seq", "left").withColumn(
        "is_first", F.coalesce(F.col("is_first"), F.lit(0)))
    running = running_sum(flagged, ["hour_idx"], F.floor(F.col("ts_sec") / F.lit(RUNNING_BLOCK)),
                          ["ts_sec", "seq"], "is_first", "running_count")
    return running.select(_hour_end(size), "seq",
                          F.col("running_count").cast("bigint").alias("running_count"))


def unique_visitors_approx(spark: SparkSession, base_dir: str, size: int = HOUR,
                           rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per hour from a HyperLogLog++ sketch per hour."""
    pv = _with_hour(page_view_events(spark, base_dir, ("seq", "user_id", "ts_sec")), size)
    est = approx_distinct(pv, ["hour_idx"], "user_id", rsd, "estimated_visitors")
    return est.select(_hour_end(size), "estimated_visitors")


def hourly_traffic(spark: SparkSession, base_dir: str, size: int = HOUR,
                   bits: int = DEFAULT_BITS) -> DataFrame:
    """Page views, exact visitors and bitmap visitors per hour from one scan.

    Events are first reduced to one row per (hour, user) with its page-view
    count; the offset is a function of the user, so distinct offsets can be
    counted on that reduced table.
    """
    per_user = (_bitmap_events(spark, base_dir, size, bits)
                .groupBy("hour_idx", "user_id", "offset")
                .agg(F.count(F.lit(1)).alias("views")))
    per_offset = (per_user.groupBy("hour_idx", "offset")
                  .agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("users")))
    hourly = per_offset.groupBy("hour_idx").agg(
        F.sum("views").cast("bigint").alias("page_views"),
        F.sum("users").cast("bigint").alias("visitors"),
        F.count(F.lit(1)).alias("bitmap_visitors"))
    return hourly.select(_hour_end(size), "page_views", "visitors", "bitmap_visitors")
