"""Hourly traffic kept in a lasting table, one load per day of arrivals.

Two tables live below one folder.  ``visits`` has a row per hour and user of each load;
a load replaces its own part.  ``hours`` has the totals per hour; a load counts again the months
its messages fall in, from all loads, and replaces those.  So late records correct
earlier hours, a load that is run again changes nothing, and months without new messages
are neither read nor written.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.behavior import PAGE_VIEW
from eventlens.session import run_folder
from eventlens.sources.tables import BEHAVIOR_FEED, one_per_key, read_table
from eventlens.sources.topic import MESSAGE_KEY, decode_messages, valid_records

HOUR, DAY = 3600, 86_400
MONTH_HOURS = 30 * 24
# Later seconds do not fit a timestamp, which counts microseconds in 64 bits.
LAST_SECOND = ((1 << 63) - 1) // 1_000_000 - HOUR
VISITS = "hour_idx bigint, user_id bigint, views bigint, load_day int, month bigint"
HOURS = "hour_idx bigint, page_views bigint, visitors bigint, first_load int, last_load int, load_count bigint, month bigint"


def load_day(feed: DataFrame, table_dir: str, day: date) -> None:
    """Add the page views that arrived on ``day`` (UTC) to the tables below ``table_dir``."""
    spark, number = feed.sparkSession, (day - date(1970, 1, 1)).days
    start = F.timestamp_seconds(F.lit(number * DAY))
    arrived = feed.filter((F.col("arrived_at") >= start) & (F.col("arrived_at") < start + F.expr("INTERVAL 24 HOURS")))
    views = valid_records(decode_messages(one_per_key(arrived, MESSAGE_KEY))).filter(
        (F.col("behavior") == PAGE_VIEW) & F.col("ts_sec").between(0, LAST_SECOND))
    visits = (views.groupBy((F.floor(F.col("ts_sec") / HOUR) + 1).alias("hour_idx"), "user_id").agg(F.count("*").alias("views"))
              .withColumn("month", F.floor(F.col("hour_idx") / MONTH_HOURS)))
    own = f"{table_dir}/visits/load_day={number}"
    visits.write.mode("overwrite").partitionBy("month").parquet(own)
    months = [row.month for row in spark.read.schema("month bigint").parquet(own).distinct().collect()]
    if not months:
        return
    known = spark.read.schema(VISITS).parquet(f"{table_dir}/visits").filter(F.col("month").isin(months))
    people = known.groupBy("month", "hour_idx", "user_id").agg(F.sum("views").alias("views")).groupBy("month", "hour_idx").agg(
        F.sum("views").alias("page_views"), F.count("*").alias("visitors"))
    loads = known.select("month", "hour_idx", "load_day").distinct().groupBy("month", "hour_idx").agg(
        F.min("load_day").alias("first_load"), F.max("load_day").alias("last_load"), F.count("*").alias("load_count"))
    (people.join(loads, ["month", "hour_idx"]).repartition("month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{table_dir}/hours"))


def read_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The traffic table: one row per hour with page views."""
    day = [F.date_add(F.lit(date(1970, 1, 1)), F.col(name)).alias(name) for name in ("first_load", "last_load")]
    return spark.read.schema(HOURS).parquet(f"{table_dir}/hours").select(
        F.timestamp_seconds(F.col("hour_idx") * HOUR).alias("window_end"), "page_views", "visitors", *day, "load_count")


def hourly_traffic_loads(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load every arrival day of the behaviour topic in order and return the hourly table.

    ``table_dir`` names the lasting tables; without it they start in a fresh folder.
    """
    table_dir = table_dir or run_folder(spark, "hourly_traffic_loads")
    feed = read_table(spark, base_dir, BEHAVIOR_FEED, [*MESSAGE_KEY, "payload", "arrived_at"])
    days = feed.select(F.floor(F.unix_seconds("arrived_at") / DAY).alias("day")).distinct().collect()
    spark.createDataFrame([], HOURS).write.mode("append").partitionBy("month").parquet(f"{table_dir}/hours")
    for number in sorted(row.day for row in days):
        load_day(feed, table_dir, date(1970, 1, 1) + timedelta(days=number))
    return read_hours(spark, table_dir)
