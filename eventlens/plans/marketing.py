"""Marketing: app-market channel counts and ad clicks with a daily fraud cap.

Clicks of one user on one ad are numbered per day (days start at midnight
UTC+8) in (ts_sec, seq) order.  Clicks 1 to 100 pass; click 101 raises a
single blacklist warning for that user, ad and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import MSG_AD_BLACKLIST
from eventlens.functions.timefmt import day_index, day_start_seconds
from eventlens.operators.limits import number_within_cap
from eventlens.operators.windows import sliding_counts, window_bounds
from eventlens.sources.sinks import write_result
from eventlens.sources.tables import AD_CLICK_LOG, MARKET_EVENTS, events

DAY_MS = 86_400_000
FIVE_SECONDS_MS = 5_000
HOUR = 3600
FIVE_SECONDS = 5
CLICK_CAP = 100
UNINSTALL = "uninstall"


def channel_counts(spark: SparkSession, base_dir: str, size: int = DAY_MS,
                   slide: int = FIVE_SECONDS_MS, exclude: str = UNINSTALL) -> DataFrame:
    """Events per (channel, behaviour) in 1-day windows sliding by 5 s.

    Behaviour and channel are grouped as stored; a null channel is its own
    group.  Each event is in 17,280 windows, so counts come from running
    sums over window indexes rather than one copy of the row per window.
    """
    ev = events(spark, base_dir, MARKET_EVENTS, ["seq", "channel", "behavior", "ts_ms"],
                F.col("behavior") != F.lit(exclude))
    counts = sliding_counts(ev, ["channel", "behavior"], "ts_ms", size, slide)
    start, end = window_bounds(F.col("idx"), size, slide, unit="ms")
    return counts.select(start.alias("window_start"), end.alias("window_end"), "channel",
                         "behavior", F.col("count").cast("bigint").alias("count"))


def ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return events(spark, base_dir, AD_CLICK_LOG,
                  ["seq", "user_id", "ad_id", "province", "city", "ts_sec"])


def numbered_clicks(clicks: DataFrame, cap: int = CLICK_CAP, daily: bool = True) -> DataFrame:
    """Clicks numbered per (user, ad[, day]) up to the first click over the cap."""
    keys = ["user_id", "ad_id"]
    if daily:
        clicks = clicks.withColumn("day", day_index(F.col("ts_sec")))
        keys.append("day")
    return number_within_cap(clicks, keys, ["ts_sec", "seq"], cap)


def kept_clicks(numbered: DataFrame, cap: int = CLICK_CAP) -> DataFrame:
    return numbered.filter(F.col("click_no") <= cap).select(
        "seq", "user_id", "ad_id", "province", "city", F.timestamp_seconds("ts_sec").alias("ts"))


def blacklist_warnings(numbered: DataFrame, cap: int = CLICK_CAP) -> DataFrame:
    return numbered.filter(F.col("click_no") == cap + 1).select(
        "user_id", "ad_id", F.timestamp_seconds(day_start_seconds(F.col("day"))).alias("day_start"),
        F.timestamp_seconds("ts_sec").alias("warned_at"), F.lit(MSG_AD_BLACKLIST).alias("msg"))


def _numbered_table(spark: SparkSession, base_dir: str, cap: int) -> DataFrame:
    """Numbered clicks written once, so kept clicks and warnings share one ranking."""
    return write_result(numbered_clicks(ad_clicks(spark, base_dir), cap), "ad_clicks_numbered")


def ad_clicks_kept(spark: SparkSession, base_dir: str, cap: int = CLICK_CAP) -> DataFrame:
    """Clicks that pass the daily cap."""
    return kept_clicks(numbered_clicks(ad_clicks(spark, base_dir), cap), cap)


def ad_blacklist(spark: SparkSession, base_dir: str, cap: int = CLICK_CAP) -> DataFrame:
    """One warning per user, ad and day over the cap, written as a side-output table."""
    warnings = blacklist_warnings(numbered_clicks(ad_clicks(spark, base_dir), cap), cap)
    return write_result(warnings, "ad_blacklist")


def ad_blacklist_no_reset(spark: SparkSession, base_dir: str, cap: int = CLICK_CAP) -> DataFrame:
    """Warnings when the cap never resets: one per user and ad over the whole table."""
    numbered = numbered_clicks(ad_clicks(spark, base_dir), cap, daily=False)
    return numbered.filter(F.col("click_no") == cap + 1).select(
        "user_id", "ad_id", F.timestamp_seconds("ts_sec").alias("warned_at"),
        F.lit(MSG_AD_BLACKLIST).alias("msg"))


def province_counts(kept: DataFrame, size: int = HOUR, slide: int = FIVE_SECONDS) -> DataFrame:
    counts = sliding_counts(kept.select("province", F.unix_seconds("ts").alias("ts_sec")),
                            ["province"], "ts_sec", size, slide)
    _, end = window_bounds(F.col("idx"), size, slide)
    return counts.select(end.alias("window_end"), "province",
                         F.col("count").cast("bigint").alias("count"))


def ad_clicks_by_province(spark: SparkSession, base_dir: str, cap: int = CLICK_CAP) -> DataFrame:
    """Capped clicks per province in 1-hour windows sliding by 5 s.

    The blacklist warnings of the same ranking are written as a side output.
    """
    numbered = _numbered_table(spark, base_dir, cap)
    write_result(blacklist_warnings(numbered, cap), "ad_blacklist")
    return province_counts(kept_clicks(numbered, cap))


def channel_installs_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """All channels ranked by installs per UTC day; ties go by name, a null channel last."""
    ev = events(spark, base_dir, MARKET_EVENTS, ["seq", "channel", "ts_ms"], F.col("behavior") == "install")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts_ms") / DAY_MS).cast("int"))
    counts = ev.groupBy(day.alias("day"), "channel").agg(F.count(F.lit(1)).alias("installs"))
    order = Window.partitionBy("day").orderBy(F.desc("installs"), F.asc_nulls_last("channel"))
    return counts.select("day", F.row_number().over(order).alias("rank"), "channel", "installs")
