"""Trending items: page views per item in sliding windows and the top items.

Plan: scan (filter on behaviour pushed into parquet) -> de-duplicate by
``seq`` -> per (item, 5-minute pane) partial counts -> each pane count
feeds its 12 windows -> final counts per (window, item) -> top 5 per
window with a partial group limit before the ranking shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import REPORT_ITEM_LABEL, topn_report
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import sliding_counts, window_bounds
from eventlens.plans.behavior import page_view_events
from eventlens.sources.sinks import write_result

HOUR = 3600
FIVE_MINUTES = 300


def item_window_counts(spark: SparkSession, base_dir: str, size: int = HOUR,
                       slide: int = FIVE_MINUTES) -> DataFrame:
    """Page views of every item in every sliding window that has one."""
    pv = page_view_events(spark, base_dir, ("seq", "item_id", "ts_sec"))
    counts = sliding_counts(pv, ["item_id"], "ts_sec", size, slide)
    start, end = window_bounds(F.col("idx"), size, slide)
    return counts.select(start.alias("window_start"), end.alias("window_end"),
                         "item_id", F.col("count").cast("bigint").alias("count"))


def rank_items(counts: DataFrame, n: int) -> DataFrame:
    ranked = top_n(counts, ["window_end"], [F.col("count").desc(), F.col("item_id")], n)
    return ranked.select("window_end", "rank", "item_id", "count")


def hot_items_ranking(spark: SparkSession, base_dir: str, size: int = HOUR,
                      slide: int = FIVE_MINUTES, n: int = 5) -> DataFrame:
    """Top ``n`` items per window by page views, ties by item id."""
    return rank_items(item_window_counts(spark, base_dir, size, slide), n)


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 items per 1-hour window sliding by 5 minutes, written as a table."""
    return write_result(hot_items_ranking(spark, base_dir), "hot_items")


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One printable report per window of the top-5 item ranking."""
    return topn_report(hot_items_ranking(spark, base_dir), "window_end", "item_id",
                       REPORT_ITEM_LABEL)
