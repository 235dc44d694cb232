"""Page-view events of the behaviour log, shared by the trending and traffic jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.tables import BEHAVIOR_LOG, events

PAGE_VIEW = "pv"


def page_view_events(spark: SparkSession, base_dir: str,
                     columns: tuple[str, ...] = ("seq", "user_id", "item_id", "ts_sec"),
                     behavior: str = PAGE_VIEW) -> DataFrame:
    """One row per page-view record: behaviour exactly ``behavior``, time known.

    The comparison is exact, so differently cased or padded spellings are
    not page views.
    """
    where = (F.col("behavior") == F.lit(behavior)) & F.col("ts_sec").isNotNull()
    return events(spark, base_dir, BEHAVIOR_LOG, columns, where)


def item_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item, its viewers, and how many of them saved or bought it at or after their first view."""
    behavior, time = F.col("behavior"), F.col("ts_sec")
    ev = events(spark, base_dir, BEHAVIOR_LOG, ["seq", "user_id", "item_id", "behavior", "ts_sec"],
                behavior.isin(PAGE_VIEW, "cart", "fav", "buy") & time.isNotNull())
    users = ev.groupBy("item_id", "user_id").agg(
        F.min(F.when(behavior == PAGE_VIEW, time)).alias("viewed"),
        F.max(F.when(behavior.isin("cart", "fav"), time)).alias("saved"),
        F.max(F.when(behavior == "buy", time)).alias("bought")).where("viewed IS NOT NULL")
    return users.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("saved") >= F.col("viewed")).alias("interested"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers"))
