"""The daily report across the whole shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans import logins, marketing, orders
from eventlens.sources.sinks import write_result
from eventlens.sources.tables import BEHAVIOR_LOG, MARKET_EVENTS, events

DAY = 86_400
COUNTS = ["page_views", "visitors", "purchases", "ad_clicks", "installs", "login_attacks", "orders", "paid_orders", "unconfirmed_payments"]


def _per_day(rows: DataFrame, seconds: Column, **counts: Column) -> DataFrame:
    return rows.groupBy(F.floor(seconds / DAY).alias("day")).agg(*[value.alias(name) for name, value in counts.items()])


def daily_business_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per UTC day with traffic, purchases, ad clicks, installs, login attacks, orders and
    unconfirmed payments, written as a table.

    Every source is counted per day by itself; the small results are then added up, so no log is
    joined with another.  Orders count on the day of their create, or of their pay if they have none.
    """
    rows, at = F.count(F.lit(1)), F.unix_seconds
    is_view = F.col("behavior") == "pv"
    behavior = events(spark, base_dir, BEHAVIOR_LOG, ["seq", "user_id", "behavior", "ts_sec"],
                      F.col("behavior").isin("pv", "buy") & F.col("ts_sec").isNotNull())
    installs = events(spark, base_dir, MARKET_EVENTS, ["seq", "ts_ms"], F.col("behavior") == "install")
    status = orders.outcomes(orders.first_create_and_pay(orders.order_events(spark, base_dir)))
    parts = [
        _per_day(behavior, F.col("ts_sec"), page_views=F.count_if(is_view), purchases=F.count_if(~is_view),
                 visitors=F.count_distinct(F.when(is_view, F.col("user_id")))),
        _per_day(marketing.ad_clicks_kept(spark, base_dir), at("ts"), ad_clicks=rows),
        _per_day(installs, F.floor(F.col("ts_ms") / 1000), installs=rows),
        _per_day(logins.failure_bursts(logins.login_events(spark, base_dir)), at("first_fail"), login_attacks=rows),
        _per_day(status, at(F.coalesce("create_time", "pay_time")), orders=rows, paid_orders=F.count_if(F.col("status") == orders.PAID)),
        _per_day(orders.tx_unmatched_pays(spark, base_dir), at("pay_time"), unconfirmed_payments=rows)]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    report = together.groupBy("day").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in COUNTS])
    return write_result(report.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), *COUNTS), "daily_business_report")
