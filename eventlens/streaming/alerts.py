"""One live feed of everything that needs a look: fraud, attacks, unpaid orders, unconfirmed payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.reconcile import UNMATCHED_LEFT
from eventlens.streaming.alert_table import AlertTable, read_alerts
from eventlens.streaming.emitted import login_fail_pattern_live, tx_reconcile_live
from eventlens.streaming.io import StreamRun
from eventlens.streaming.jobs import order_timeouts_live
from eventlens.streaming.marketing import ad_blacklist_live


def _alert(alert: Column, record: str | Column, subject: str, time: str | Column) -> list[Column]:
    record, time = (F.col(one) if isinstance(one, str) else one for one in (record, time))
    return [alert.alias("alert"), record.alias("record_seq"), F.col(subject).cast("string").alias("subject"),
            time.alias("alert_time"), F.col("final_seq")]


def alert_feed(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Alerts of four streams in one table, each written once, when an event settles it.

    ``final_seq`` names that event; it is null where only the end of the input settles the alert.
    Every stream resumes from its own checkpoint below ``work_dir``.
    """
    run = StreamRun(spark, "alert_feed", work_dir)
    is_pay = F.col("status") == UNMATCHED_LEFT
    feeds = {
        "clicks": (ad_blacklist_live, _alert(F.lit("ad_fraud"), "final_seq", "user_id", "warned_at")),
        "logins": (login_fail_pattern_live, _alert(F.lit("login_fail"), "last_seq", "user_id", "last_fail")),
        "orders": (order_timeouts_live, _alert(F.lit("order_timeout"), "create_seq", "order_id", "deadline")),
        "payments": (tx_reconcile_live, _alert(F.col("status"), F.when(is_pay, F.col("pay_seq")).otherwise(F.col("receipt_seq")), "tx_id",
                                               F.timestamp_seconds(F.when(is_pay, F.col("pay_ts")).otherwise(F.col("receipt_ts"))))),
    }
    for source, (stream, columns) in feeds.items():
        stream(spark, base_dir, run.path(source), max_files, alerts=AlertTable(run.path("alerts"), source, columns))
    return read_alerts(spark, run.path("alerts")).drop("source", "batch")
