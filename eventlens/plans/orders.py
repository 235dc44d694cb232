"""Orders: payment timeouts, four-way order outcomes and receipt reconciliation.

Order events are keyed by ``order_id`` (orders have a handful of events
each); payments and receipts by transaction id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import (
    MSG_CREATE_MISSING, MSG_ORDER_TIMEOUT, MSG_PAID, MSG_PAID_LATE, timeout_message)
from eventlens.operators.reconcile import band_join, reconcile
from eventlens.operators.sequences import next_match
from eventlens.sources.sinks import write_result
from eventlens.sources.tables import ORDER_LOG, RECEIPT_LOG, events

CREATE = "create"
PAY = "pay"
TIMEOUT_SECONDS = 900
# Receipts match a payment from 3 s before to 5 s after it.
RECEIPT_BEFORE = 3
RECEIPT_AFTER = 5

PAID = "paid"
PAID_LATE = "paid_late"
TIMEOUT = "timeout"
CREATE_MISSING = "create_missing"


def order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create and pay events, one row per record; other types are ignored."""
    return events(spark, base_dir, ORDER_LOG, ["seq", "order_id", "event_type", "tx_id", "ts_sec"],
                  F.col("event_type").isin(CREATE, PAY))


def payment_timeouts(ev: DataFrame, within: int = TIMEOUT_SECONDS) -> DataFrame:
    """Each create paired with the first later pay of its order (by ts_sec, seq).

    ``paid`` when that pay is less than ``within`` seconds later, else
    ``timeout`` at the deadline.  Several creates may share one pay.
    """
    matched = next_match(ev, ["order_id"], ["ts_sec", "seq"], F.col("event_type") == PAY,
                         ["ts_sec"], "next_pay", block=-F.floor(F.col("ts_sec") / F.lit(3600)))
    creates = matched.filter(F.col("event_type") == CREATE)
    deadline = F.col("ts_sec") + F.lit(within)
    paid = F.col("next_pay").isNotNull() & (F.col("next_pay.ts_sec") < deadline)
    return creates.select(
        F.col("seq").alias("create_seq"), "order_id",
        F.timestamp_seconds("ts_sec").alias("create_time"),
        F.timestamp_seconds(deadline).alias("deadline"),
        F.when(paid, F.timestamp_seconds(F.col("next_pay.ts_sec"))).alias("pay_time"),
        F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"),
        F.when(paid, F.lit(MSG_PAID)).otherwise(timeout_message(deadline * F.lit(1000))).alias("msg"),
    )


def first_create_and_pay(ev: DataFrame) -> DataFrame:
    """Earliest create and earliest pay time per order, whatever the arrival order."""
    return ev.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == CREATE, F.col("ts_sec"))).alias("c"),
        F.min(F.when(F.col("event_type") == PAY, F.col("ts_sec"))).alias("p"))


def outcomes(firsts: DataFrame, within: int = TIMEOUT_SECONDS) -> DataFrame:
    c, p = F.col("c"), F.col("p")
    both = c.isNotNull() & p.isNotNull()
    status = (F.when(both & (p < c + F.lit(within)), F.lit(PAID))
              .when(both, F.lit(PAID_LATE))
              .when(p.isNotNull(), F.lit(CREATE_MISSING))
              .otherwise(F.lit(TIMEOUT)))
    msg = (F.when(status == PAID, F.lit(MSG_PAID)).when(status == PAID_LATE, F.lit(MSG_PAID_LATE))
           .when(status == CREATE_MISSING, F.lit(MSG_CREATE_MISSING))
           .otherwise(F.lit(MSG_ORDER_TIMEOUT)))
    return firsts.select("order_id", status.alias("status"),
                         F.timestamp_seconds(c).alias("create_time"),
                         F.timestamp_seconds(p).alias("pay_time"), msg.alias("msg"))


def order_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid or timed out per create; paid and timed-out rows are written as separate outputs."""
    result = payment_timeouts(order_events(spark, base_dir))
    return write_result(result, "order_timeouts", partition_by=["status"])


def order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-way outcome per order; each outcome is written as its own output."""
    result = outcomes(first_create_and_pay(order_events(spark, base_dir)))
    return write_result(result, "order_status", partition_by=["status"])


def payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay events with a transaction id, columns prefixed ``l_``."""
    ev = events(spark, base_dir, ORDER_LOG, ["seq", "order_id", "tx_id", "ts_sec"],
                (F.col("event_type") == PAY) & (F.col("tx_id") != F.lit("")))
    return ev.select(F.col("seq").alias("l_seq"), F.col("order_id").alias("l_order_id"),
                     F.col("tx_id").alias("l_tx_id"), F.col("ts_sec").alias("l_ts"))


def receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts, columns prefixed ``r_``."""
    ev = events(spark, base_dir, RECEIPT_LOG, ["seq", "tx_id", "pay_channel", "ts_sec"])
    return ev.select(F.col("seq").alias("r_seq"), F.col("tx_id").alias("r_tx_id"),
                     F.col("pay_channel").alias("r_pay_channel"), F.col("ts_sec").alias("r_ts"))


def reconciliation(pays: DataFrame, recs: DataFrame, before: int | None = RECEIPT_BEFORE,
                   after: int | None = RECEIPT_AFTER) -> DataFrame:
    joined = reconcile(pays, recs, "tx_id", "l_ts", "r_ts", before, after)
    return joined.select(
        "status", F.coalesce("l_tx_id", "r_tx_id").alias("tx_id"),
        F.col("l_seq").alias("pay_seq"), F.col("l_order_id").alias("order_id"),
        F.timestamp_seconds("l_ts").alias("pay_time"), F.col("r_seq").alias("receipt_seq"),
        F.col("r_pay_channel").alias("pay_channel"), F.timestamp_seconds("r_ts").alias("receipt_time"))


def tx_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments matched to receipts within -3 s to +5 s; three outputs by status."""
    result = reconciliation(payments(spark, base_dir), receipts(spark, base_dir))
    return write_result(result, "tx_reconcile", partition_by=["status"])


def tx_reconcile_keys_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments matched to receipts on the transaction id alone."""
    return reconciliation(payments(spark, base_dir), receipts(spark, base_dir), None, None)


def tx_unmatched_pays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments with no receipt in their band (anti join)."""
    left = band_join(payments(spark, base_dir), receipts(spark, base_dir), "tx_id", "l_ts", "r_ts",
                     RECEIPT_BEFORE, RECEIPT_AFTER, "left_anti")
    return left.select(F.col("l_seq").alias("pay_seq"), F.col("l_order_id").alias("order_id"),
                       F.col("l_tx_id").alias("tx_id"), F.timestamp_seconds("l_ts").alias("pay_time"))


def tx_unmatched_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts with no payment in their band (anti join)."""
    recs = receipts(spark, base_dir)
    pays = payments(spark, base_dir)
    cond = (recs["r_tx_id"] == pays["l_tx_id"]) & (pays["l_ts"] >= recs["r_ts"] - F.lit(RECEIPT_AFTER)) \
        & (pays["l_ts"] <= recs["r_ts"] + F.lit(RECEIPT_BEFORE))
    left = recs.join(pays, cond, "left_anti")
    return left.select(F.col("r_seq").alias("receipt_seq"), F.col("r_tx_id").alias("tx_id"),
                       F.col("r_pay_channel").alias("pay_channel"),
                       F.timestamp_seconds("r_ts").alias("receipt_time"))


def order_payment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order outcome with whether any of its payments was confirmed by a receipt."""
    status = outcomes(first_create_and_pay(order_events(spark, base_dir))).select("order_id", "status")
    pays = payments(spark, base_dir)
    pairs = band_join(pays, receipts(spark, base_dir), "tx_id", "l_ts", "r_ts",
                      RECEIPT_BEFORE, RECEIPT_AFTER, "inner")
    matched = pairs.groupBy(F.col("l_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("matched_receipts"))
    paying = pays.select(F.col("l_order_id").alias("order_id")).distinct().withColumn(
        "has_payment", F.lit(True))
    audit = status.join(paying, "order_id", "left").join(matched, "order_id", "left")
    receipt_status = (F.when(F.col("matched_receipts") > 0, F.lit("matched"))
                      .when(F.col("has_payment"), F.lit("unmatched"))
                      .otherwise(F.lit("no_payment")))
    return audit.select("order_id", "status", receipt_status.alias("receipt_status"),
                        F.coalesce(F.col("matched_receipts"), F.lit(0)).cast("bigint")
                        .alias("matched_receipts"))
