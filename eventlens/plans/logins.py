"""Login-failure alerts.

A failure is an event of type exactly ``fail``; anything else, null
included, is a non-failure.  Events of a user are scanned in blocks of
``seq`` (arrival order) or of event time, so the attacked account with a
large share of the events does not sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import MSG_LOGIN_PAIR, burst_message
from eventlens.operators.sequences import adjacent_pairs, burst_spans
from eventlens.sources.sinks import write_result
from eventlens.sources.tables import LOGIN_LOG, events

FAIL = "fail"
WITHIN = 2
MIN_FAILS = 2
# Scan blocks: 2^16 consecutive seq values, or one hour of event time.
SEQ_BLOCK = 1 << 16
TIME_BLOCK = 3600


def login_events(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = events(spark, base_dir, LOGIN_LOG, ["seq", "user_id", "event_type", "ts_sec"])
    return ev.withColumn("is_fail", F.coalesce(F.col("event_type") == F.lit(FAIL), F.lit(False)))


def _pairs(ev: DataFrame, block, order, within: int) -> DataFrame:
    pairs = adjacent_pairs(
        ev, ["user_id"], block, order, ["seq", "ts_sec", "is_fail"],
        first=F.col("prev.is_fail"), second=F.col("is_fail"),
        pair=(F.col("ts_sec") - F.col("prev.ts_sec")) < F.lit(within))
    return pairs.select(
        "user_id", F.col("prev.seq").alias("first_seq"),
        F.timestamp_seconds(F.col("prev.ts_sec")).alias("first_fail"),
        F.col("seq").alias("last_seq"), F.timestamp_seconds("ts_sec").alias("last_fail"),
        F.lit(MSG_LOGIN_PAIR).alias("msg"))


def consecutive_failures(ev: DataFrame, within: int = WITHIN) -> DataFrame:
    """A failure whose previous event in arrival order is a failure less than ``within`` earlier.

    The difference is signed, so an out-of-order earlier failure alerts.
    """
    return _pairs(ev, F.floor(F.col("seq") / F.lit(SEQ_BLOCK)), ["seq"], within)


def adjacent_failures(ev: DataFrame, within: int = WITHIN) -> DataFrame:
    """Adjacent failures in event-time order less than ``within`` apart."""
    return _pairs(ev, F.floor(F.col("ts_sec") / F.lit(TIME_BLOCK)), ["ts_sec", "seq"], within)


def failure_bursts(ev: DataFrame, within: int = WITHIN, min_fails: int = MIN_FAILS) -> DataFrame:
    spans = burst_spans(ev, ["user_id"], F.floor(F.col("ts_sec") / F.lit(TIME_BLOCK)), "ts_sec",
                        ["ts_sec", "seq"], "is_fail", within, min_fails)
    return spans.select("user_id", F.timestamp_seconds("first").alias("first_fail"),
                        F.timestamp_seconds("last").alias("last_fail"),
                        F.col("hits").alias("fail_count"), burst_message(F.col("hits")).alias("msg"))


def login_fail_consecutive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two consecutive failures less than 2 s apart, in arrival order."""
    return consecutive_failures(login_events(spark, base_dir))


def login_fail_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two failures adjacent in event time and less than 2 s apart."""
    return adjacent_failures(login_events(spark, base_dir))


def login_fail_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """At least 2 failures in a 2 s span opened by a failure with nothing else inside; written as a table."""
    return write_result(failure_bursts(login_events(spark, base_dir)), "login_fail_bursts")
