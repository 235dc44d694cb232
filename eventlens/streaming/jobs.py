"""Streaming jobs.

Each job reads its table as a stream, passes every micro-batch through
the arrival gate (watermark of each row = latest event time of the rows
that arrived before it) and writes the batch's outputs and side outputs
to folders keyed by batch id.  A stream that has consumed its input gives the
batch job's result for the rows it accepted.

Every job takes ``work_dir`` (checkpoint, state and outputs); running a
job again with the same folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.text import MSG_LOGIN_PAIR
from eventlens.operators.arrival import settled_by
from eventlens.operators.windows import range_counts, window_bounds
from eventlens.plans import logins, orders, pages
from eventlens.plans.behavior import PAGE_VIEW
from eventlens.session import run_folder
from eventlens.sources.access_log import split_access_lines
from eventlens.sources.sinks import stage, write_table
from eventlens.sources.tables import (
    ACCESS_LOG, BEHAVIOR_FEED, BEHAVIOR_LOG, LOGIN_LOG, ORDER_LOG, RECEIPT_LOG)
from eventlens.sources.topic import decode_messages, rejected_messages, valid_records
from eventlens.streaming.alert_table import AlertTable
from eventlens.streaming.gate import ArrivalGate
from eventlens.streaming.io import StreamRun, ensure_folder, read_batches, read_upserts, table_stream, write_batch
from eventlens.streaming.keyed import consecutive_failure_pairs
from eventlens.streaming.open_rows import OpenRows

HOUR = 3600


# ---------------------------------------------------------------- ingest

def ingest_behavior_feed_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Load the behaviour topic continuously into a typed table with quarantine.

    A message is identified by (partition, offset) and loaded once, in whatever
    order messages arrive.
    """
    r = StreamRun(spark, "ingest_behavior_feed_stream", work_dir)
    stream = table_stream(spark, base_dir, BEHAVIOR_FEED, max_files).select(
        "topic_part", "msg_offset", "payload", "arrived_at")
    typed_schema = ("topic_part int, msg_offset bigint, arrived_at timestamp, user_id bigint, "
                    "item_id bigint, category_id bigint, behavior string, ts_sec bigint")
    rejects_schema = "topic_part int, msg_offset bigint, payload string, reason string"
    for folder, schema in (("typed", typed_schema), ("rejects", rejects_schema)):
        ensure_folder(spark, r.path(folder), schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch)
        write_batch(valid_records(decoded), r.path("typed"), batch_id)
        write_batch(rejected_messages(decoded), r.path("rejects"), batch_id)

    r.run(stream, process)
    return read_batches(spark, r.path("typed"), typed_schema)


def ingest_access_log_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Parse arriving access lines into a typed table and a rejects table.

    Lines are identified by seq and loaded once, in whatever order they arrive.
    """
    r = StreamRun(spark, "ingest_access_log_stream", work_dir)
    stream = table_stream(spark, base_dir, ACCESS_LOG, max_files)
    typed_schema = ("seq bigint, ip string, user_name string, event_time timestamp, "
                    "method string, url string")
    rejects_schema = "seq bigint, line string, reason string"
    ensure_folder(spark, r.path("typed"), typed_schema)
    ensure_folder(spark, r.path("rejects"), rejects_schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        split = split_access_lines(batch)
        ok = split.filter(F.col("reason").isNull())
        write_batch(ok.select("seq", "ip", "user_name",
                              F.timestamp_seconds("time_sec").alias("event_time"), "method", "url"),
                    r.path("typed"), batch_id)
        write_batch(split.filter(F.col("reason").isNotNull()).select("seq", "line", "reason"),
                    r.path("rejects"), batch_id)

    r.run(stream, process)
    return read_batches(spark, r.path("typed"), typed_schema)


# ---------------------------------------------------------------- traffic

def _hourly_stream(spark: SparkSession, base_dir: str, job: str, work_dir: str | None, max_files: int | None):
    r = StreamRun(spark, job, work_dir)
    stream = (table_stream(spark, base_dir, BEHAVIOR_LOG, max_files)
              .filter(F.col("ts_sec").isNotNull())
              .select("seq", "user_id", "behavior", "ts_sec"))
    return r, stream, ArrivalGate(r.path("gate"), ["seq"], "ts_sec")


def _accept_hourly(gated: DataFrame) -> DataFrame:
    """Page views whose hour had not closed when they arrived (hour end > watermark)."""
    hour_idx = F.floor(F.col("ts_sec") / F.lit(HOUR)) + 1
    return (gated.filter(F.col("behavior") == F.lit(PAGE_VIEW))
            .withColumn("hour_idx", hour_idx)
            .filter(F.col("m").isNull() | (F.col("hour_idx") * F.lit(HOUR) > F.col("m")))
            .select("seq", "user_id", "hour_idx"))


def _hourly_job(spark: SparkSession, base_dir: str, job: str, work_dir: str | None, max_files: int | None,
                keys: list[str], count) -> DataFrame:
    """Count accepted page views once per hour, when the hour closes.

    ``keys`` (the hour, and the user where users are counted) are what is carried from batch
    to batch, with their views, until the hour closes.
    """
    r, stream, gate = _hourly_stream(spark, base_dir, job, work_dir, max_files)
    out_schema = "hour_idx bigint, count bigint"
    ensure_folder(spark, r.path("emitted"), out_schema)
    open_hours = OpenRows(spark, r.path("open"), "".join(f"{key} bigint, " for key in keys) + "views bigint")

    def process(batch: DataFrame, batch_id: int) -> None:
        new = _accept_hourly(gate.apply(batch, batch_id)).groupBy(*keys).agg(F.count("*").alias("views"))
        views = open_hours.before(batch_id).unionByName(new).groupBy(*keys).agg(F.sum("views").alias("views"))
        is_closed = F.coalesce(F.col("hour_idx") * F.lit(HOUR) <= F.lit(gate.time_after), F.lit(False))
        views = stage(views.withColumn("closed", is_closed), job, "views")
        write_batch(views.filter("closed").groupBy("hour_idx").agg(count.alias("count")), r.path("emitted"), batch_id)
        open_hours.keep(views.filter("NOT closed").drop("closed"), batch_id)

    r.run(stream, process)
    # End of input: hours still open close now.
    final = read_batches(spark, r.path("emitted"), out_schema).unionByName(open_hours.latest().groupBy("hour_idx").agg(count.alias("count")))
    return final.select(F.timestamp_seconds(F.col("hour_idx") * F.lit(HOUR)).alias("window_end"), "count")


def page_views_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Hourly page views emitted once per hour when the hour closes; late views are dropped."""
    return _hourly_job(spark, base_dir, "page_views_stream", work_dir, max_files, ["hour_idx"], F.sum("views"))


def unique_visitors_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Exact hourly distinct visitors emitted when the hour closes; late views are dropped."""
    return _hourly_job(spark, base_dir, "unique_visitors_stream", work_dir, max_files, ["hour_idx", "user_id"], F.count("*"))


def unique_visitors_bitmap_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                  max_files: int | None = None) -> DataFrame:
    """Hashed-bitmap visitors per hour, upserted into a table keyed by hour after every batch.

    The hours a batch touches are recounted and their partitions of the upsert
    table replaced (dynamic partition overwrite), so a replayed batch rewrites
    the same rows and leaves the table unchanged.  The (hour, offset) pairs of hours
    that are still open are carried from batch to batch.
    """
    r, stream, gate = _hourly_stream(spark, base_dir, "unique_visitors_bitmap_upsert", work_dir, max_files)
    open_pairs = OpenRows(spark, r.path("pairs"), "hour_idx bigint, offset bigint")
    table = r.path("latest_count")

    def process(batch: DataFrame, batch_id: int) -> None:
        new = _accept_hourly(gate.apply(batch, batch_id)).select("hour_idx", bitmap_offset(F.col("user_id")).alias("offset")).distinct()
        new = stage(new, r.job, "pairs")
        pairs = stage(open_pairs.before(batch_id).unionByName(new).distinct(), r.job, "all_pairs")
        counts = pairs.join(new.select("hour_idx").distinct(), "hour_idx", "left_semi").groupBy("hour_idx").agg(F.count("*").alias("count"))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour_idx").parquet(table))
        is_closed = F.coalesce(F.col("hour_idx") * F.lit(HOUR) <= F.lit(gate.time_after), F.lit(False))
        open_pairs.keep(pairs.filter(~is_closed), batch_id)

    r.run(stream, process)
    latest = read_upserts(spark, table, "count bigint, hour_idx bigint", "hour_idx")
    return latest.select(F.timestamp_seconds(F.col("hour_idx") * F.lit(HOUR)).alias("window_end"),
                         "count")


# ---------------------------------------------------------------- windows

def _suffix_range(gated: DataFrame, time_col: str, size: int, slide: int, lateness: int = 0):
    """Window-index range [lo, hi] a row counts in: its windows ending after ``m - lateness``."""
    k = size // slide
    first = F.floor(F.col(time_col) / F.lit(slide)) + F.lit(1)
    lo = F.when(F.col("m").isNull(), first).otherwise(
        F.greatest(first, F.floor((F.col("m") - F.lit(lateness)) / F.lit(slide)) + F.lit(1)))
    return gated.withColumn("lo", lo).withColumn("hi", first + F.lit(k - 1))


# ---------------------------------------------------------------- logins

def login_fail_consecutive_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                  max_files: int | None = None) -> DataFrame:
    """Alert in the batch the second of two consecutive close failures arrives (arrival order)."""
    r = StreamRun(spark, "login_fail_consecutive_stream", work_dir)
    ev = table_stream(spark, base_dir, LOGIN_LOG, max_files).select(
        "seq", "user_id", "ts_sec",
        F.coalesce(F.col("event_type") == F.lit(logins.FAIL), F.lit(False)).alias("is_fail"))
    alerts = consecutive_failure_pairs(ev, logins.WITHIN)
    schema = "user_id bigint, first_seq bigint, first_ts bigint, last_seq bigint, last_ts bigint"
    ensure_folder(spark, r.path("alerts"), schema)
    r.run(alerts, lambda batch, batch_id: write_batch(batch, r.path("alerts"), batch_id))
    out = read_batches(spark, r.path("alerts"), schema)
    return out.select("user_id", "first_seq", F.timestamp_seconds("first_ts").alias("first_fail"),
                      "last_seq", F.timestamp_seconds("last_ts").alias("last_fail"),
                      F.lit(MSG_LOGIN_PAIR).alias("msg"))


def accepted_stream(spark: SparkSession, base_dir: str, table: str, columns: list[str],
                     job: str, work_dir: str | None, max_files: int | None, late) -> DataFrame:
    """Run ``table`` as a stream through the gate and return the rows not late by ``late(ts, m)``."""
    r = StreamRun(spark, job, work_dir)
    stream = table_stream(spark, base_dir, table, max_files).select(*columns)
    gate = ArrivalGate(r.path("gate"), ["seq"], "ts_sec")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stream.schema.fields)
    ensure_folder(spark, r.path("accepted"), schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        gated = gate.apply(batch, batch_id)
        keep = F.col("m").isNull() | ~late(F.col("ts_sec"), F.col("m"))
        write_batch(gated.filter(keep).select(*columns), r.path("accepted"), batch_id)

    r.run(stream, process)
    return read_batches(spark, r.path("accepted"), schema)


LOGIN_DISORDER = 3


# ---------------------------------------------------------------- orders

def order_timeouts_live(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None,
                        alerts: AlertTable | None = None) -> DataFrame:
    """Paid or timed out per create, with the event that settled each timeout; timeouts are a separate output.

    A payment settles its creates when it arrives; the first event of any order that
    reaches a deadline settles a timeout.  Payments behind the stream are ignored, so only
    creates whose deadline is still ahead are carried from batch to batch.
    """
    run = StreamRun(spark, "order_timeouts", work_dir)
    stream = table_stream(spark, base_dir, ORDER_LOG, max_files).select("seq", "order_id", "event_type", "ts_sec")
    gate = ArrivalGate(run.path("gate"), ["seq"], "ts_sec")
    schema = ("create_seq bigint, order_id bigint, create_time timestamp, deadline timestamp, "
              "pay_time timestamp, status string, msg string, final_seq bigint")
    for name in (orders.PAID, orders.TIMEOUT):
        ensure_folder(spark, run.path(name), schema)
    waiting = OpenRows(spark, run.path("waiting"), "seq bigint, order_id bigint, event_type string, ts_sec bigint")

    def process(batch: DataFrame, batch_id: int) -> None:
        gated = gate.apply(batch, batch_id)
        accepted = gated.filter(F.col("m").isNull() | (F.col("ts_sec") >= F.col("m"))).drop("m").persist()
        relevant = accepted.filter(F.col("event_type").isin(orders.CREATE, orders.PAY))
        found = stage(orders.payment_timeouts(waiting.before(batch_id).unionByName(relevant)), run.job, "found")
        is_paid = F.col("status") == orders.PAID
        is_due = F.coalesce(F.unix_seconds("deadline") <= F.lit(gate.time_after), F.lit(False))
        write_batch(found.filter(is_paid).withColumn("final_seq", F.lit(None).cast("bigint")), run.path(orders.PAID), batch_id)
        timeouts = settled_by(found.filter(~is_paid & is_due), F.unix_seconds("deadline"), accepted, F.col("ts_sec"), F.col("seq"))
        write_batch(timeouts, run.path(orders.TIMEOUT), batch_id)
        if alerts:
            alerts.add(read_batches(spark, f"{run.path(orders.TIMEOUT)}/batch={batch_id}", schema), batch_id)
        waiting.keep(found.filter(~is_paid & ~is_due).select(
            F.col("create_seq").alias("seq"), "order_id", F.lit(orders.CREATE).alias("event_type"),
            F.unix_seconds("create_time").alias("ts_sec")), batch_id)
        accepted.unpersist()

    run.run(stream, process)
    at_end = orders.payment_timeouts(waiting.latest()).withColumn("final_seq", F.lit(None).cast("bigint"))
    if alerts:
        alerts.add_at_end(at_end)
    return read_batches(spark, run.path(orders.PAID), schema).unionByName(read_batches(spark, run.path(orders.TIMEOUT), schema)).unionByName(at_end)


def order_timeouts_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Paid or timed out per create on the in-order stream."""
    return order_timeouts_live(spark, base_dir, work_dir, max_files).drop("final_seq")


def tx_reconcile_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Payments and receipts reconciled from two in-order streams; three outputs by status."""
    root = (work_dir or run_folder(spark, "tx_reconcile_stream")).rstrip("/")
    pays = accepted_stream(spark, base_dir, ORDER_LOG,
                            ["seq", "order_id", "event_type", "tx_id", "ts_sec"], "tx_pays",
                            f"{root}/pays", max_files, lambda ts, m: ts < m)
    recs = accepted_stream(spark, base_dir, RECEIPT_LOG, ["seq", "tx_id", "pay_channel", "ts_sec"],
                            "tx_receipts", f"{root}/receipts", max_files, lambda ts, m: ts < m)
    pays = pays.filter((F.col("event_type") == F.lit(orders.PAY)) & (F.col("tx_id") != F.lit(""))) \
        .select(F.col("seq").alias("l_seq"), F.col("order_id").alias("l_order_id"),
                F.col("tx_id").alias("l_tx_id"), F.col("ts_sec").alias("l_ts"))
    recs = recs.select(F.col("seq").alias("r_seq"), F.col("tx_id").alias("r_tx_id"),
                       F.col("pay_channel").alias("r_pay_channel"), F.col("ts_sec").alias("r_ts"))
    result = orders.reconciliation(pays, recs)
    return write_table(result, f"{run_folder(spark, 'tx_reconcile_stream')}/out", ["status"],
                       result.columns)


# ---------------------------------------------------------------- pages

WINDOW_BLOCK, URL_PARTS = 720, 16


def page_window_counts_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              max_files: int | None = None, size: int = pages.SIZE, slide: int = pages.SLIDE,
                              lateness: int = pages.LATENESS) -> DataFrame:
    """GET counts per (window, url), kept in a table that late lines revise in place.

    Each parsed line's watermark is the latest time of earlier parsed lines
    minus 1 s.  A GET line counts in its windows that are still open or
    within their lateness.  Per batch, the windows its lines reach are
    recounted and their partitions of the table (blocks of window ends) replaced.
    """
    r = StreamRun(spark, "page_window_counts_upsert", work_dir)
    gate = ArrivalGate(r.path("gate"), ["seq"], "time_sec")
    ranges_schema = "url string, lo bigint, hi bigint, w bigint"
    ensure_folder(spark, r.path("ranges"), ranges_schema)
    table = r.path("page_window_counts")
    blocks = F.explode(F.sequence(F.floor(F.col("lo") / WINDOW_BLOCK), F.floor(F.col("hi") / WINDOW_BLOCK))).alias("wblock")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = split_access_lines(batch).filter(F.col("reason").isNull()).select("seq", "time_sec", "method", "url").persist()
        gated = gate.apply(parsed, batch_id).withColumn("m", F.col("m") - F.lit(pages.DISORDER))
        gets = _suffix_range(gated.filter(F.col("method") == F.lit(pages.GET)), "time_sec", size, slide, lateness)
        ranges = gets.filter(F.col("lo") <= F.col("hi")).groupBy("url", "lo", "hi").agg(F.count(F.lit(1)).alias("w"))
        write_batch(ranges, r.path("ranges"), batch_id)
        parsed.unpersist()
        history = read_batches(spark, r.path("ranges"), ranges_schema, before=batch_id + 1, with_batch=True)
        touched = history.filter(F.col("batch_id") == batch_id).select(blocks).distinct()
        # A range spans at most two blocks: an equi-join on its blocks.  Ranges are
        # aggregated per batch, so (batch, url, lo, hi) names one range row.
        reaching = history.select("*", blocks).join(touched, "wblock", "left_semi").drop("wblock").distinct().drop("batch_id")
        counts = range_counts(reaching, ["url"], "lo", "hi", weight="w", max_span=size // slide) \
            .withColumn("wblock", F.floor(F.col("idx") / WINDOW_BLOCK)).join(touched, "wblock", "left_semi")
        start, end = window_bounds(F.col("idx"), size, slide)
        counts = counts.select("wblock", start.alias("window_start"), end.alias("window_end"), "url", F.col("count").cast("bigint").alias("count"))
        # Each replaced partition is written by several tasks, in a bounded number of files.
        (counts.repartition("wblock", F.pmod(F.hash("url"), F.lit(URL_PARTS))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("wblock").parquet(table))

    r.run(table_stream(spark, base_dir, ACCESS_LOG, max_files), process)
    return read_upserts(spark, table, "window_start timestamp, window_end timestamp, url string, count bigint, wblock bigint", "wblock").drop("wblock")
