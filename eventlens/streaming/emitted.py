"""Streams that say when each result was settled.

Every result is emitted once, in the micro-batch that reads the event after which it cannot
change, and names that event's ``seq``.  Results that only the end of the input
settles name none and come with the last micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import burst_message
from eventlens.operators.arrival import settled_by
from eventlens.operators.reconcile import MATCHED, UNMATCHED_LEFT, UNMATCHED_RIGHT
from eventlens.operators.sequences import hit_spans
from eventlens.plans import logins, orders
from eventlens.sources.sinks import stage, write_result
from eventlens.sources.tables import LOGIN_LOG, ORDER_LOG, RECEIPT_LOG
from eventlens.streaming.alert_table import AlertTable
from eventlens.streaming.gate import ArrivalGate
from eventlens.streaming.io import StreamRun, ensure_folder, read_batches, table_stream, write_batch
from eventlens.streaming.jobs import LOGIN_DISORDER, accepted_stream
from eventlens.streaming.open_rows import OpenRows

FIRST = "struct<ts_sec: bigint, seq: bigint>"
GRACE = 600


def _status_rows(firsts: DataFrame, grace: int) -> DataFrame:
    """Outcome rows of the stream form: a payment past the grace gives timeout and create_missing."""
    c, p = F.col("c"), F.col("p")
    limit = orders.TIMEOUT_SECONDS
    both = c.isNotNull() & p.isNotNull()
    statuses = (
        F.when(both & (p < c + F.lit(limit)), F.array(F.lit(orders.PAID)))
        .when(both & (p < c + F.lit(limit + grace)), F.array(F.lit(orders.PAID_LATE)))
        .when(both, F.array(F.lit(orders.TIMEOUT), F.lit(orders.CREATE_MISSING)))
        .when(p.isNotNull(), F.array(F.lit(orders.CREATE_MISSING)))
        .otherwise(F.array(F.lit(orders.TIMEOUT))))
    rows = firsts.select("*", F.explode(statuses).alias("status"))
    msg = (F.when(F.col("status") == orders.PAID, F.lit(orders.MSG_PAID))
           .when(F.col("status") == orders.PAID_LATE, F.lit(orders.MSG_PAID_LATE))
           .when(F.col("status") == orders.CREATE_MISSING, F.lit(orders.MSG_CREATE_MISSING))
           .otherwise(F.lit(orders.MSG_ORDER_TIMEOUT)))
    return rows.select("order_id", "status", F.timestamp_seconds(c).alias("create_time"),
                       F.timestamp_seconds(p).alias("pay_time"), msg.alias("msg"), "c", "p")


def _first(event_type: str) -> Column:
    return F.min(F.when(F.col("event_type") == event_type, F.struct("ts_sec", "seq")))


def _order_outcomes(spark: SparkSession, base_dir: str, work_dir: str | None, max_files: int | None,
                    grace: int) -> tuple[DataFrame, DataFrame]:
    """Outcomes as they are emitted, and each order's first create and pay.

    An order whose create and pay are both known is settled by the later of them; a create
    without a timely pay by the first event of any order that reaches create + 15 min + ``grace``.
    Only creates that still wait for that time are carried from batch to batch.  An order counts once,
    so earlier events of the orders in a batch are looked up by their range of ids.
    Paid orders and exceptions are separate outputs.
    """
    run = StreamRun(spark, "order_status_emitted", work_dir)
    stream = table_stream(spark, base_dir, ORDER_LOG, max_files).select("seq", "order_id", "event_type", "ts_sec")
    gate = ArrivalGate(run.path("gate"), ["seq"], "ts_sec")
    known_schema, out_schema = f"order_id bigint, c {FIRST}, p {FIRST}", "order_id bigint, status string, final_seq bigint"
    for folder, schema in (("known", known_schema), ("paid", out_schema), ("exceptions", out_schema)):
        ensure_folder(spark, run.path(folder), schema)
    waiting = OpenRows(spark, run.path("waiting"), f"order_id bigint, c {FIRST}")
    limit, expiry = orders.TIMEOUT_SECONDS, orders.TIMEOUT_SECONDS + grace
    c, p = F.col("c.ts_sec"), F.col("p.ts_sec")

    def process(batch: DataFrame, batch_id: int) -> None:
        gated = gate.apply(batch, batch_id)
        accepted = gated.filter(F.col("m").isNull() | (F.col("ts_sec") >= F.col("m"))).persist()
        write_batch(accepted.filter(F.col("event_type").isin(orders.CREATE, orders.PAY)).groupBy("order_id")
                    .agg(_first(orders.CREATE).alias("c"), _first(orders.PAY).alias("p")), run.path("known"), batch_id)
        new = read_batches(spark, f"{run.path('known')}/batch={batch_id}", known_schema)
        low, high = new.agg(F.min("order_id"), F.max("order_id")).first()
        earlier = (read_batches(spark, run.path("known"), known_schema, before=batch_id)
                   .filter(F.col("order_id").between(low, high)).join(new, "order_id", "left_semi")
                   .groupBy("order_id").agg(F.min("c").alias("old_c"), F.min("p").alias("old_p")))
        # Accepted events never go back in time, so the first create and the first pay stay the earliest.
        touched = new.join(earlier, "order_id", "left").select(
            "order_id", "old_c", "old_p", F.coalesce("old_c", "c").alias("c"), F.coalesce("old_p", "p").alias("p")).persist()
        status = F.when(p < c + limit, orders.PAID).when(p < c + expiry, orders.PAID_LATE).otherwise(orders.CREATE_MISSING)
        both = touched.filter("c IS NOT NULL AND p IS NOT NULL AND (old_c IS NULL OR old_p IS NULL)").select(
            "order_id", status.alias("status"), F.greatest("c.seq", "p.seq").alias("final_seq"))
        creates = waiting.before(batch_id).unionByName(touched.filter("c IS NOT NULL AND old_c IS NULL").select("order_id", "c"))
        pays = touched.filter("p IS NOT NULL").select("order_id", "p")
        unpaid = creates.join(pays, "order_id", "left").filter(p.isNull() | (p >= c + expiry)).select("order_id", "c").persist()
        due = c + expiry <= F.lit(gate.time_after)
        timeouts = settled_by(unpaid.filter(due), c + expiry, accepted, F.col("ts_sec"), F.col("seq")).select(
            "order_id", F.lit(orders.TIMEOUT).alias("status"), "final_seq")
        write_batch(both.filter(F.col("status") == orders.PAID), run.path("paid"), batch_id)
        write_batch(both.filter(F.col("status") != orders.PAID).unionByName(timeouts), run.path("exceptions"), batch_id)
        waiting.keep(unpaid.filter(~due), batch_id)
        for table in (unpaid, touched, accepted):
            table.unpersist()

    run.run(stream, process)
    settled = [read_batches(spark, run.path(name), out_schema, with_batch=True) for name in ("paid", "exceptions")]
    known = read_batches(spark, run.path("known"), known_schema)
    firsts = known.groupBy("order_id").agg(F.min("c").alias("c"), F.min("p").alias("p"))
    never_created = firsts.filter("c IS NULL")
    pending = waiting.latest().select("order_id", F.lit(orders.TIMEOUT).alias("status")).unionByName(
        never_created.select("order_id", F.lit(orders.CREATE_MISSING).alias("status")))
    at_end = pending.select("*", F.lit(None).cast("bigint").alias("final_seq"), F.lit(gate.last_batch(spark)).cast("bigint").alias("batch_id"))
    emitted = settled[0].unionByName(settled[1]).unionByName(at_end)
    return emitted, firsts.select("order_id", F.col("c.ts_sec").alias("c"), F.col("p.ts_sec").alias("p"))


def order_status_emitted(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                         max_files: int | None = None, grace: int = GRACE) -> DataFrame:
    """Order outcomes with the event that settled them and the micro-batch that emitted them."""
    return _order_outcomes(spark, base_dir, work_dir, max_files, grace)[0]


def order_status_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                        max_files: int | None = None, grace: int = GRACE) -> DataFrame:
    """Four-way order outcome on the in-order stream with a finite grace for late payments.

    Outcomes are emitted while the stream runs.  The returned final result, written with one output
    per status, gives every row of an order its create and pay times as known at the end.
    """
    _, firsts = _order_outcomes(spark, base_dir, work_dir, max_files, grace)
    result = _status_rows(firsts, grace).drop("c", "p")
    return write_result(result, "order_status_stream", ["status"])


def login_fail_bursts_emitted(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Failure bursts with the event that settled them and the micro-batch that emitted them.

    Events at or more than 3 s behind the stream are ignored, so nothing can fall into a span of 2 s any
    more once an event is 5 s later than its start.  Only events that can still belong to a
    later span are carried from batch to batch.
    """
    run = StreamRun(spark, "login_fail_bursts_emitted", work_dir)
    stream = table_stream(spark, base_dir, LOGIN_LOG, max_files).select("seq", "user_id", "event_type", "ts_sec")
    gate = ArrivalGate(run.path("gate"), ["seq"], "ts_sec")
    out_schema = "user_id bigint, first_fail timestamp, last_fail timestamp, fail_count bigint, final_seq bigint"
    ensure_folder(spark, run.path("alerts"), out_schema)
    recent = OpenRows(spark, run.path("recent"), "seq bigint, user_id bigint, ts_sec bigint, is_fail boolean")
    settles_after = logins.WITHIN + LOGIN_DISORDER

    def spans_of(events: DataFrame) -> DataFrame:
        return hit_spans(events, ["user_id"], F.floor(F.col("ts_sec") / F.lit(logins.TIME_BLOCK)), "ts_sec",
                         ["ts_sec", "seq"], "is_fail", logins.WITHIN)

    def alerts(spans: DataFrame) -> DataFrame:
        return spans.filter((F.col("hits") >= logins.MIN_FAILS) & ~F.col("cancelled")).select(
            "user_id", F.timestamp_seconds("first").alias("first_fail"), F.timestamp_seconds("last").alias("last_fail"),
            F.col("hits").alias("fail_count"))

    def process(batch: DataFrame, batch_id: int) -> None:
        gated = gate.apply(batch, batch_id)
        accepted = gated.filter(F.col("m").isNull() | (F.col("ts_sec") > F.col("m") - LOGIN_DISORDER)).select(
            "seq", "user_id", "ts_sec", F.coalesce(F.col("event_type") == logins.FAIL, F.lit(False)).alias("is_fail"))
        events = recent.before(batch_id).unionByName(accepted).persist()
        settled = stage(spans_of(events).filter(F.col("first") + settles_after <= F.lit(gate.time_after)), run.job, "settled")
        found = settled_by(alerts(settled), F.unix_seconds("first_fail") + settles_after, events, F.col("ts_sec"), F.col("seq"))
        write_batch(found, run.path("alerts"), batch_id)
        done = settled.groupBy(F.col("user_id").alias("done_user")).agg(F.max("last_row").alias("last_row"))
        rest = (events.filter(F.col("ts_sec") + settles_after > F.lit(gate.time_after))
                .join(done, F.col("user_id").eqNullSafe(F.col("done_user")), "left")
                .filter(F.col("last_row").isNull() | (F.struct("ts_sec", "seq") > F.col("last_row"))))
        recent.keep(rest.select("seq", "user_id", "ts_sec", "is_fail"), batch_id)
        events.unpersist()

    run.run(stream, process)
    emitted = read_batches(spark, run.path("alerts"), out_schema, with_batch=True)
    at_end = alerts(spans_of(recent.latest())).select(
        "*", F.lit(None).cast("bigint").alias("final_seq"), F.lit(gate.last_batch(spark)).cast("bigint").alias("batch_id"))
    return emitted.unionByName(at_end)


def login_fail_bursts_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Failure bursts of the login stream, ignoring events at or more than 3 s behind it."""
    found = login_fail_bursts_emitted(spark, base_dir, work_dir, max_files)
    return found.select("user_id", "first_fail", "last_fail", "fail_count", burst_message(F.col("fail_count")).alias("msg"))


PAIR = "status string, tx_id string, pay_seq bigint, pay_ts bigint, receipt_seq bigint, receipt_ts bigint, final_seq bigint"


def tx_reconcile_live(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None,
                      alerts: AlertTable | None = None) -> DataFrame:
    """Payments and receipts matched as both streams run, with the event that settled each leftover.

    Each stream first drops its late rows, then Spark joins the two accepted streams.  The
    watermarks on both sides let it forget a row and emit it as a leftover once no partner can come.
    A call takes in all that has arrived since the one before; what only the end of the
    input settles is returned, not written.  Matches and both kinds of leftovers are separate outputs.
    """
    run = StreamRun(spark, "tx_reconcile_emitted", work_dir)
    after, before = orders.RECEIPT_AFTER, orders.RECEIPT_BEFORE
    order_events = accepted_stream(spark, base_dir, ORDER_LOG, ["seq", "event_type", "tx_id", "ts_sec"], "tx_pays",
                                   run.path("orders"), max_files, lambda ts, m: ts < m)
    receipts = accepted_stream(spark, base_dir, RECEIPT_LOG, ["seq", "tx_id", "ts_sec"], "tx_receipts",
                               run.path("receipts"), max_files, lambda ts, m: ts < m)

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("seq").alias(f"{name}_seq"), F.col("tx_id").alias(f"{name}_tx"), F.col("ts_sec").alias(f"{name}_ts"))

    def live(rows: DataFrame, part: str) -> DataFrame:
        return spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(run.path(f"{part}/accepted"))

    def pays_of(rows: DataFrame) -> DataFrame:
        return side(rows.filter((F.col("event_type") == orders.PAY) & (F.col("tx_id") != "")), "pay")

    def settled(leftovers: DataFrame) -> DataFrame:
        """Name the event of the other stream after which no partner could come."""
        found = []
        for status, others, deadline in ((UNMATCHED_LEFT, receipts, F.col("pay_ts") + after + 1),
                                         (UNMATCHED_RIGHT, order_events, F.col("receipt_ts") + before + 1)):
            rows = leftovers.filter(F.col("status") == status)
            earliest = rows.agg(F.min(deadline)).first()[0]
            found.append(settled_by(rows, deadline, others.filter(F.col("ts_sec") >= F.lit(earliest)), F.col("ts_sec"), F.col("seq")))
        return found[0].unionByName(found[1])

    status = F.when(F.col("pay_seq").isNull(), UNMATCHED_RIGHT).when(F.col("receipt_seq").isNull(), UNMATCHED_LEFT).otherwise(MATCHED)
    columns = [status.alias("status"), F.coalesce("pay_tx", "receipt_tx").alias("tx_id"), "pay_seq", "pay_ts", "receipt_seq", "receipt_ts"]
    # Accepted rows can be as old as the latest one, so the watermark stays a second behind.
    pay_side = pays_of(live(order_events, "orders")).withColumn("pay_at", F.timestamp_seconds("pay_ts")).withWatermark("pay_at", "1 second")
    receipt_side = side(live(receipts, "receipts"), "receipt").withColumn("receipt_at", F.timestamp_seconds("receipt_ts")).withWatermark("receipt_at", "1 second")
    in_time = F.expr(f"receipt_at BETWEEN pay_at - INTERVAL {before} SECONDS AND pay_at + INTERVAL {after} SECONDS")
    joined = pay_side.join(receipt_side, (F.col("pay_tx") == F.col("receipt_tx")) & in_time, "full_outer").select(*columns)
    outputs = (MATCHED, UNMATCHED_LEFT, UNMATCHED_RIGHT)
    for name in outputs:
        ensure_folder(spark, run.path(name), PAIR)

    def process(batch: DataFrame, batch_id: int) -> None:
        matches = batch.filter(F.col("status") == MATCHED).withColumn("final_seq", F.lit(None).cast("bigint"))
        write_batch(matches, run.path(MATCHED), batch_id)
        leftovers = settled(batch.filter(F.col("status") != MATCHED)).persist()
        for name in outputs[1:]:
            write_batch(leftovers.filter(F.col("status") == name), run.path(name), batch_id)
        if alerts:
            alerts.add(leftovers, batch_id)
        leftovers.unpersist()

    run.run(joined, process)
    emitted = read_batches(spark, run.path(MATCHED), PAIR)
    for name in outputs[1:]:
        emitted = emitted.unionByName(read_batches(spark, run.path(name), PAIR))
    # Whatever has not come out has no partner so far: the end of the input settles it.
    pays = pays_of(order_events).join(emitted.select("pay_seq"), "pay_seq", "left_anti")
    rest = pays.unionByName(side(receipts, "receipt").join(emitted.select("receipt_seq"), "receipt_seq", "left_anti"), allowMissingColumns=True)
    at_end = settled(rest.select(*columns))
    if alerts:
        alerts.add_at_end(at_end)
    return emitted.unionByName(at_end)


def tx_reconcile_emitted(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Matched payments and receipts and both kinds of leftovers, with the event that settled each leftover."""
    return tx_reconcile_live(spark, base_dir, work_dir, max_files).drop("pay_ts", "receipt_ts")


def login_fail_pattern_live(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None,
                            alerts: AlertTable | None = None) -> DataFrame:
    """Event-time adjacent close failures with the event that settled each, ignoring events 3 s or more behind.

    A pair is final, and written, once the stream is 3 s past its second failure.  Older events than the
    ones a later failure can pair with are not carried on.
    """
    run = StreamRun(spark, "login_fail_pattern_stream", work_dir)
    stream = table_stream(spark, base_dir, LOGIN_LOG, max_files).select("seq", "user_id", "event_type", "ts_sec")
    gate = ArrivalGate(run.path("gate"), ["seq"], "ts_sec")
    schema = "user_id bigint, first_seq bigint, first_fail timestamp, last_seq bigint, last_fail timestamp, msg string, final_seq bigint"
    ensure_folder(spark, run.path("alerts"), schema)
    recent = OpenRows(spark, run.path("recent"), "seq bigint, user_id bigint, ts_sec bigint, is_fail boolean")

    def final_at(latest: int | None) -> Column:
        return F.coalesce(F.unix_seconds("last_fail") + LOGIN_DISORDER <= F.lit(latest), F.lit(False))

    def process(batch: DataFrame, batch_id: int) -> None:
        gated = gate.apply(batch, batch_id)
        accepted = gated.filter(F.col("m").isNull() | (F.col("ts_sec") > F.col("m") - LOGIN_DISORDER)).select(
            "seq", "user_id", "ts_sec", F.coalesce(F.col("event_type") == logins.FAIL, F.lit(False)).alias("is_fail"))
        events = stage(recent.before(batch_id).unionByName(accepted), run.job, "events")
        pairs = logins.adjacent_failures(events)
        found = settled_by(pairs.filter(final_at(gate.time_after) & ~final_at(gate.time_before)),
                           F.unix_seconds("last_fail") + LOGIN_DISORDER, events, F.col("ts_sec"), F.col("seq"))
        write_batch(found, run.path("alerts"), batch_id)
        if alerts:
            alerts.add(read_batches(spark, f"{run.path('alerts')}/batch={batch_id}", schema), batch_id)
        recent.keep(events.filter(F.col("ts_sec") + LOGIN_DISORDER + logins.WITHIN > F.lit(gate.time_after)), batch_id)

    run.run(stream, process)
    pending = logins.adjacent_failures(recent.latest()).filter(~final_at(gate.last_time(spark))).withColumn(
        "final_seq", F.lit(None).cast("bigint"))
    if alerts:
        alerts.add_at_end(pending)
    return read_batches(spark, run.path("alerts"), schema).unionByName(pending)


def login_fail_pattern_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Event-time adjacent close failures of the login stream."""
    return login_fail_pattern_live(spark, base_dir, work_dir, max_files).drop("final_seq")
