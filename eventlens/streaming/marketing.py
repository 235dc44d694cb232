"""Marketing streams: counts in sliding windows, each given out when its window closes, and the click cap.

A window's count is kept as changes at the windows where it changes, not per window.  Only
changes in windows that are still open, and one click counter per user, ad and day, are carried from
batch to batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import MSG_AD_BLACKLIST
from eventlens.functions.timefmt import day_index, day_start_seconds
from eventlens.operators.arrival import settled_by
from eventlens.operators.limits import number_within_cap
from eventlens.operators.windows import null_safe_join, range_counts, window_bounds
from eventlens.plans.marketing import CLICK_CAP, DAY_MS, FIVE_SECONDS, FIVE_SECONDS_MS, HOUR, UNINSTALL
from eventlens.sources.sinks import stage
from eventlens.sources.tables import AD_CLICK_LOG, MARKET_EVENTS
from eventlens.streaming.alert_table import AlertTable
from eventlens.streaming.gate import ArrivalGate
from eventlens.streaming.io import StreamRun, ensure_folder, read_batches, table_stream, write_batch
from eventlens.streaming.open_rows import OpenRows

WARNING = "user_id bigint, ad_id bigint, day_start timestamp, warned_at timestamp, msg string, final_seq bigint"
COUNTER_DAYS = 2


def counts_at_close(events: DataFrame, run: StreamRun, keys: list[str], time_col: str, size: int, slide: int,
                    per_second: int, counted: Callable[[DataFrame, int, int | None], DataFrame]) -> DataFrame:
    """Counts per ``keys`` and window, written when the window closes, with the event that closed it.

    A window closes at the first event, counted or not, at or past its end, and takes nothing after that.
    ``counted`` picks the rows of a micro-batch that count, given the batch's number and
    latest time.  Returns keys, idx (window end divided by ``slide``), count and final_seq, which
    is null where only the end of the input closes the window.
    """
    spark = events.sparkSession
    kinds = "".join(f"{key} {events.schema[key].dataType.simpleString()}, " for key in keys)
    gate = ArrivalGate(run.path("gate"), ["seq"], time_col)
    result_schema = f"{kinds}idx bigint, count bigint, final_seq bigint"
    ensure_folder(spark, run.path("counts"), result_schema)
    changes = OpenRows(spark, run.path("open"), f"{kinds}lo bigint, hi bigint, w bigint")

    def between(ranges: DataFrame, low: int | None, high: int | None) -> DataFrame:
        lo = F.col("lo") if low is None else F.greatest("lo", F.lit(low + 1))
        hi = F.col("hi") if high is None else F.least("hi", F.lit(high))
        return range_counts(ranges.select(*keys, lo.alias("lo"), hi.alias("hi"), "w"), keys, "lo", "hi", weight="w",
                            max_span=size // slide).withColumn("count", F.col("count").cast("bigint"))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = stage(gate.apply(batch, batch_id), run.job, "rows")
        if gate.time_after is None:
            changes.keep(changes.before(batch_id), batch_id)
            return
        low, high = (None if time is None else time // slide for time in (gate.time_before, gate.time_after))
        first = F.floor(F.col(time_col) / slide) + 1
        new = (counted(rows, batch_id, gate.time_after)
               .select(*keys, F.greatest(first, F.floor(F.col("m") / slide) + 1).alias("lo"), (first + (size // slide - 1)).alias("hi"))
               .filter("lo <= hi").groupBy(*keys, "lo", "hi").agg(F.count("*").alias("w")))
        ranges = stage(changes.before(batch_id).unionByName(new), run.job, "ranges")
        closing = stage(between(ranges, low, high), run.job, "closing")
        ends = settled_by(closing.select("idx").distinct(), F.floor(F.col("idx") * slide / per_second), rows,
                          F.floor(F.col(time_col) / per_second), F.col("seq"))
        # Closing windows grow with the time a batch spans: too many to copy to every task.
        write_batch(closing.join(ends.hint("merge"), "idx").select(*keys, "idx", "count", "final_seq"), run.path("counts"), batch_id)
        still_open = ranges.filter(F.col("hi") > high).withColumn("lo", F.greatest("lo", F.lit(high + 1)))
        changes.keep(still_open.groupBy(*keys, "lo", "hi").agg(F.sum("w").alias("w")), batch_id)

    run.run(events, process)
    last = gate.last_time(spark)
    at_end = between(changes.latest(), None if last is None else last // slide, None)
    return read_batches(spark, run.path("counts"), result_schema).unionByName(at_end.withColumn("final_seq", F.lit(None).cast("bigint")))


def channel_counts_live(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None,
                        size: int = DAY_MS, slide: int = FIVE_SECONDS_MS) -> DataFrame:
    """App-market actions per channel in 1-day windows sliding by 5 s, with the event that closed each window."""
    events = table_stream(spark, base_dir, MARKET_EVENTS, max_files).select("seq", "channel", "behavior", "ts_ms")
    counts = counts_at_close(events, StreamRun(spark, "channel_counts_live", work_dir), ["channel", "behavior"], "ts_ms", size, slide, 1000,
                             lambda rows, batch_id, latest: rows.filter(F.col("behavior") != UNINSTALL))
    start, end = window_bounds(F.col("idx"), size, slide, unit="ms")
    return counts.select(start.alias("window_start"), end.alias("window_end"), "channel", "behavior", "count", "final_seq")


class ClickCap:
    """Numbers the clicks of each user, ad and day across micro-batches and keeps the warnings.

    Only the first ``cap`` clicks pass; the next one raises the warning, in the micro-batch that reads it.
    A day's counters are dropped once the stream is ``COUNTER_DAYS`` days further.
    """

    def __init__(self, run: StreamRun, cap: int):
        self.run, self.cap = run, cap
        ensure_folder(run.spark, run.path("warnings"), WARNING)
        self.counters = OpenRows(run.spark, run.path("counters"), "user_id bigint, ad_id bigint, day bigint, clicks bigint")

    def passing(self, rows: DataFrame, batch_id: int, latest: int | None) -> DataFrame:
        """The clicks of a micro-batch that pass; ``latest`` is the latest time of the stream so far."""
        keys = ["user_id", "ad_id", "day"]
        rows = rows.withColumn("day", day_index(F.col("ts_sec")).cast("bigint"))
        before = self.counters.before(batch_id)
        # At most cap + 1 clicks of a user on an ad are ranked, however many a bot makes.
        ranked = null_safe_join(number_within_cap(rows, keys, ["seq"], self.cap), before, keys, "left")
        ranked = stage(ranked.withColumn("click_no", F.col("click_no") + F.coalesce("clicks", F.lit(0))), self.run.job, "ranked")
        write_batch(ranked.filter(F.col("click_no") == self.cap + 1).select(
            "user_id", "ad_id", F.timestamp_seconds(day_start_seconds(F.col("day"))).alias("day_start"),
            F.timestamp_seconds("ts_sec").alias("warned_at"), F.lit(MSG_AD_BLACKLIST).alias("msg"), F.col("seq").alias("final_seq")),
            self.run.path("warnings"), batch_id)
        added = before.unionByName(rows.groupBy(*keys).agg(F.count("*").alias("clicks"))).groupBy(*keys).agg(F.sum("clicks").alias("clicks"))
        self.counters.keep(added.filter(F.col("day") > day_index(F.lit(latest)) - COUNTER_DAYS), batch_id)
        return ranked.filter(F.col("click_no") <= self.cap)

    def warnings(self, batch_id: int | None = None) -> DataFrame:
        """Warnings of one micro-batch, or of all."""
        folder = self.run.path("warnings")
        return read_batches(self.run.spark, folder if batch_id is None else f"{folder}/batch={batch_id}", WARNING)


def _clicks(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    return table_stream(spark, base_dir, AD_CLICK_LOG, max_files).select("seq", "user_id", "ad_id", "province", "ts_sec")


def ad_clicks_live(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None,
                   cap: int = CLICK_CAP, size: int = HOUR, slide: int = FIVE_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Ad clicks per province in sliding hours, with the event that closed each window, and blacklist warnings."""
    run = StreamRun(spark, "ad_clicks_live", work_dir)
    clicks = ClickCap(run, cap)
    counts = counts_at_close(_clicks(spark, base_dir, max_files), run, ["province"], "ts_sec", size, slide, 1, clicks.passing)
    _, end = window_bounds(F.col("idx"), size, slide)
    return counts.select(end.alias("window_end"), "province", "count", "final_seq"), clicks.warnings()


def ad_blacklist_live(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None,
                      cap: int = CLICK_CAP, alerts: AlertTable | None = None) -> DataFrame:
    """Blacklist warnings alone, each with the click that raised it."""
    run = StreamRun(spark, "ad_blacklist_live", work_dir)
    clicks, gate = ClickCap(run, cap), ArrivalGate(run.path("gate"), ["seq"], "ts_sec")

    def process(batch: DataFrame, batch_id: int) -> None:
        gate.apply(batch, batch_id)
        clicks.passing(batch, batch_id, gate.time_after)
        if alerts:
            alerts.add(clicks.warnings(batch_id), batch_id)

    run.run(_clicks(spark, base_dir, max_files), process)
    return clicks.warnings()


def marketing_counts_live(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Actions per channel and ad clicks per province, each window with the event that closed it."""
    parts = [None if work_dir is None else f"{work_dir}/{part}" for part in ("channels", "provinces")]
    channels = channel_counts_live(spark, base_dir, parts[0], max_files)
    provinces, _ = ad_clicks_live(spark, base_dir, parts[1], max_files)
    return channels.select(F.lit("channel").alias("source"), "window_end", F.col("channel").alias("name"), "behavior", "count", "final_seq").unionByName(
        provinces.select(F.lit("province").alias("source"), "window_end", F.col("province").alias("name"),
                         F.lit(None).cast("string").alias("behavior"), "count", "final_seq"))


def channel_counts_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Channel and action counts in 1-day windows sliding by 5 s, written when each window closes."""
    return channel_counts_live(spark, base_dir, work_dir, max_files).drop("final_seq")


def ad_clicks_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Capped clicks per province in sliding hours, written when each window closes."""
    return ad_clicks_live(spark, base_dir, work_dir, max_files)[0].drop("final_seq")


def ad_blacklist_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Blacklist warnings of the click stream, one per user, ad and day over the cap."""
    return ad_blacklist_live(spark, base_dir, work_dir, max_files).drop("final_seq")
