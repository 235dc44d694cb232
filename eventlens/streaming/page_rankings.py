"""The page-ranking stream: a ranking when a window closes, a revised one after each late line.

Only windows that can still change are carried from batch to batch: the counts of their pages as
ranges of windows, and the last ranking of each closed one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import REPORT_URL_LABEL, topn_report
from eventlens.operators.arrival import settled_by
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import range_counts_at
from eventlens.operators.windows import range_counts, window_bounds
from eventlens.plans import pages
from eventlens.sources.access_log import split_access_lines
from eventlens.sources.sinks import stage
from eventlens.sources.tables import ACCESS_LOG
from eventlens.streaming.gate import ArrivalGate
from eventlens.streaming.io import StreamRun, ensure_folder, read_batches, table_stream, write_batch
from eventlens.streaming.open_rows import OpenRows

RANKING = "idx bigint, revision bigint, rank int, url string, count bigint, final_seq bigint"
RANGES = "url string, lo bigint, hi bigint, w bigint"
LATE_LINES = "seq bigint, ip string, event_time timestamp, method string, url string"


def revise(rankings: DataFrame, late: DataFrame, n: int) -> DataFrame:
    """The top ``n`` of every window after each of its late lines.

    ``rankings`` holds the last ranking of each window (idx, revision, url, count), ``late`` the late lines
    (idx, seq, url, count) with the page's count after the line.  A line raises one page by one,
    so the new top is found among the old top and that page.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, revision, top = None, 0, {}
        for batch in batches:
            rows = []
            for idx, seq, last, url, count in zip(*(batch[name].to_pylist() for name in ("idx", "seq", "revision", "url", "count"))):
                if idx != window:
                    window, revision, top = idx, 0, {}
                top[url] = count
                if seq is None:
                    revision = last
                    continue
                revision += 1
                best = sorted(top.items(), key=lambda page: (-page[1], page[0]))[:n]
                top = dict(best)
                rows += [(idx, revision, rank, *page, seq) for rank, page in enumerate(best, 1)]
            columns = zip(*rows) if rows else [[]] * 6
            types = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["idx", "revision", "rank", "url", "count", "final_seq"])

    no_seq, no_revision = F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("revision")
    touched = rankings.join(late.select("idx").distinct(), "idx", "left_semi")
    both = touched.select("idx", no_seq, "revision", "url", "count").unionByName(late.select("idx", "seq", no_revision, "url", "count"))
    return both.repartition("idx").sortWithinPartitions("idx", F.asc_nulls_first("seq")).mapInArrow(fold, RANKING)


def page_rankings(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None,
                  size: int = pages.SIZE, slide: int = pages.SLIDE, lateness: int = pages.LATENESS, n: int = pages.TOP) -> dict[str, DataFrame]:
    """Run the stream and return its outputs: ``rankings`` (one per emission), ``reports`` and ``late`` lines.

    A line has the watermark W: the latest time of earlier lines minus 1 s.  A window closes once W
    reaches its end, and takes late lines for ``lateness`` seconds more.  A line that
    counts in no window is a late line of the side output.
    """
    run = StreamRun(spark, "page_rankings", work_dir)
    gate = ArrivalGate(run.path("gate"), ["seq"], "time_sec")
    for name, schema in (("rankings", RANKING), ("late", LATE_LINES), ("reports", "idx bigint, revision bigint, report string")):
        ensure_folder(spark, run.path(name), schema)
    counted, closed = OpenRows(spark, run.path("counted"), RANGES), OpenRows(spark, run.path("closed"), RANKING)

    def counts_between(ranges: DataFrame, low: int | None, high: int | None) -> DataFrame:
        """Counts per page in the windows after ``low`` up to ``high``."""
        lo = F.col("lo") if low is None else F.greatest("lo", F.lit(low + 1))
        hi = F.col("hi") if high is None else F.least("hi", F.lit(high))
        return range_counts(ranges.select("url", lo.alias("lo"), hi.alias("hi"), "w"), ["url"], "lo", "hi", weight="w", max_span=size // slide)

    def first_rankings(ranges: DataFrame, low: int | None, high: int | None) -> DataFrame:
        ranked = top_n(counts_between(ranges, low, high), ["idx"], [F.col("count").desc(), F.col("url")], n)
        return ranked.select("idx", F.lit(0).cast("bigint").alias("revision"), "rank", "url", F.col("count").cast("bigint").alias("count"))

    def closed_by(latest: int | None) -> int | None:
        """Index of the last window that has closed at the latest time ``latest``."""
        return None if latest is None else (latest - pages.DISORDER) // slide

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = split_access_lines(batch).filter(F.col("reason").isNull()).select("seq", "ip", "time_sec", "method", "url")
        lines = stage(gate.apply(parsed.persist(), batch_id), run.job, "lines")
        parsed.unpersist()
        low, high = closed_by(gate.time_before), closed_by(gate.time_after)
        mark = F.col("m") - pages.DISORDER
        first = F.floor(F.col("time_sec") / slide) + 1
        gets = lines.filter(F.col("method") == pages.GET).select(
            "*", (first + (size // slide - 1)).alias("hi"),
            F.greatest(first, F.floor(mark / slide) + 1).alias("on_time"), F.greatest(first, F.floor((mark - lateness) / slide) + 1).alias("lo"))
        write_batch(gets.filter("lo > hi").select("seq", "ip", F.timestamp_seconds("time_sec").alias("event_time"), "method", "url"),
                    run.path("late"), batch_id)
        new = gets.filter("on_time <= hi").groupBy("url", F.col("on_time").alias("lo"), "hi").agg(F.count("*").alias("w"))
        ranges = stage(counted.before(batch_id).unionByName(new), run.job, "ranges")
        at_close = ranges.limit(0) if high is None else ranges
        closing = settled_by(first_rankings(at_close, low, high), F.col("idx") * slide + pages.DISORDER, lines, F.col("time_sec"), F.col("seq"))
        closing = stage(closing, run.job, "closing")
        # Late lines per window, with their page's count so far.
        late = gets.filter("lo < on_time AND lo <= hi").select(
            "seq", "url", F.explode(F.sequence("lo", F.least(F.col("on_time") - 1, F.col("hi")))).alias("idx"))
        nth = F.row_number().over(Window.partitionBy("idx", "url").orderBy("seq"))
        late = (range_counts_at(late, ranges, ["url"], "lo", "hi", "w", out="so_far")
                .select("idx", "seq", "url", (F.col("so_far") + nth).cast("bigint").alias("count")))
        tops = closed.before(batch_id).unionByName(closing)
        revised = stage(revise(tops, late, n), run.job, "revised")
        emitted = closing.unionByName(revised)
        write_batch(emitted, run.path("rankings"), batch_id)
        write_batch(reports(emitted), run.path("reports"), batch_id)
        open_from = F.lit(None if high is None else (gate.time_after - pages.DISORDER - lateness) // slide)
        still_open = open_from.isNull() | (F.col("idx") > open_from)
        newest = F.max("revision").over(Window.partitionBy("idx"))
        closed.keep(tops.unionByName(revised).filter(still_open).withColumn("newest", newest).filter("revision = newest").drop("newest"), batch_id)
        late_ranges = gets.filter("lo < on_time AND lo <= hi").select("url", "lo", F.least(F.col("on_time") - 1, F.col("hi")).alias("hi"), F.lit(1).cast("bigint").alias("w"))
        kept = ranges.unionByName(late_ranges).filter(open_from.isNull() | (F.col("hi") > open_from))
        counted.keep(kept.groupBy("url", "lo", "hi").agg(F.sum("w").alias("w")), batch_id)

    def reports(rankings: DataFrame) -> DataFrame:
        ends = rankings.select("*", window_bounds(F.col("idx"), size, slide)[1].alias("window_end"))
        return topn_report(ends, "window_end", "url", REPORT_URL_LABEL, group=["idx", "revision"]).select("idx", "revision", "report")

    run.run(table_stream(spark, base_dir, ACCESS_LOG, max_files), process)
    # The end of the input closes the windows that are still open.
    at_end = first_rankings(counted.latest(), closed_by(gate.last_time(spark)), None).withColumn("final_seq", F.lit(None).cast("bigint"))
    result = read_batches(spark, run.path("rankings"), RANKING).unionByName(at_end)
    return {"rankings": result.select(window_bounds(F.col("idx"), size, slide)[1].alias("window_end"), "revision", "rank", "url", "count", "final_seq"),
            "reports": read_batches(spark, run.path("reports"), "idx bigint, revision bigint, report string").unionByName(reports(at_end)),
            "late": read_batches(spark, run.path("late"), LATE_LINES)}


def hot_pages_emitted(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every ranking of the stream: one when a window closes, then one per accepted late line, with the line that caused it."""
    return page_rankings(spark, base_dir, work_dir, max_files)["rankings"]


def hot_pages_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The last ranking that the stream emits for each window."""
    newest = F.max("revision").over(Window.partitionBy("window_end"))
    rankings = page_rankings(spark, base_dir, work_dir, max_files)["rankings"]
    return rankings.withColumn("newest", newest).filter("revision = newest").select("window_end", "rank", "url", "count")


def late_page_events_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The stream's side output: lines too late for all their windows."""
    return page_rankings(spark, base_dir, work_dir, max_files)["late"]
