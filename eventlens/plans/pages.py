"""Hot pages with late-data handling.

Each parsed access line has a watermark W: the latest time among parsed
lines that arrived earlier (smaller seq), minus 1 s of tolerated
disorder.  Windows are 10 minutes sliding by 5 s.  A window fires when W
reaches its end and stays open for 1 minute of allowed lateness, so a GET
line counts in every window of its time whose ``end - 1 ms + lateness``
is still above W.  Those windows are always a suffix of the line's 120
windows, so each line adds 1 to one contiguous range of window indexes,
and the counts come from the range-sum operator.

With zero lateness the same rule gives the rankings as first emitted at
window close: a line counts there iff it arrived before the window fired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import REPORT_URL_LABEL, topn_report
from eventlens.operators.ranking import running_top_n, top_n
from eventlens.operators.scan import range_counts_at
from eventlens.operators.watermark import prior_max
from eventlens.operators.windows import range_counts, window_bounds
from eventlens.sources.access_log import parsed_requests
from eventlens.sources.sinks import stage, write_result
from eventlens.sources.tables import ACCESS_LOG, read_table

SIZE = 600
SLIDE = 5
DISORDER = 1
LATENESS = 60
TOP = 3
GET = "GET"

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def access_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ACCESS_LOG, ["seq", "line"])


def with_watermark(requests: DataFrame, disorder: int = DISORDER) -> DataFrame:
    """Add ``wm``: latest time of earlier parsed lines minus ``disorder``."""
    return (prior_max(requests, "seq", "time_sec", "_prior")
            .withColumn("wm", F.col("_prior") - F.lit(disorder)).drop("_prior"))


def first_counted_index(wm: Column, lateness: int, slide: int) -> Column:
    """Smallest window-end index whose window still accepts a row at watermark ``wm``.

    A window ending at e (integer seconds) accepts while e - 1 ms + lateness > wm,
    that is e >= wm + 1 - lateness.
    """
    return F.floor((wm - F.lit(lateness)) / F.lit(slide)) + F.lit(1)


def classify_get_lines(lines: DataFrame, size: int = SIZE, slide: int = SLIDE,
                       disorder: int = DISORDER, lateness: int = LATENESS,
                       method: str = GET) -> DataFrame:
    """GET lines with their counted window range and lateness status.

    Columns: seq, ip, time_sec, method, url, wm, lo, hi, windows_counted, status.
    """
    k = size // slide
    parsed = stage(parsed_requests(lines), "access_log", "parsed")
    req = with_watermark(parsed, disorder).filter(F.col("method") == method)
    first = F.floor(F.col("time_sec") / F.lit(slide)) + F.lit(1)
    lo = F.when(F.col("wm").isNull(), first).otherwise(
        F.greatest(first, first_counted_index(F.col("wm"), lateness, slide)))
    hi = first + F.lit(k - 1)
    counted = F.greatest(hi - F.col("lo") + 1, F.lit(0)).cast("int")
    status = (F.when(F.col("wm").isNull() | (F.col("first") * F.lit(slide) > F.col("wm")),
                     F.lit(ON_TIME))
              .when(F.col("windows_counted") > 0, F.lit(LATE))
              .otherwise(F.lit(DROPPED)))
    return (req.withColumn("first", first).withColumn("lo", lo).withColumn("hi", hi)
            .withColumn("windows_counted", counted).withColumn("status", status))


def url_window_counts(classified: DataFrame, size: int = SIZE, slide: int = SLIDE) -> DataFrame:
    """Counted lines per (window, url) as (window_start, window_end, url, count)."""
    k = size // slide
    ranges = (classified.groupBy("url", "lo", "hi").agg(F.count(F.lit(1)).alias("w")))
    counts = range_counts(ranges, ["url"], "lo", "hi", weight="w", max_span=k)
    start, end = window_bounds(F.col("idx"), size, slide)
    return counts.select(start.alias("window_start"), end.alias("window_end"), "url",
                         F.col("count").cast("bigint").alias("count"))


def rank_urls(counts: DataFrame, n: int = TOP) -> DataFrame:
    ranked = top_n(counts, ["window_end"], [F.col("count").desc(), F.col("url")], n)
    return ranked.select("window_end", "rank", "url", "count")


def final_rankings(spark: SparkSession, base_dir: str, lateness: int = LATENESS) -> DataFrame:
    return rank_urls(url_window_counts(classify_get_lines(access_lines(spark, base_dir),
                                                          lateness=lateness)))


def page_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final GET count of every URL in every window, after late-data handling."""
    return url_window_counts(classify_get_lines(access_lines(spark, base_dir)))


def hot_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final top-3 URLs per window, written as a table."""
    return write_result(final_rankings(spark, base_dir), "hot_pages")


def hot_pages_on_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-3 URLs per window as first emitted when the window closes."""
    return final_rankings(spark, base_dir, lateness=0)


def hot_pages_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One printable report per window of the final top-3 URLs."""
    return topn_report(final_rankings(spark, base_dir), "window_end", "url", REPORT_URL_LABEL)


def page_event_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every GET line as on time, late but counted, or dropped."""
    c = classify_get_lines(access_lines(spark, base_dir))
    return c.select("seq", F.timestamp_seconds("time_sec").alias("event_time"), "url",
                    "status", "windows_counted")


def late_page_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """GET lines too late for every window they belong to, written as their own table."""
    c = classify_get_lines(access_lines(spark, base_dir)).filter(F.col("status") == DROPPED)
    late = c.select("seq", "ip", F.timestamp_seconds("time_sec").alias("event_time"),
                    "method", "url")
    return write_result(late, "late_page_events")


def hot_pages_revisions(spark: SparkSession, base_dir: str, size: int = SIZE, slide: int = SLIDE,
                        lateness: int = LATENESS, n: int = TOP) -> DataFrame:
    """Every ranking the hot-pages job emits, numbered per window.

    Revision 0 is the ranking when the window closes (lines that arrived
    before the watermark passed its end); each later line accepted within
    the lateness gives the next revision.  A late line raises one URL's
    count by one, from its count at close plus its earlier late lines.  So
    the ranking at close and the late lines in arrival order are changes of
    a running top n.

    Columns: window_end, revision, rank, url, count.
    """
    c = classify_get_lines(access_lines(spark, base_dir), size, slide, DISORDER, lateness)
    first = F.floor(F.col("time_sec") / F.lit(slide)) + F.lit(1)
    on_time_lo = F.when(F.col("wm").isNull(), first).otherwise(
        F.greatest(first, first_counted_index(F.col("wm"), 0, slide)))
    c = c.withColumn("lo0", on_time_lo)
    on_time = c.groupBy("url", "lo0", "hi").agg(F.count(F.lit(1)).alias("w"))
    at_close = top_n(range_counts(on_time, ["url"], "lo0", "hi", weight="w", max_span=size // slide),
                     ["idx"], [F.col("count").desc(), F.col("url")], n)
    # Windows where a line counts only as a late revision: accepted, but after the close.
    late_hi = F.least(F.col("lo0") - 1, F.col("hi"))
    late = (c.filter(F.col("lo") <= late_hi)
            .select("seq", "url", F.explode(F.sequence(F.col("lo"), late_hi)).alias("idx")))
    per_url = Window.partitionBy("idx", "url").orderBy("seq")
    late = (range_counts_at(late, on_time, ["url"], "lo0", "hi", "w", out="base")
            .select("idx", "seq", "url", (F.col("base") + F.row_number().over(per_url)).alias("count")))
    changes = at_close.select("idx", "rank", "url", "count").unionByName(late, allowMissingColumns=True)
    arrival = [F.col("rank").asc_nulls_last(), F.col("seq"), F.col("url"), F.col("count")]
    tops = running_top_n(changes, ["idx"], arrival, "url", "count", n)
    nth = F.count_if(F.col("rank").isNull()).over(Window.partitionBy("idx").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, 0))
    tops = tops.withColumn("revision", nth.cast("int"))
    # A row of the ranking at close stands for itself, a late line for the whole ranking after it.
    _, end = window_bounds(F.col("idx"), size, slide)
    closed = F.array(F.struct("rank", "url", "count"))
    revised = F.transform("top", lambda e, i: F.struct((i + 1).alias("rank"), e["url"].alias("url"), e["count"].alias("count")))
    rows = tops.select("idx", "revision", F.explode(F.when(F.col("rank").isNull(), revised).otherwise(closed)).alias("e"))
    return rows.select(end.alias("window_end"), "revision", F.col("e.rank").alias("rank"),
                       F.col("e.url").alias("url"), F.col("e.count").cast("bigint").alias("count"))
