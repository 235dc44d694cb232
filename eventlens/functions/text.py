"""Alert messages and the printable top-N report.

The strings are the jobs' fixed output formats; the colons in the report
header, rank labels and timeout message are full-width (U+FF1A).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.timefmt import format_utc_millis

# Alert and outcome messages.
MSG_AD_BLACKLIST = "Click ad over 100 times today."
MSG_LOGIN_PAIR = "login fail 2 times in 2s."
MSG_LOGIN_BURST_PREFIX = "login fail in 2s for"
MSG_LOGIN_BURST_SUFFIX = "times."
MSG_PAID = "paid successfully"
MSG_TIMEOUT_PREFIX = "timeout："
MSG_PAID_LATE = "paid but already timeout"
MSG_CREATE_MISSING = "paid but create not found log"
MSG_ORDER_TIMEOUT = "order timeout"

# Report layout: header label, per-line labels, and the closing rule.
REPORT_HEADER = "窗口结束时间："
REPORT_RANK_PREFIX = "NO"
REPORT_RANK_COLON = "："
REPORT_ITEM_LABEL = "商品ID = "
REPORT_URL_LABEL = "页面URL = "
REPORT_COUNT_LABEL = "热门度 = "
REPORT_RULE = "=" * 42


def burst_message(fail_count: Column) -> Column:
    return F.concat(F.lit(MSG_LOGIN_BURST_PREFIX), fail_count.cast("string"),
                    F.lit(MSG_LOGIN_BURST_SUFFIX))


def timeout_message(deadline_millis: Column) -> Column:
    return F.concat(F.lit(MSG_TIMEOUT_PREFIX), deadline_millis.cast("string"))


def topn_report(ranked: DataFrame, window_end: str, key: str, key_label: str,
                group: Sequence[str] = ()) -> DataFrame:
    """One text report per window from rows (window_end, rank, key, count).

    The group per window holds at most n ranked rows, so collecting the
    lines of one window is bounded by n.
    """
    line = F.concat(
        F.lit(REPORT_RANK_PREFIX), F.col("rank").cast("string"), F.lit(REPORT_RANK_COLON),
        F.lit("\t"), F.lit(key_label), F.col(key).cast("string"),
        F.lit("\t"), F.lit(REPORT_COUNT_LABEL), F.col("count").cast("string"), F.lit("\n"),
    )
    per_window = ranked.groupBy(*group, window_end).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"), line.alias("l"))))
        .alias("lines"))
    header = F.concat(F.lit(REPORT_HEADER),
                      format_utc_millis(F.unix_millis(F.col(window_end)) - 1), F.lit("\n"))
    body = F.array_join(F.transform("lines", lambda x: x["l"]), "")
    return per_window.select(
        *group, window_end,
        F.concat(header, body, F.lit("\n"), F.lit(REPORT_RULE), F.lit("\n\n")).alias("report"),
    )
