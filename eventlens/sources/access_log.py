"""Parsing raw web-server lines.

A line is ``IP USER - dd/MM/yyyy:HH:mm:ss ZONE METHOD URL``, split on
single spaces (every space separates, so two spaces make an empty token).
It is valid with at least 7 tokens and a real calendar time in token 4,
which is read as UTC; the zone token is ignored, as are tokens after the
7th.  Invalid lines keep their seq and text and get a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.parsing import access_time_seconds

MIN_TOKENS = 7
TOO_FEW_TOKENS = "too_few_tokens"
BAD_TIME = "bad_time"


def split_access_lines(lines: DataFrame) -> DataFrame:
    """Columns seq, line, ip, user_name, time_sec, method, url and reason.

    ``reason`` is null on valid lines.  The tokens are projected once and
    the fields read from that column, so a long line is split only once.
    No shuffle.
    """
    tokens = lines.select("seq", "line", F.split(F.col("line"), " ", -1).alias("_tok"))
    tokens = tokens.select("seq", "line", "_tok", F.size("_tok").alias("_n"),
                           F.try_element_at("_tok", F.lit(4)).alias("_time"))
    with_time = tokens.withColumn("_sec", access_time_seconds(F.col("_time")))
    n = F.col("_n")
    reason = (F.when(n < MIN_TOKENS, F.lit(TOO_FEW_TOKENS))
              .when(F.col("_sec").isNull(), F.lit(BAD_TIME)))
    return with_time.select(
        "seq", "line",
        F.try_element_at("_tok", F.lit(1)).alias("ip"),
        F.try_element_at("_tok", F.lit(2)).alias("user_name"),
        F.when(n >= MIN_TOKENS, F.col("_sec")).alias("time_sec"),
        F.try_element_at("_tok", F.lit(6)).alias("method"),
        F.try_element_at("_tok", F.lit(7)).alias("url"),
        reason.alias("reason"),
    )


def parsed_requests(lines: DataFrame) -> DataFrame:
    """Valid lines as (seq, ip, user_name, time_sec, method, url)."""
    return (split_access_lines(lines).filter(F.col("reason").isNull())
            .select("seq", "ip", "user_name", "time_sec", "method", "url"))


def typed_requests(lines: DataFrame) -> DataFrame:
    """Valid lines with ``event_time`` as a timestamp."""
    return parsed_requests(lines).select(
        "seq", "ip", "user_name", F.timestamp_seconds("time_sec").alias("event_time"),
        "method", "url")


def rejected_lines(lines: DataFrame) -> DataFrame:
    return (split_access_lines(lines).filter(F.col("reason").isNotNull())
            .select("seq", "line", "reason"))
