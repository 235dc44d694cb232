"""Ingest jobs: raw lines and topic messages into typed tables with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.access_log import rejected_lines, typed_requests
from eventlens.sources.records import RecordSpec, parse_lines
from eventlens.sources.sinks import write_result
from eventlens.sources.tables import ACCESS_LOG, BEHAVIOR_FEED, one_per_key, read_table
from eventlens.sources.topic import (
    MESSAGE_KEY, decode_messages, rejected_messages, valid_records)


def ingest_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed request rows of the access log, written as a table.

    Invalid lines go to the rejects table of the same run.
    """
    lines = read_table(spark, base_dir, ACCESS_LOG, ["seq", "line"])
    write_result(rejected_lines(lines), "access_log_rejects")
    return write_result(typed_requests(lines), "ingest_access_log")


def access_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access-log lines that cannot be parsed, with the reason."""
    return rejected_lines(read_table(spark, base_dir, ACCESS_LOG, ["seq", "line"]))


def _distinct_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_table(spark, base_dir, BEHAVIOR_FEED,
                      ["topic_part", "msg_offset", "payload", "arrived_at"])
    return one_per_key(feed, MESSAGE_KEY)


def ingest_behavior_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid behaviour messages, once each, as a typed table; invalid ones are quarantined.

    Messages are de-duplicated on (partition, offset) before decoding, so a
    redelivered message is loaded once.
    """
    decoded = decode_messages(_distinct_messages(spark, base_dir))
    write_result(rejected_messages(decoded), "behavior_feed_rejects")
    return write_result(valid_records(decoded), "ingest_behavior_feed")


def behavior_feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour messages whose payload is not a valid record, with the reason."""
    return rejected_messages(decode_messages(_distinct_messages(spark, base_dir)))


class MalformedInput(ValueError):
    """Raised by a strict ingest when some lines cannot be parsed."""


def ingest_lines(lines: DataFrame, spec: RecordSpec, job: str, strict: bool = False) -> DataFrame:
    """Parse (seq, line) records into a typed table; invalid lines go to a rejects table.

    With ``strict`` the job fails instead when any line is invalid (after
    writing the rejects, so they can be inspected).
    """
    valid, rejects = parse_lines(lines, spec)
    written = write_result(rejects, f"{job}_rejects")
    if strict and not written.isEmpty():
        raise MalformedInput(f"{job}: malformed lines, see the rejects table")
    return write_result(valid, job)
