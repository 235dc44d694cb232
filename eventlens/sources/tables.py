"""Reading the event tables.

Each table is one parquet dataset ``<base>/<name>.parquet``.  Readers
select only the columns a job needs, so the scan prunes the rest, and
filters applied afterwards are pushed into the parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

BEHAVIOR_LOG = "behavior_log"
BEHAVIOR_FEED = "behavior_feed"
ACCESS_LOG = "access_log"
AD_CLICK_LOG = "ad_click_log"
MARKET_EVENTS = "market_events"
LOGIN_LOG = "login_log"
ORDER_LOG = "order_log"
RECEIPT_LOG = "receipt_log"

# Columns of each event table, in stored order.
SCHEMAS = {
    BEHAVIOR_LOG: "user_id BIGINT, item_id BIGINT, category_id BIGINT, behavior STRING, ts_sec BIGINT, seq BIGINT",
    BEHAVIOR_FEED: "topic STRING, topic_part INT, msg_offset BIGINT, msg_key STRING, payload STRING, arrived_at TIMESTAMP",
    ACCESS_LOG: "seq BIGINT, line STRING",
    AD_CLICK_LOG: "user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts_sec BIGINT, seq BIGINT",
    MARKET_EVENTS: "user_id STRING, behavior STRING, channel STRING, ts_ms BIGINT, seq BIGINT",
    LOGIN_LOG: "user_id BIGINT, ip STRING, event_type STRING, ts_sec BIGINT, seq BIGINT",
    ORDER_LOG: "order_id BIGINT, event_type STRING, tx_id STRING, ts_sec BIGINT, seq BIGINT",
    RECEIPT_LOG: "tx_id STRING, pay_channel STRING, ts_sec BIGINT, seq BIGINT",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one event table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def one_per_key(df: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Collapse redelivered copies: rows equal in ``keys`` are one record.

    The tables promise that such rows are exact copies, so which copy
    survives does not matter.  Spark de-duplicates map-side before the
    shuffle, so only distinct keys cross the network.
    """
    return df.dropDuplicates(list(keys))


def events(spark: SparkSession, base_dir: str, name: str,
           columns: Sequence[str], where: Column | None = None,
           keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Read ``columns`` of a table with one row per record.

    ``where`` is applied before de-duplication: copies are identical, so
    filtering first is equivalent, lets the filter reach the parquet scan
    and shrinks the de-duplication shuffle.
    """
    df = read_table(spark, base_dir, name)
    if where is not None:
        df = df.filter(where)
    return one_per_key(df.select(*columns), keys)
