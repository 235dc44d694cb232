"""Distinct counts per group: exact, hashed-bitmap, approximate and running.

All of them aggregate in two phases with map-side partial aggregation, so a
group that holds a large share of the rows (one busy hour) never sends its
rows to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import SUM, prefix_scan


def exact_distinct(df: DataFrame, group: Sequence[str], value: str,
                   out: str = "count") -> DataFrame:
    """Number of distinct ``value`` per group: de-duplicate, then count."""
    return (df.select(*group, value).distinct()
            .groupBy(*group).agg(F.count(F.lit(1)).alias(out)))


def bitmap_distinct(df: DataFrame, group: Sequence[str], offset: str,
                    out: str = "count") -> DataFrame:
    """Number of distinct bitmap offsets per group, counted with bitmaps.

    The bitmap is kept in words of 64 bits; each (group, word) is an aggregation key, so
    one group is spread over many tasks, words are merged map-side, and only words with a
    bit set take memory.  Null offsets set no bit.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(offset).bitwiseAND(F.lit(63)).cast("int"))
    words = df.groupBy(*group, F.shiftright(offset, 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return words.groupBy(*group).agg(F.sum(F.coalesce(F.bit_count("_bits"), F.lit(0))).cast("bigint").alias(out))


def approx_distinct(df: DataFrame, group: Sequence[str], value: str,
                    rsd: float = 0.01, out: str = "estimated") -> DataFrame:
    """HyperLogLog++ estimate per group; its sketch has a fixed size."""
    return df.groupBy(*group).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(out))


def first_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                   row_id: str) -> DataFrame:
    """The ``row_id`` of the first row of each group by ``order``.

    ``min`` over a struct aggregates partially map-side, unlike a window
    over the group, so a heavy group is not sorted in one task.
    """
    fields = list(order) + ([row_id] if row_id not in order else [])
    first = F.min(F.struct(*[F.col(c) for c in fields]))
    return df.groupBy(*group).agg(first[row_id].alias(row_id))


def running_sum(df: DataFrame, group: Sequence[str], block: Column,
                order: Sequence[str], value: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` within ``group`` in ``order``, scanned in blocks."""
    return prefix_scan(df, group, block, order, F.col(value), SUM, out)
