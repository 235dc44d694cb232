"""Counts over sliding event-time windows.

Windows are ``[end - size, end)`` with ``end`` a multiple of ``slide``
since the epoch, and ``size = k * slide``.  Time is an integer epoch
number (seconds or milliseconds; ``size`` and ``slide`` use the same
unit).  An event at time t lies in the k windows whose end index
``end / slide`` is in ``[floor(t / slide) + 1, floor(t / slide) + k]``.

``F.window`` would plan one projected copy of every row per window, which
is k copies of the input before any aggregation.  Instead:

* ``pane`` plan (small k): count per (key, pane = floor(t / slide)), with
  map-side partial aggregation, then give each pane count to its k
  windows.  The expansion applies to pane counts, not rows.
* ``range`` plan (any k): every item adds its weight to a contiguous range
  of window indexes.  Each range becomes two deltas, the deltas are
  summed per (key, index), a running sum turns them back into counts, and
  each constant stretch is expanded to its windows.  The cost follows the
  number of distinct deltas plus the output size, not k times the input.
  The running sum is split by blocks of indexes so a key with a long
  history is not sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Window indexes per block of the running sum: bounds the rows one task
# sorts for a key.  Must be at least the window width k (checked below).
DEFAULT_BLOCK = 4096
PANE_PLAN_MAX_K = 24


def _cols(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def window_index_bounds(time_col: Column, size: int, slide: int) -> tuple[Column, Column]:
    """First and last window-end index of the windows containing ``time_col``."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    k = size // slide
    pane = F.floor(time_col / F.lit(slide))
    return pane + F.lit(1), pane + F.lit(k)


def range_counts(df: DataFrame, keys: Sequence[str], lo: str, hi: str,
                 weight: str | None = None, max_span: int | None = None,
                 block: int = DEFAULT_BLOCK, out: str = "count") -> DataFrame:
    """Sum ``weight`` (default 1) over index ranges ``[lo, hi]`` per key.

    Returns one row per (keys, idx) with a positive sum.  Rows with
    ``lo > hi`` contribute nothing.  ``max_span`` bounds ``hi - lo + 1``;
    the running sum is blocked by ``max(block, max_span)`` indexes, which
    guarantees every block a positive stretch reaches holds a delta.
    """
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    block = max(block, max_span or 0)
    live = df.filter(F.col(lo) <= F.col(hi))
    # Both deltas of a range come from one pass over the input.
    pair = F.array(F.struct(F.col(lo).alias("idx"), w.alias("d")),
                   F.struct((F.col(hi) + 1).alias("idx"), (-w).alias("d")))
    deltas = (
        live.select(*_cols(keys), F.explode(pair).alias("_p"))
        .select(*keys, "_p.idx", "_p.d")
        .groupBy(*keys, "idx").agg(F.sum("d").alias("d"))
        .filter(F.col("d") != 0)
        .withColumn("blk", F.floor(F.col("idx") / F.lit(block)))
    )
    per_key = Window.partitionBy(*keys).orderBy("blk")
    blocks = (
        deltas.groupBy(*keys, "blk")
        .agg(F.sum("d").alias("bd"), F.min("idx").alias("first_idx"))
        .select(
            *keys, "blk",
            F.coalesce(F.sum("bd").over(per_key.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)).alias("carry"),
            F.lead("first_idx").over(per_key).alias("next_block_idx"),
        )
    )
    in_block = Window.partitionBy(*keys, "blk").orderBy("idx")
    stretches = (
        null_safe_join(deltas, blocks, [*keys, "blk"])
        .select(
            *keys, "idx",
            (F.col("carry") + F.sum("d").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
            .alias("total"),
            F.coalesce(F.lead("idx").over(in_block), F.col("next_block_idx")).alias("until"),
        )
        .filter(F.col("total") > 0)
    )
    return stretches.select(
        *keys,
        F.explode(F.sequence(F.col("idx"), F.col("until") - 1)).alias("idx"),
        F.col("total").alias(out),
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null (a null key is its own group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def pane_counts(df: DataFrame, keys: Sequence[str], time_col: str, size: int,
                slide: int, out: str = "count") -> DataFrame:
    """Count events per (keys, window-end index) through per-pane counts."""
    k = size // slide
    panes = (df.groupBy(*keys, F.floor(F.col(time_col) / F.lit(slide)).alias("pane"))
             .agg(F.count(F.lit(1)).alias("c")))
    return (
        panes.select(*keys, F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + k)).alias("idx"),
                     "c")
        .groupBy(*keys, "idx").agg(F.sum("c").alias(out))
    )


def sliding_counts(df: DataFrame, keys: Sequence[str], time_col: str, size: int,
                   slide: int, plan: str = "auto", out: str = "count") -> DataFrame:
    """Events per key and sliding window, as (keys, idx, count).

    ``idx`` is the window-end index; ``end = idx * slide``.  Windows with no
    event give no row.  ``plan`` is ``pane``, ``range`` or ``auto``.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    k = size // slide
    if plan == "auto":
        plan = "pane" if k <= PANE_PLAN_MAX_K else "range"
    if plan == "pane":
        return pane_counts(df, keys, time_col, size, slide, out)
    lo, hi = window_index_bounds(F.col(time_col), size, slide)
    ranged = df.select(*keys, lo.alias("_lo"), hi.alias("_hi"))
    # Pre-aggregate identical ranges: in dense data many events share a pane.
    ranged = ranged.groupBy(*keys, "_lo", "_hi").agg(F.count(F.lit(1)).alias("_w"))
    return range_counts(ranged, keys, "_lo", "_hi", weight="_w", max_span=k, out=out)


def window_bounds(idx: Column, size: int, slide: int, unit: str = "s") -> tuple[Column, Column]:
    """(window_start, window_end) timestamps of window-end index ``idx``."""
    end = idx * F.lit(slide)
    start = end - F.lit(size)
    conv = F.timestamp_seconds if unit == "s" else F.timestamp_millis
    return conv(start), conv(end)
