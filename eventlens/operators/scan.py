"""Prefix scans per key (running sum, running max, last value) split into blocks.

A window partitioned by a key alone sends all of the key's rows to one
task; a key holding a third of the table would stall the job.  Here the
key's rows are cut into blocks by a column that follows the scan order
(a range of seq values or of event time):

1. one summary row per (key, block): its total, maximum or last value;
2. the exclusive prefix over the key's earlier blocks, from the summary
   table (a window over blocks, far smaller than the rows);
3. the scan inside each (key, block), started from that carry.

The summary is joined back on (key, block); adaptive execution picks a
broadcast join when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import DEFAULT_BLOCK, null_safe_join

SUM = "sum"
MAX = "max"
LAST = "last"


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def prefix_scan(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str],
                value: Column, how: str, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the ``how`` aggregate of ``value`` over the key's rows before this one.

    ``how`` is ``sum``, ``max`` or ``last`` (the latest non-null value).
    ``inclusive`` also counts the current row.  ``block`` must be
    non-decreasing in ``order`` within a key, and ``order`` total.
    """
    tmp = df.withColumn("_blk", block).withColumn("_v", value)
    if how == SUM:
        summary = F.sum("_v")
    elif how == MAX:
        summary = F.max("_v")
    elif how == LAST:
        summary = F.max_by(F.col("_v"), F.when(F.col("_v").isNotNull(), _order_struct(order)))
    else:
        raise ValueError(f"unknown scan {how!r}")
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = tmp.groupBy(*keys, "_blk").agg(summary.alias("_bs"))
    if how == SUM:
        carry = F.coalesce(F.sum("_bs").over(before), F.lit(0))
    elif how == MAX:
        carry = F.max("_bs").over(before)
    else:
        carry = F.last("_bs", ignorenulls=True).over(before)
    blocks = blocks.select(*keys, "_blk", carry.alias("_carry"))
    frame_end = 0 if inclusive else -1
    in_block = (Window.partitionBy(*keys, "_blk").orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, frame_end))
    joined = null_safe_join(tmp, blocks, [*keys, "_blk"])
    if how == SUM:
        result = F.col("_carry") + F.coalesce(F.sum("_v").over(in_block), F.lit(0))
    elif how == MAX:
        result = F.greatest(F.col("_carry"), F.max("_v").over(in_block))
    else:
        result = F.coalesce(F.last("_v", ignorenulls=True).over(in_block), F.col("_carry"))
    return joined.withColumn(out, result).drop("_blk", "_v", "_carry")


def with_previous(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str],
                  fields: Sequence[str], out: str = "prev") -> DataFrame:
    """Add ``out``: a struct of ``fields`` of the key's previous row in ``order`` (null for the first)."""
    row = F.struct(*[F.col(c) for c in fields])
    return prefix_scan(df, keys, block, order, row, LAST, out, inclusive=False)


def range_counts_at(places: DataFrame, ranges: DataFrame, keys: Sequence[str], lo: str, hi: str, weight: str,
                    out: str = "count", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out`` to ``places`` (``keys``, idx, ...): the summed ``weight`` of the key's ranges ``[lo, hi]`` that hold idx.

    Unlike ``range_counts``, no range is expanded: its two ends and the places are scanned together.
    """
    ends = F.array(F.struct(F.col(lo).alias("idx"), F.col(weight).alias("_d")), F.struct((F.col(hi) + 1).alias("idx"), (-F.col(weight)).alias("_d")))
    changes = (ranges.filter(F.col(lo) <= F.col(hi)).select(*keys, F.explode(ends).alias("_end")).groupBy(*keys, "_end.idx")
               .agg(F.sum("_end._d").alias("_d")).withColumn("_side", F.lit(0)))
    both = places.withColumn("_side", F.lit(1)).unionByName(changes, allowMissingColumns=True)
    found = prefix_scan(both, keys, F.floor(F.col("idx") / F.lit(block)), ["idx", "_side"], F.coalesce("_d", F.lit(0)), SUM, out)
    return found.filter("_side = 1").drop("_side", "_d")
