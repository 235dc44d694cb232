"""Per-row watermarks in arrival order.

A row's watermark is the largest event time among rows that arrived
before it (smaller ``seq``) minus the tolerated disorder.  This prefix
maximum is a scan over the whole arrival order; it is computed in two
levels so no task handles more than one block of rows:

1. the maximum time per block of ``block`` consecutive seq values;
2. per super-block of blocks, the maximum of the blocks before each block,
   from the block table (``block`` times smaller than the input), with the
   super-block maxima carried in a table smaller again by ``fanout``;
3. within each block, a running maximum over the rows before each row,
   combined with the block's carry.

The carry tables are joined back on the block number; adaptive execution
broadcasts them when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16
DEFAULT_FANOUT = 1 << 10


def _exclusive_max_carry(blocks: DataFrame, key: str, value: str, fanout: int) -> DataFrame:
    """For each row of (key, value), the max ``value`` over rows with a smaller key."""
    with_super = blocks.withColumn("_sup", F.floor(F.col(key) / F.lit(fanout)))
    supers = with_super.groupBy("_sup").agg(F.max(value).alias("_sv"))
    # The super-block table is ``fanout`` times smaller than the block table.
    sup_order = Window.orderBy("_sup").rowsBetween(Window.unboundedPreceding, -1)
    sup_carry = supers.select("_sup", F.max("_sv").over(sup_order).alias("_sup_carry"))
    in_super = Window.partitionBy("_sup").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (with_super.join(sup_carry, "_sup")
            .select(key, F.greatest(F.col("_sup_carry"), F.max(value).over(in_super))
                    .alias("_carry")))


def prior_max(df: DataFrame, order: str | list[str], value: str, out: str = "prior_max",
              block: int = DEFAULT_BLOCK, fanout: int = DEFAULT_FANOUT,
              block_col: Column | None = None) -> DataFrame:
    """Add ``out`` = max(``value``) over rows earlier in ``order``; null for the first.

    ``order`` (one column or several) must be unique per row: de-duplicate
    copies first.  Blocks are ``floor(order / block)`` for a single numeric
    order column, or ``block_col``, which must be non-decreasing in ``order``.
    """
    cols = [order] if isinstance(order, str) else list(order)
    blk = block_col if block_col is not None else F.floor(F.col(cols[0]) / F.lit(block))
    blocked = df.withColumn("_blk", blk)
    block_max = blocked.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    carry = _exclusive_max_carry(block_max, "_blk", "_bmax", fanout)
    in_block = Window.partitionBy("_blk").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.join(carry, "_blk")
            .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(in_block)))
            .drop("_blk", "_carry"))
