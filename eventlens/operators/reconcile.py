"""Matching two event streams on a key within a time band.

A full outer join on the key with the band as an extra join condition
gives matched pairs and both kinds of leftovers in one pass: Spark plans
it as a sort-merge join on the key, testing the band inside each key's
group, so the band never widens the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHED = "matched"
UNMATCHED_LEFT = "unmatched_pay"
UNMATCHED_RIGHT = "unmatched_receipt"


def band(left_t: Column, right_t: Column, before: int | None, after: int | None) -> Column | None:
    """right_t in [left_t - before, left_t + after]; ``None`` bounds are open."""
    cond = None
    if before is not None:
        cond = right_t >= left_t - F.lit(before)
    if after is not None:
        upper = right_t <= left_t + F.lit(after)
        cond = upper if cond is None else cond & upper
    return cond


def band_join(left: DataFrame, right: DataFrame, key: str, left_t: str, right_t: str,
              before: int | None, after: int | None, how: str) -> DataFrame:
    """Join ``left`` and ``right`` (already carrying distinct column names) on key and band."""
    cond = left[f"l_{key}"] == right[f"r_{key}"]
    extra = band(left[left_t], right[right_t], before, after)
    if extra is not None:
        cond = cond & extra
    return left.join(right, cond, how)


def reconcile(left: DataFrame, right: DataFrame, key: str, left_t: str, right_t: str,
              before: int | None, after: int | None) -> DataFrame:
    """Full outer band join with a ``status`` per row.

    Columns of ``left`` and ``right`` must be prefixed ``l_`` and ``r_``.
    """
    joined = band_join(left, right, key, left_t, right_t, before, after, "full_outer")
    status = (F.when(F.col(f"l_{key}").isNotNull() & F.col(f"r_{key}").isNotNull(), F.lit(MATCHED))
              .when(F.col(f"r_{key}").isNull(), F.lit(UNMATCHED_LEFT))
              .otherwise(F.lit(UNMATCHED_RIGHT)))
    return joined.withColumn("status", status)
