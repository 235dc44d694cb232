"""As-of join: for each row, the key's latest mark at or before its second."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import LAST, prefix_scan

DAY = 86_400


def with_latest(rows: DataFrame, marks: DataFrame, keys: Sequence[str], fields: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: a struct of ``fields`` of the latest row of ``marks``, null if there is none.

    Both tables have ``keys``, ``ts_sec`` and ``seq``; of marks in one second the largest seq
    wins.  Rows and marks are scanned together in blocks of a day, so no pair of them is ever
    built and a busy key is spread over its days.
    """
    marked = marks.select(*keys, "ts_sec", "seq", F.lit(0).alias("_side"), F.struct(*fields).alias("_mark"))
    both = rows.withColumn("_side", F.lit(1)).unionByName(marked, allowMissingColumns=True)
    found = prefix_scan(both, keys, F.floor(F.col("ts_sec") / DAY), ["ts_sec", "_side", "seq"], F.col("_mark"), LAST, out)
    return found.where("_side = 1").drop("_side", "_mark")
