"""Per-key caps on event counts (click-fraud filtering).

Events of a key are numbered from 1 in (time, seq) order.  The filter
``n <= cap + 1`` lets Spark limit every group map-side (``WindowGroupLimit``)
before the shuffle, so a key with millions of events sends at most
``cap + 1`` rows per map task to the ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within_cap(df: DataFrame, keys: Sequence[str], order: Sequence[str], cap: int,
                      out: str = "click_no") -> DataFrame:
    """Rows numbered 1 to ``cap + 1`` per key; row ``cap + 1`` is the first over the cap."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= cap + 1)
