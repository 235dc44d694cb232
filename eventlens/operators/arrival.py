"""Which arriving event settles a result.

A result that waits for a point in time is settled by the first event, in arrival
order, whose own time reaches that point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.watermark import prior_max

BLOCK_SECONDS = 3600


def settled_by(rows: DataFrame, deadline: Column, events: DataFrame, time: Column, arrival: Column,
               out: str = "final_seq") -> DataFrame:
    """Add ``out``: the smallest ``arrival`` among ``events`` with ``time >= deadline``, null if there is none.

    ``deadline`` and ``time`` are whole seconds.  Rows and events are scanned together from the
    latest time backwards, in blocks of an hour, so no task holds them all.
    """
    places = [(-deadline).alias("_back"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_arrived"), F.struct("*").alias("_row")]
    marks = events.select((-time).alias("_back"), F.lit(0).alias("_kind"), (-arrival).cast("bigint").alias("_arrived"))
    both = rows.select(*places).unionByName(marks, allowMissingColumns=True)
    found = prior_max(both, ["_back", "_kind"], "_arrived", "_first", block_col=F.floor(F.col("_back") / F.lit(BLOCK_SECONDS)))
    return found.filter("_kind = 1").select("_row.*", (-F.col("_first")).alias(out))
