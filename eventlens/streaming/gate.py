"""Arrival-order gate: the per-row watermark of a stream across micro-batches.

Within a micro-batch the rows are ordered by their arrival key; a row's
watermark is the largest event time among all rows that arrived before
it: the carried maximum of earlier batches, or an earlier row of this
batch (computed with the blocked prefix maximum).  No row is dropped here: one
that is delivered after rows with larger keys gets the watermark of its
delivery.  The carry is a one-row state table per batch id, so a replayed
batch recomputes exactly the same watermarks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.watermark import prior_max
from eventlens.streaming.io import ensure_folder, read_batches, write_batch


def _key_schema(df: DataFrame, cols: Sequence[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return "STRUCT<" + ", ".join(f"{c}: {types[c]}" for c in cols) + ">"


class ArrivalGate:
    """Per-row watermarks of one stream, with the carry kept below ``state_dir``."""

    def __init__(self, state_dir: str, order: Sequence[str], time_col: str,
                 block_col: Column | None = None):
        self.state_dir = state_dir
        self.order = list(order)
        self.time_col = time_col
        self.block_col = block_col
        self.time_before = None
        self.time_after = None

    def last_time(self, spark) -> int | None:
        """Latest event time over all batches so far (the watermark at the end of input)."""
        return self._carried(spark).agg(F.max("last_time")).first()[0]

    def last_batch(self, spark) -> int | None:
        """Number of the last micro-batch."""
        return self._carried(spark).agg(F.max("batch_id")).first()[0]

    def _carried(self, spark) -> DataFrame:
        """Latest time per micro-batch; no rows where no input has come yet."""
        schema = "last_time BIGINT"
        ensure_folder(spark, self.state_dir, schema)
        return read_batches(spark, self.state_dir, schema, with_batch=True)

    def apply(self, batch: DataFrame, batch_id: int, out: str = "m") -> DataFrame:
        """The rows of the batch with ``out`` = latest earlier event time."""
        spark = batch.sparkSession
        key = F.struct(*[F.col(c) for c in self.order])
        schema = f"last_key {_key_schema(batch, self.order)}, last_time BIGINT"
        ensure_folder(spark, self.state_dir, schema)
        # Batch -1 is the empty one; every batch carries the latest time of all before it.
        carry = read_batches(spark, f"{self.state_dir}/batch={batch_id - 1}", schema).agg(F.max("last_time")).first()[0]
        latest = F.greatest(F.max(F.col(self.time_col)).cast("bigint"), F.lit(carry).cast("bigint"))
        write_batch(batch.agg(F.max(key).alias("last_key"), latest.alias("last_time")), self.state_dir, batch_id)
        self.time_before = carry
        self.time_after = (read_batches(spark, f"{self.state_dir}/batch={batch_id}", schema)
                           .agg(F.max("last_time")).first()[0])
        gated = prior_max(batch, self.order, self.time_col, out, block_col=self.block_col)
        if carry is not None:
            gated = gated.withColumn(out, F.greatest(F.col(out), F.lit(carry)))
        return gated
