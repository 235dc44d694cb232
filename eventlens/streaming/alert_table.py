"""One table of alerts that several streams write to while they run.

Every stream and micro-batch has its own partition, so streams never touch each
other's files and a replayed batch overwrites its own rows.  Alerts that only the end
of the input settles form a partition that every run replaces, since more
input may settle them otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

SCHEMA = "alert string, record_seq bigint, subject string, alert_time timestamp, final_seq bigint"
AT_END = -1


class AlertTable:
    """Where the stream ``source`` adds its alerts; ``columns`` makes those of ``SCHEMA`` from its rows."""

    def __init__(self, folder: str, source: str, columns: list[Column]):
        self.folder, self.source, self.columns = folder, source, columns

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the alerts of one micro-batch."""
        rows.select(*self.columns).write.mode("overwrite").parquet(f"{self.folder}/source={self.source}/batch={batch_id}")

    def add_at_end(self, rows: DataFrame) -> None:
        """Replace the alerts that wait for more input."""
        self.add(rows, AT_END)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts, with the stream (``source``) and micro-batch (``batch``) that wrote each."""
    return spark.read.schema(f"{SCHEMA}, source string, batch bigint").parquet(folder)
