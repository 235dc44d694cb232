"""Rows that later micro-batches still need.

Every micro-batch reads what the one before it left open and writes what it leaves
open itself.  Settled rows are not written again, so what a batch reads
follows the open rows, not the length of the stream.  A replayed batch reads the same
version again and overwrites its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class OpenRows:
    """One table of open rows below ``folder``, with a version per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema
        self._written: list[str] = []

    def _version(self, batch_id: int | None) -> DataFrame:
        if batch_id is None or batch_id < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/batch={batch_id}")

    def before(self, batch_id: int) -> DataFrame:
        """What the micro-batch before ``batch_id`` left open."""
        return self._version(batch_id - 1)

    def keep(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Leave ``rows`` open after ``batch_id`` and return them as written."""
        path = f"{self.folder}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        self._written.append(path)
        # The version before stays for a replay; older ones of this run are not read again.
        for old in self._written[:-2]:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(old)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
        self._written = self._written[-2:]
        return self._version(batch_id)

    def latest(self) -> DataFrame:
        """What the last micro-batch left open; no rows where no input has come yet."""
        self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.folder}/batch=-1")
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").load(self.folder))
        batch = F.regexp_extract("path", r"/batch=(-?\d+)/[^/]*$", 1).cast("int")
        return self._version(files.agg(F.max(batch)).first()[0])
