"""Writing job results as tables.

Jobs write their outputs to parquet below the run folder and hand back a
DataFrame that reads the written table, so later actions neither recompute
the plan nor keep its lineage.  Side outputs share one write, partitioned by
their ``status`` column: one pass over the data, one folder per output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventlens.session import run_folder


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                columns: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as parquet and return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # An empty partitioned table has no file that tells its columns.
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    return out.select(*(columns or df.columns))


def write_result(df: DataFrame, job: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a job's result to a fresh folder below the checkpoint root."""
    return write_table(df, run_folder(df.sparkSession, job), partition_by, df.columns)


def stage(df: DataFrame, job: str, step: str) -> DataFrame:
    """Write an intermediate result once and read it back.

    For inputs that several later branches read and that are costly to
    recompute (parsed text): the branches then scan the written table
    instead of parsing again, and the plan's lineage is cut at this point.
    The table lives in the job's run folder below the checkpoint root.
    """
    return write_table(df, f"{run_folder(df.sparkSession, job)}/{step}")
