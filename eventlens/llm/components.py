"""Connected components by repeated contraction, and comparison of bucket members in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import run_folder

BLOCK = 512
CELL_ROWS = 4_000


def store(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table below ``folder`` and read it back, which cuts its lineage."""
    table.write.parquet(f"{folder}/{name}")
    return table.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}")


def discard(table: DataFrame, folder: str, name: str) -> None:
    """Delete a table that ``store`` wrote in this run, once nothing reads it any more."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """Smallest reachable node (``component``) for every ``node`` of an edge table (a, b).

    Each round points every node to its smallest neighbour and moves the edges to
    those; the graph shrinks by a constant factor, so few rounds are needed.
    Only node and edge tables are kept, in shared storage.
    """
    folder = folder or run_folder(edges.sparkSession, "components")
    current = edges.select("a", "b").where("a <> b")
    steps: list[DataFrame] = []
    while True:
        current = store(current.distinct(), folder, f"edges-{len(steps)}")
        if current.isEmpty():
            break
        both = current.union(current.select("b", "a"))
        step = store(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                     .select("node", F.least("node", "least").alias("target")), folder, f"step-{len(steps)}")
        steps.append(step)
        left, right = (step.select(F.col("node").alias(end), F.col("target").alias(f"to_{end}")) for end in "ab")
        moved = current.join(left, "a").join(right, "b")
        current = moved.select(F.greatest("to_a", "to_b").alias("a"), F.least("to_a", "to_b").alias("b")).where("a <> b")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    result = steps[-1].select("node", F.col("target").alias("component"))
    for step in reversed(steps[:-1]):
        after = result.select(F.col("node").alias("target"), "component")
        result = step.join(after, "target", "left").select("node", F.coalesce("component", "target").alias("component"))
    return result


def comparison_cells(members: DataFrame) -> DataFrame:
    """Deal bucket members (id, bucket) out to cells of bounded size in which they are compared.

    Returns id, bucket, ``side`` and ``cell``.  Buckets with the same members are
    compared once.  A bucket of more than ``BLOCK`` members is cut into blocks and
    every pair of blocks gets a cell; where a cell holds two sides, only members of
    different sides still need comparing.  Small buckets share cells.  The list of shared
    buckets is written first: it is short, and Spark then joins it by its true size.
    """
    who = F.sum(F.xxhash64("id").cast("decimal(20,0)"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), who.alias("who")).where("size > 1")
    once = store(sizes.groupBy("who", "size").agg(F.min("bucket").alias("bucket")).select("bucket", "size"),
                 run_folder(members.sparkSession, "comparison_cells"), "buckets")
    slots = once.agg(F.ceil(F.sum("size") / CELL_ROWS)).first()[0] or 1
    blocks = once.select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    kept = members.select("id", "bucket").join(blocks, "bucket").withColumn("side", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("bucket"), F.lit(int(slots)))).otherwise(
        F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")))
    return kept.withColumn("other", other).select("id", "bucket", "side", cell.alias("cell"))


def forest(linked: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the smallest row that each row can reach."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, label, len(label)).min(axis=1)
        least = least[least]
        if np.array_equal(least, label):
            return label
        label = least
