"""Near-duplicate vectors by cross-polytope hashing, with every candidate pair verified.

A vector is turned by random signs and fast Hadamard transforms; its hash is the
axis it then lies closest to.  A bucket combines ``TURNS`` such axes, and each
vector also enters the buckets next to its own (multiprobe), so that a pair with
cosine 0.9 misses all ``TABLES`` tables with a probability of about 1 in 10,000.
Vectors that share a bucket are compared in double precision.

Vectors that are null, zero, or hold null or non-finite components link with
nothing; nor do vectors of different length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import comparison_cells, connected_components, forest, store
from eventlens.llm.words import mix
from eventlens.session import run_folder

TABLES, TURNS = 8, 2
MIN_COSINE = 0.9
_TABLE_SHIFT = np.uint64(56)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length must be a power of two."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), size // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        half *= 2
    return rows / np.sqrt(size)


def buckets(vectors: np.ndarray, tables: int = TABLES, turns: int = TURNS) -> np.ndarray:
    """Bucket keys per vector, ordered by table: its own bucket and those with runner-up axes."""
    count, length = vectors.shape
    size = 1 << max(length - 1, 1).bit_length()
    padded = np.zeros((count, size))
    padded[:, :length] = vectors
    keys, each = [], np.arange(count)
    for table in range(tables):
        axes = []
        for turn in range(turns):
            signs = np.random.default_rng([length, table, turn])
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * signs.choice([-1.0, 1.0], size))
            best = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            swap = np.abs(turned[each, best[:, 0]]) < np.abs(turned[each, best[:, 1]])
            best[swap] = best[swap][:, ::-1]
            axes.append([(2 * best[:, k] + (turned[each, best[:, k]] < 0)).astype(np.uint64) for k in (0, 1)])
        for changed in (c for n in range(turns + 1) for c in combinations(range(turns), n)):
            key = np.full(count, length, dtype=np.uint64)
            for turn in range(turns):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + axes[turn][turn in changed])
            keys.append((key >> np.uint64(8)) | (np.uint64(table) << _TABLE_SHIFT))
    return np.stack(keys, axis=1).view(np.int64)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """A list column of equally long, non-zero vectors as unit rows in double precision."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1)[:, None]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            keys = buckets(unit_vectors(batch["embedding"].take(pa.array(rows))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["vec_id"].to_numpy()[rows], keys.shape[1])), pa.array(keys.ravel())], names=["id", "bucket"])


def _compare(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        bucket = table["bucket"].to_numpy()
        order = np.lexsort((table["vec_id"].to_numpy(), bucket))
        table, bucket = table.take(order).combine_chunks(), bucket[order]
        ids, side = table["vec_id"].to_numpy(), table["side"].to_numpy()
        column = table["embedding"].combine_chunks()
        links, least = np.zeros(len(ids), np.int64), ids.copy()
        edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
        for first, last in zip(edges, edges[1:]):
            part = slice(first, last)
            own = unit_vectors(column[first:last])
            linked = own @ own.T >= threshold
            np.fill_diagonal(linked, False)
            if side[first:last].min() != side[first:last].max():
                linked &= side[part, None] != side[None, part]
            if not linked.any():
                continue
            least[part] = np.minimum(least[part], ids[part][forest(linked)])
            keys = buckets(own)
            a, b = np.nonzero(np.triu(linked))
            for at in range(0, len(a), 100_000):
                left, right = a[at:at + 100_000], b[at:at + 100_000]
                earlier = np.zeros(len(left), dtype=bool)
                for table_keys in np.split(keys, TABLES, axis=1):
                    if (table_keys[0, 0] >> 56) > (bucket[first] >> 56):
                        break
                    for i in range(table_keys.shape[1]):
                        for j in range(table_keys.shape[1]):
                            key = table_keys[left, i]
                            earlier |= (key == table_keys[right, j]) & (key < bucket[first])
                links[part] += np.bincount(left[~earlier], minlength=last - first) + np.bincount(right[~earlier], minlength=last - first)
        some = (links > 0) | (least != ids)
        return pa.table({"vec_id": ids[some], "n_links": links[some], "least": least[some]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = MIN_COSINE) -> DataFrame:
    """One row per vector (vec_id, embedding): n_links, component_id and kept.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``,
    each once: a pair counts in the first bucket that it shares.
    """
    folder = run_folder(vectors.sparkSession, "near_duplicate_vectors")
    value = F.col("embedding")
    good = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where(good).select("vec_id", "embedding")
    members = store(rows.mapInArrow(_hash_rows, "id long, bucket long").distinct(), folder, "members")
    cells = comparison_cells(members).withColumnRenamed("id", "vec_id").join(rows, "vec_id")
    found = store(cells.groupBy("cell").applyInArrow(_compare(threshold), "vec_id long, n_links long, least long"), folder, "links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")), f"{folder}/components")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (vectors.select("vec_id").join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
