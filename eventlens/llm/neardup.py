"""Near-duplicate texts: MinHash bands propose groups, exact comparison confirms them.

Texts are compared as sets of five-word shingles (a shorter text is one shingle of
all its words); a Jaccard similarity of 0.8 links two texts, and linked texts form
a group.  With 25 bands of 4 coordinates a linked pair goes unseen with a
probability below 1 in 100,000.  Texts with the same words are compared once.

A text without words (null or empty) is in a group of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import comparison_cells, connected_components, forest, store
from eventlens.llm.minhash import bands, dart_signatures
from eventlens.llm.words import SHORT_SLICE_BYTES, Texts, mix, ngrams, split_words, text_slices
from eventlens.session import run_folder

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 4
_COLUMNS = 8192


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each shingle's text and hash, and a 64-bit key per text of its whole word sequence."""
    words, count = split_words(texts), len(texts.offsets) - 1
    place = np.arange(len(words.text)) - np.searchsorted(words.text, words.text)
    step = np.uint64(0x9E3779B97F4A7C15)
    key = np.zeros(count, dtype=np.uint64)
    np.add.at(key, words.text, mix(words.hash + step * (place + 1).astype(np.uint64)))
    at, hashes = ngrams(words, SHINGLE_WORDS)
    size = np.bincount(words.text, minlength=count)
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    text = np.concatenate([words.text[at], short])
    order = np.argsort(text, kind="stable")
    return text[order], np.concatenate([hashes, mix(key[short])])[order], key


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch["text"], SHORT_SLICE_BYTES):
            count = part.last - part.first
            text, hashes, key = shingles(part)
            keys = bands(dart_signatures(text, hashes, count, BANDS * BAND_ROWS), BAND_ROWS).view(np.int64)
            some = np.bincount(text, minlength=count) > 0
            ends = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][part.first:part.last], pa.array(key.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[some].ravel()))], names=["doc_id", "words", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch["text"], SHORT_SLICE_BYTES):
            text, hashes, _ = shingles(part)
            both = np.unique((text.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
            ends = np.searchsorted(both, np.arange(part.last - part.first + 1, dtype=np.uint64) << np.uint64(32))
            values = (both & np.uint64(0xFFFFFFFF)).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][part.first:part.last], pa.array([values[a:b].tobytes() for a, b in zip(ends, ends[1:])], type=pa.binary())],
                names=["id", "shingles"])


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of all pairs of sets."""
    size = np.array([len(one) for one in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(often > 1, np.cumsum(often > 1) - 1, -1)[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        held = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - low)), dtype=np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += held @ held.T
    return common / (size[:, None] + size[None, :] - common)


def _compare(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        bucket, ids = table["bucket"].to_numpy(), table["id"].to_numpy()
        order = np.lexsort((ids, bucket))
        bucket, ids = bucket[order], ids[order]
        sets = table["shingles"].combine_chunks()
        least = ids.copy()
        edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
        for first, last in zip(edges, edges[1:]):
            own = [np.frombuffer(sets[i].as_buffer(), dtype="<u4") for i in order[first:last].tolist()]
            least[first:last] = ids[first:last][forest(similarities(own) >= threshold - 1e-6)]
        return pa.table({"a": ids[least != ids], "b": least[least != ids]})

    return compare


def near_duplicates(docs: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document (doc_id, text): component_id, its group's smallest doc_id, and kept.

    A row without a doc_id joins the group of a text with the same words, if there is one;
    otherwise its component_id is null.  Its ``kept`` is null.  The lists of ids that select
    texts are written before they are joined, so Spark sends whole texts through a shuffle
    only where a list is too long to be broadcast.
    """
    folder = run_folder(docs.sparkSession, "near_duplicates")
    texts = docs.select("doc_id", "text")
    sketches = store(texts.mapInArrow(_sketch, "doc_id long, words long, bands array<long>"), folder, "sketches")
    firsts = store(sketches.where(F.size("bands") > 0).groupBy("words").agg(F.min("doc_id").alias("first")), folder, "firsts")
    members = (sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
               .select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket")))
    cells = store(comparison_cells(members), folder, "cells")
    likely = store(cells.select(F.col("id").alias("doc_id")).distinct(), folder, "likely")
    sets = store(texts.join(likely, "doc_id", "left_semi").mapInArrow(_shingle_sets, "id long, shingles binary"), folder, "shingles")
    links = cells.join(sets, "id").groupBy("cell").applyInArrow(_compare(threshold), "a long, b long")
    groups = connected_components(links, f"{folder}/components").withColumnRenamed("node", "first")
    named = firsts.join(groups, "first", "left").select("words", F.coalesce("component", "first").alias("component_id"))
    return (sketches.select("doc_id", F.when(F.size("bands") > 0, F.col("words")).alias("words")).join(named, "words", "left")
            .select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
