"""Group spelling variants: words one edit away from a far more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Such words share everything but one piece of two letters, so they are filed under a
key for each piece, made of all other letters.  Words with equal keys stand next to each
other once the keys are sorted.  There, padded matrices of letters compare whole blocks of
words with each other: common prefix and common suffix together reach the longer
length minus one exactly for near words.

A word's form is its most frequent near word if that is ``ratio`` times as frequent, and its
root is where following forms ends.  Words longer than ``PIECES`` pieces are cut into that many larger
ones.  A key's words differ in one piece only, which bounds how many there can be,
whatever the size of the corpus.

Null and empty texts have no words.  Repeated rows count each time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import store
from eventlens.llm.words import hash_runs, mix
from eventlens.session import run_folder

LETTERS = r"[^A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECES = 32
BLOCK = 16
CELL_BYTES = 1 << 22
_SALT = np.uint64(0x9E3779B97F4A7C15)


def words_in(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) per run of Latin letters in ``docs`` (doc_id, text); only A-Z are lower-cased."""
    runs = F.split(F.translate("text", UPPER, LOWER), LETTERS)
    return docs.select("doc_id", F.explode(runs).alias("word")).where("word <> ''")


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in one array, and where each word begins, with the total at the end."""
    size = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    return codes, np.concatenate([[0], np.cumsum(size)])


def _piece_size(length: np.ndarray) -> np.ndarray:
    return np.maximum(2, -(-length // PIECES))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """File each word under its keys, as the shorter (or equal) and as the longer word of a pair.

    ``place`` is twice the number of the piece left out, plus one where the word is the longer.
    """
    for batch in batches:
        codes, begin = _letters(batch["word"])
        codes = mix(codes.astype(np.uint64) + _SALT)
        for longer in (0, 1):
            length = np.diff(begin) - longer
            piece = _piece_size(length)
            count = np.where(length > 0, -(-length // piece), 0)
            word = np.repeat(np.arange(len(length)), count)
            number = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
            first, end = begin[word], begin[word + 1]
            left = first + number * piece[word]
            right = np.minimum(left + piece[word] + longer, end)
            key = mix(hash_runs(codes, first, left) + _SALT * (number + 1).astype(np.uint64)) ^ hash_runs(codes, right, end)
            key = mix(key + length[word].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(2 * number + longer), batch["word"].take(pa.array(word)), batch["n"].take(pa.array(word))],
                names=["key", "place", "word", "n"])


def _matrices(codes: np.ndarray, begin: np.ndarray, width: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Letters padded on the right, and padded on the left and read backwards; one column more than the longest."""
    length = np.diff(begin)
    row = np.repeat(np.arange(len(length)), length)
    column = np.arange(len(codes)) - np.repeat(begin[:-1], length)
    ahead, back = (np.zeros((rows, width + 1), dtype=codes.dtype) for _ in range(2))
    ahead[row, column] = codes
    back[row, np.repeat(length, length) - 1 - column] = codes
    return ahead, back


def _common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every row of a block with every row of another."""
    return (one[:, :, None, :] != other[:, None, :, :]).argmax(axis=-1)


def near_pairs(words: pa.Array, key: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near words with equal keys; ``key`` is sorted.  Each pair is found under one key only."""
    codes, begin = _letters(words)
    width, codes = int(np.diff(begin).max()), codes.astype(np.min_scalar_type(int(codes.max())))
    size = min(BLOCK, max(1, CELL_BYTES // (width + 1)))
    blocks = -(-len(key) // size)

    def in_blocks(values: np.ndarray, padding: int) -> np.ndarray:
        return np.append(values, np.full(blocks * size - len(key), padding)).reshape(blocks, size)

    ahead, back = (m.reshape(blocks, size, width + 1) for m in _matrices(codes, begin, width, blocks * size))
    length, place = in_blocks(np.diff(begin), 0), in_blocks(place, 0)
    bucket = in_blocks(np.cumsum(np.append(True, key[1:] != key[:-1])), -1)
    left, right, step = [], [], max(1, CELL_BYTES // (size * size * (width + 1)))
    for apart in range(blocks):
        # Two blocks are compared where one key reaches from the first to the second.
        reach = np.flatnonzero((bucket[:blocks - apart, -1] == bucket[apart:, 0]) | (apart == 0))
        if not len(reach):
            break
        for a in np.split(reach, np.arange(step, len(reach), step)):
            b = a + apart
            one, other = length[a][:, :, None], length[b][:, None, :]
            long, short = np.maximum(one, other), np.minimum(one, other)
            prefix, suffix = _common(ahead[a], ahead[b]), _common(back[a], back[b])
            near = (bucket[a][:, :, None] == bucket[b][:, None, :]) & (short > 0) & (long - short <= 1) & (prefix + suffix >= long - 1)
            # Words of equal length are compared under keys of that length, and a pair under the piece its prefix ends in.
            longer = (place[a][:, :, None] | place[b][:, None, :]) & 1
            piece = np.minimum(prefix, short - 1) // _piece_size(short)
            cell, i, j = np.nonzero(near & (longer == long - short) & (piece == place[a][:, :, None] >> 1))
            i, j = a[cell] * size + i, b[cell] * size + j
            left.append(i[i < j])
            right.append(j[i < j])
    return np.concatenate(left), np.concatenate(right)


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows sorted by key anew, so that no key is spread over two batches."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(np.searchsorted(batch["key"].to_numpy(), batch["key"][-1].as_py()))
        if last or (waiting and waiting[-1]["key"][-1] != batch["key"][-1]):
            yield pa.concat_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.concat_batches(waiting)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words, in both directions, among rows sorted by key."""
    for batch in _whole_keys(batches):
        key, place = batch["key"].to_numpy(), batch["place"].to_numpy()
        shared = np.zeros(len(key) + 1, dtype=bool)
        shared[1:-1] = key[1:] == key[:-1]
        shared = shared[1:] | shared[:-1]
        # Words of like length are compared together, so that one long word does not widen all rows.
        width = np.log2(pc.utf8_length(batch["word"]).to_numpy() - (place & 1) + 1).astype(int)
        for like in np.unique(width[shared]):
            rows = np.flatnonzero(shared & (width == like))
            one, other = near_pairs(batch["word"].take(pa.array(rows)), key[rows], place[rows])
            one, other = pa.array(rows[np.concatenate([one, other])]), pa.array(rows[np.concatenate([other, one])])
            yield pa.RecordBatch.from_arrays(
                [batch["word"].take(one), batch["word"].take(other), batch["n"].take(other)], names=["word", "other", "other_n"])


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Follow the forms (word, form) from every word to the last."""
    roots = store(forms.select("word", F.col("form").alias("root")), folder, "roots-0")
    for number in itertools.count(1):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = store(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                        folder, f"roots-{number}")
        if further.where("moved").isEmpty():
            return roots
        roots = further.select("word", "root")


def group_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the distinct words of ``words`` (one row per occurrence, column ``word``).

    Only words of ``min_letters`` letters and ``min_count`` occurrences are looked at; ``ratio`` must be above 1.
    Returns word, form (null if the word has none), root (the word itself if it has no form), n
    (occurrences), n_near (near words) and form_n (occurrences of the form).  Among equally frequent
    near words the first in code-point order is the form.
    """
    folder = run_folder(words.sparkSession, "spelling")
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counted = store(counted, folder, "words")
    keys = counted.mapInArrow(_keys, "key long, place long, word string, n long")
    pairs = keys.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, "word string, other string, other_n long")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = store(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.other")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), folder, "forms")
    return (found.join(_roots(found.where("form IS NOT NULL"), folder), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
