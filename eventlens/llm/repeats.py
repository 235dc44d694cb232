"""Remove passages that repeat text of earlier documents, found by recompression.

A text is rewritten in rounds: runs of one symbol get a common name, then
neighbouring pairs whose symbols fall into opposite halves of the alphabet do.
Names are hashes, so every task gives equal pairs equal names, and the inner
symbols of equal passages are equal wherever the passages stand.

The symbols are compared over all documents from the top down:

1. Two neighbouring high symbols cover about sixty words.  Where an earlier document
   holds the same words, the whole passage is a repeat and is settled by one row.
2. A window of words is filed under a low symbol whose words it holds entirely, as
   each symbol carries the words on which its making depended.  Equal windows are
   therefore filed alike, and symbols of one document only rule their windows out.
3. Only windows of shared symbols outside the settled passages are compared as a whole.

Null and empty texts, texts shorter than a window and rows without a doc_id lose
nothing.  Rows that share a doc_id are not earlier than each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import discard, store
from eventlens.llm.words import Words, hash_runs, mix, ngrams, split_words, text_slices
from eventlens.session import run_folder

WINDOW_WORDS = 13
FILING_ROUNDS, PASSAGE_ROUNDS = 2, 12
_TEXT = np.uint64(0xD1342543DE82EF95)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = np.uint64(1)


def _merge(joined: np.ndarray, text: np.ndarray, name: np.ndarray, span: np.ndarray, seen: np.ndarray, salt: int):
    """Join each symbol marked in ``joined`` to the one before it and name the results."""
    start = np.flatnonzero(~joined)
    size = np.diff(np.append(start, len(name)))
    name = np.where(size > 1, mix(hash_runs(name, start, start + size) + np.uint64(salt)), name[start])
    last = start + size - 1
    return text[start], name, np.stack([span[start, 0], span[last, 1]], 1), np.stack(
        [np.minimum.reduceat(seen[:, 0], start), np.maximum.reduceat(seen[:, 1], start)], 1)


def _look_around(text: np.ndarray, span: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Extend what each symbol depends on by its neighbours; a text's edge counts as a word outside."""
    same = text[1:] == text[:-1]
    low, high = seen[:, 0].copy(), seen[:, 1].copy()
    low[1:] = np.minimum(low[1:], np.where(same, seen[:-1, 0], span[1:, 0] - 1))
    high[:-1] = np.maximum(high[:-1], np.where(same, seen[1:, 1], span[:-1, 1] + 1))
    low[0], high[-1] = min(low[0], span[0, 0] - 1), max(high[-1], span[-1, 1] + 1)
    return np.stack([low, high], 1)


class Symbols(NamedTuple):
    """The symbols after a round: text, first and last word (exclusive), and the words they depend on."""

    text: np.ndarray
    span: np.ndarray
    seen: np.ndarray


def recompress(words: Words, rounds: int = PASSAGE_ROUNDS) -> list[Symbols]:
    """Name runs and pairs ``rounds`` times; each round leaves about three quarters of the symbols."""
    text, name, place = words.text, words.hash, np.arange(len(words.text))
    span = seen = np.stack([place, place + 1], 1)
    found = []
    for level in range(1, rounds + 1 if len(place) else 0):
        around = _look_around(text, span, seen)
        same = np.concatenate([[False], (text[1:] == text[:-1]) & (name[1:] == name[:-1])])
        text, name, span, seen = _merge(same, text, name, span, around, 2 * level)
        around = _look_around(text, span, seen)
        half = (mix(name + np.uint64(level)) & np.uint64(1)).astype(bool)
        pair = np.concatenate([[False], (text[1:] == text[:-1]) & ~half[:-1] & half[1:]])
        text, name, span, seen = _merge(pair, text, name, span, around, 2 * level + 1)
        found.append(Symbols(text, span, seen))
    return found


def filed_windows(words: Words, levels: list[Symbols], window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows: first word, hash of their words, and the key under which each is filed."""
    at, whole = ngrams(words, window)
    if not len(at):
        return at, whole, whole
    key = np.full(len(words.text), _NONE)
    for level, (_, _, seen) in enumerate(levels[:FILING_ROUNDS], 1):
        held = (seen[:, 1] - seen[:, 0] <= window) & (seen[:, 0] >= 0) & (seen[:, 1] <= len(words.text))
        low, high = seen[held, 0], seen[held, 1]
        made_from = hash_runs(words.hash, low, high) ^ np.uint64(level)
        for shift in range(window):
            use = (high - low + shift <= window) & (low >= shift)
            np.minimum.at(key, low[use] - shift, made_from[use])
    key = key[at]
    return at, whole, np.where(key == _NONE, whole, key)


def passages(words: Words, levels: list[Symbols], window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring pairs of the highest symbols: first word, last word (exclusive) and hash of all their words."""
    if not levels:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text, span, _ = levels[-1]
    last = np.arange(len(text))
    last[:-1] += text[1:] == text[:-1]
    low, high = span[:, 0], span[last, 1]
    long = high - low >= window
    low, high = low[long], high[long]
    return low, high, hash_runs(words.hash, low, high)


def _covered(low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a span."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, low, 1)
    np.add.at(change, high, -1)
    return np.cumsum(change)[:-1] > 0


def _of_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that differ between the texts of a slice."""
    return mix(hashes + _TEXT * (text + 1).astype(np.uint64))


def _listed(column: pa.Array, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which hashes their text's list in ``column`` (``array<long>``, null: empty) holds."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    lists = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.isin(_of_text(hashes, text), _of_text(lists, np.repeat(np.arange(len(sizes)), sizes)))


def _rows(ids: pa.Array, text: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    _, first = np.unique(_of_text(hashes, text), return_index=True)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(text[first])), pa.array(hashes[first].view(np.int64))], names=["doc_id", "hash"])


def _symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The names under which a document can be found: odd ones are passages, even ones keys of windows."""
    for batch in batches:
        for part in text_slices(batch["text"]):
            words = split_words(part)
            levels = recompress(words)
            at, _, key = filed_windows(words, levels)
            low, _, name = passages(words, levels)
            yield _rows(batch["doc_id"][part.first:part.last], np.concatenate([words.text[at], words.text[low]]),
                        np.concatenate([key & ~_ODD, name | _ODD]))


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of shared keys outside the passages that an earlier document holds."""
    for batch in batches:
        for part in text_slices(batch["text"]):
            words, shared = split_words(part), batch["shared"][part.first:part.last]
            levels = recompress(words)
            at, whole, key = filed_windows(words, levels)
            low, high, name = passages(words, levels)
            settled = _listed(shared, name | _ODD, words.text[low])
            inside = _covered(low[settled], high[settled] - WINDOW_WORDS + 1, len(words.text))
            use = _listed(shared, key & ~_ODD, words.text[at]) & ~inside[at]
            yield _rows(batch["doc_id"][part.first:part.last], words.text[at[use]], whole[use] & ~_ODD)


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch["text"]):
            words, count = split_words(part), part.last - part.first
            repeated = batch["repeated"][part.first:part.last]
            at, whole = ngrams(words, WINDOW_WORDS)
            at = at[_listed(repeated, whole & ~_ODD, words.text[at])]
            low, high, name = passages(words, recompress(words))
            settled = _listed(repeated, name | _ODD, words.text[low])
            kept = ~_covered(np.concatenate([at, low[settled]]), np.concatenate([at + WINDOW_WORDS, high[settled]]), len(words.text))
            text, start, size = words.text[kept], words.start[kept], (words.end - words.start)[kept] + 1
            after = np.cumsum(size)
            source = np.repeat(start - (after - size), size) + np.arange(int(size.sum()))
            joined = np.append(part.data, np.uint8(0x20))[source]
            joined[after - 1] = 0x20
            ends = np.concatenate([[0], after])[np.searchsorted(text, np.arange(count + 1))].tolist()
            raw = joined.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][part.first:part.last], pa.array(np.bincount(words.text, minlength=count)),
                 pa.array(np.bincount(words.text[~kept], minlength=count)),
                 pa.array([raw[a:max(b - 1, a)].decode() for a, b in zip(ends, ends[1:])], type=pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) without the words covered by a window that an earlier document holds.

    Returns doc_id, n_words, n_removed and the kept words joined by spaces as ``text``.
    """
    folder = run_folder(docs.sparkSession, "remove_repeats")
    texts, row, is_passage = docs.select("doc_id", "text"), "doc_id long, hash long", F.col("hash").bitwiseAND(1) == 1
    symbols = store(texts.where("doc_id IS NOT NULL").mapInArrow(_symbols, row), folder, "symbols")
    shared = symbols.groupBy("hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs")).where("docs > 1").drop("docs")
    known = symbols.join(shared, "hash").where(~is_passage | (F.col("doc_id") > F.col("first"))).select("doc_id", "hash")
    lists = store(known.groupBy("doc_id").agg(F.collect_list("hash").alias("shared")), folder, "shared")
    discard(symbols, folder, "symbols")
    windows = store(texts.join(lists, "doc_id").mapInArrow(_open_windows, row), folder, "windows")
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs")).where("docs > 1").drop("docs")
    later = windows.join(first, "hash").where("doc_id > first").select("doc_id", "hash")
    settled = lists.select("doc_id", F.explode("shared").alias("hash")).where(is_passage)
    repeated = later.union(settled).groupBy("doc_id").agg(F.collect_list("hash").alias("repeated"))
    return texts.join(repeated, "doc_id", "left").mapInArrow(_strip, "doc_id long, n_words long, n_removed long, text string")
