"""Find stretches of words that repeat with a fixed period, and keep one period of each.

A run is a stretch whose words equal those one period earlier, at least three periods
and 24 words long, that no neighbouring word extends.  Its period is the smallest one.

Short periods are found by comparing the words with themselves at every short lag.
Longer ones are sought scale by scale.  At each scale the words are cut into overlapping
pieces about as long as the period, and the least piece of every window is marked.
Inside a run the windows repeat, so the same piece is marked again exactly one period
later: two neighbouring marks of equal pieces give a lag to compare, which finds the run.

Texts are handled one by one inside their batch; no text waits for another.  Null and empty texts, and texts
shorter than 24 words, have no runs.  Rows are judged by themselves, whatever their doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.words import Words, hash_runs, mix, runs_of, split_words, text_slices

MIN_WORDS = 24
MIN_PERIODS = 3
SHORT_PERIODS = 12
RUN = "struct<start: long, length: long, period: long>"


def _window_least(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every window of ``size`` values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Positions whose value is the least of some window of ``size`` values."""
    if size == 1 or len(values) < size:
        return np.arange(len(values))
    edge = np.zeros(size - 1, dtype=values.dtype)
    greatest_minimum = ~_window_least(~np.concatenate([edge, _window_least(values, size), edge]), size)
    return np.flatnonzero(values == greatest_minimum)


def _stretches(names: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of all stretches of period ``lag`` that are long enough."""
    changes = np.concatenate([[-1], np.flatnonzero(names[lag:] != names[:-lag]), [len(names) - lag]])
    length = np.diff(changes) - 1 + lag
    found = np.flatnonzero(length >= max(MIN_WORDS, MIN_PERIODS * lag))
    return changes[found] + 1, length[found]


def _marked_lags(names: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of neighbouring equal marks at all scales up to periods of ``longest``."""
    places, lags, low = [], [], SHORT_PERIODS + 1
    while low <= longest:
        piece = low + low // 3
        # A window, its pieces and its copy one period later fit into three periods.
        window = 2 * low - piece + 1
        start = np.arange(len(names) - piece + 1)
        pieces = hash_runs(names, start, start + piece)
        marks = window_minima(pieces, window)
        marks = marks[np.argsort(pieces[marks], kind="stable")]
        lag = np.diff(marks)
        pair = np.flatnonzero((pieces[marks[1:]] == pieces[marks[:-1]]) & (lag >= low) & (lag <= piece))
        places.append(marks[pair])
        lags.append(lag[pair])
        low = piece + 1
    return (np.concatenate(places), np.concatenate(lags)) if places else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def find_runs(names: np.ndarray, text: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs in ``count`` texts whose words have these ``names``: text, first word, length and period, in order."""
    first = runs_of(text, count)
    # A name of its own between two texts keeps runs apart.
    place = np.arange(len(names)) + text
    joined = mix(np.arange(len(names) + count, dtype=np.uint64) + np.uint64(1 << 40))
    joined[place] = names
    begins = first[:-1] + np.arange(count)
    longest = int(np.diff(first).max(initial=0))
    found = []
    for lag in range(1, min(SHORT_PERIODS, longest // MIN_PERIODS) + 1):
        start, length = _stretches(joined, lag)
        found.append(np.stack([start, length, np.full(len(start), lag)], 1))
    places, lags = _marked_lags(joined, longest // MIN_PERIODS)
    seeds = np.unique(np.stack([np.searchsorted(begins, places, side="right") - 1, lags], 1), axis=0)
    for number, lag in seeds.tolist():
        begin, size = begins[number], first[number + 1] - first[number]
        if size >= MIN_PERIODS * lag:
            start, length = _stretches(joined[begin:begin + size], lag)
            found.append(np.stack([start + begin, length, np.full(len(start), lag)], 1))
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # Multiples of a period give the same stretch again: the smallest stays.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), dtype=bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    number = np.searchsorted(begins, runs[:, 0], side="right") - 1
    order = np.lexsort((runs[:, 2], runs[:, 0]))
    return number[order], (runs[:, 0] - begins[number])[order], runs[order, 1], runs[order, 2]


def join_words(data: np.ndarray, words: Words, kept: np.ndarray, count: int) -> list[str]:
    """The kept words of each text, joined by single spaces."""
    text, start, size = words.text[kept], words.start[kept], (words.end - words.start)[kept] + 1
    after = np.cumsum(size)
    joined = np.append(data, np.uint8(0x20))[np.repeat(start - (after - size), size) + np.arange(int(size.sum()))]
    joined[after - 1] = 0x20
    ends = np.concatenate([[0], after])[np.searchsorted(text, np.arange(count + 1))].tolist()
    raw = joined.tobytes()
    return [raw[a:max(b - 1, a)].decode() for a, b in zip(ends, ends[1:])]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch["text"]):
            words, count = split_words(part), part.last - part.first
            number, start, length, period = find_runs(words.hash, words.text, count)
            first = runs_of(words.text, count)
            change = np.zeros(len(words.text) + 1, dtype=np.int64)
            np.add.at(change, first[number] + start + period, 1)
            np.add.at(change, first[number] + start + length, -1)
            runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][part.first:part.last], pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(number, np.arange(count + 1)), pa.int32()), runs),
                 pa.array(join_words(part.data, words, np.cumsum(change)[:-1] == 0, count), type=pa.string())],
                names=["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, ``runs`` and the text without repeats.

    ``runs`` is ordered by start, then period.  Every word of a run after its first period is
    dropped; the others are joined by single spaces.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _collapse, f"doc_id {kind}, n_words long, runs array<{RUN}>, text string")
