"""Quality rules from line labels: a linear-chain conditional random field marks
each line of a text as content or boilerplate, and the share of words in content
lines decides whether the text is kept.

Two plain rules come first: a text with fewer than 50 words, or with more than
half of its words in repeated three-word windows, is not kept.

The field is trained from texts that carry a good or bad label; every line takes
the label of its text.  Only the training sample is bounded (``TRAIN_TEXTS``).

Defined results: a null or empty text has no words and is not kept; without any
labelled texts every line counts as content; lines without a word have no label.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import SHORT_SLICE_BYTES, Texts, Words, hash_spans, mix, ngrams, split_words, text_slices

TRAIN_TEXTS = 4_000
MIN_WORDS = 50
MIN_CONTENT_SHARE = 0.5

FEATURES = ("constant", "some symbols", "many symbols", "mostly capitals", "many exclamation marks", "many digits",
            "few words", "long words", "repeats its words", "repeats an earlier line", "ends a sentence")
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _members(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL = _members("#*$%&|<>")
_CAPITAL = _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SMALL = _members("abcdefghijklmnopqrstuvwxyz")
_DIGIT = _members("0123456789")


class Lines(NamedTuple):
    """Lines that hold a word: their text's position, word count and features."""

    text: np.ndarray
    words: np.ndarray
    features: np.ndarray


def _repeated(group: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes within groups: how often each occurs there, and whether it occurred before."""
    key = mix(values + group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, back, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return count[back], first[back] != np.arange(len(key))


def describe(texts: Texts) -> tuple[np.ndarray, Lines]:
    """Counts per text, in the order of ``STATS``, and the lines of all texts."""
    data, offsets, count = texts.data, texts.offsets, len(texts.offsets) - 1
    words: Words = split_words(texts)
    text = np.repeat(np.arange(count), np.diff(offsets))

    breaks = np.flatnonzero(data == 0x0A)
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.append(begin[1:], len(data))
    end = end - ((end > begin) & (data[np.maximum(end, 1) - 1] == 0x0A) if len(data) else 0)
    line_of_word = np.searchsorted(begin, words.start, side="right") - 1
    n_words = np.bincount(line_of_word, minlength=len(begin))
    used = np.flatnonzero(n_words)
    begin, end, n_words = begin[used], end[used], n_words[used]
    line_of_word = np.searchsorted(used, line_of_word)
    line_text = np.searchsorted(offsets, begin, side="right") - 1
    _, is_copy = _repeated(line_text, hash_spans(data, begin, end))

    at, windows = ngrams(words, 3)
    often, _ = _repeated(words.text[at], windows)
    covered = np.zeros(len(words.text), dtype=bool)
    for k in range(3):
        covered[at[often > 1] + k] = True

    visible = np.zeros(len(data), dtype=bool)
    lengths = words.end - words.start
    visible[np.repeat(words.start - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())] = True
    characters = visible & ((data & 0xC0) != 0x80)
    stats = np.stack([np.bincount(words.text, minlength=count), np.bincount(text[characters], minlength=count),
                      np.bincount(text[_SYMBOL[data]], minlength=count),
                      np.bincount(line_text[is_copy], minlength=count),
                      np.bincount(words.text[covered], minlength=count)], axis=1)

    def total(member: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(member)])
        return sums[end] - sums[begin]

    letters, capitals = total(_CAPITAL[data] | _SMALL[data]), total(_CAPITAL[data])
    size, symbols = np.maximum(total(characters), 1), total(_SYMBOL[data])
    repeats = np.bincount(line_of_word[_repeated(line_of_word, words.hash)[1]], minlength=len(begin))
    last = np.searchsorted(line_of_word, np.arange(len(begin)), side="right") - 1
    features = np.stack([
        np.ones(len(begin)), symbols > 0.02 * size, symbols > 0.1 * size, capitals > 0.5 * np.maximum(letters, 1),
        total(data == 0x21) > 0.3 * n_words, total(_DIGIT[data]) > 0.2 * size, n_words < 4, size > 12 * n_words,
        repeats > 0.7 * n_words, is_copy, np.isin(data[words.end[last] - 1], list(b".?!:")) if len(last) else np.zeros(0),
    ], axis=1).astype(np.float32)
    return stats, Lines(line_text, n_words, features)


class LineModel(NamedTuple):
    """Weights of the content label per feature, and scores of label pairs (boilerplate, content)."""

    weights: np.ndarray
    pairs: np.ndarray


ALL_CONTENT = LineModel(np.eye(1, len(FEATURES))[0], np.zeros((2, 2)))


def _columns(text: np.ndarray) -> list[np.ndarray]:
    """Line numbers by place in their text: the first line of every text, then the second, ..."""
    start = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else np.zeros(0, int)
    size = np.diff(np.append(start, len(text)))
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    return [start[:np.searchsorted(-size, -k, side="left")] + k for k in range(int(size.max(initial=0)))]


def viterbi(model: LineModel, lines: Lines) -> np.ndarray:
    """Most probable label of every line (1: content), decoded for all texts side by side."""
    emitted = lines.features @ model.weights
    columns, back = _columns(lines.text), []
    best = np.zeros((len(columns[0]) if columns else 0, 2))
    finals = np.zeros((len(best), 2))
    for k, at in enumerate(columns):
        if k:
            options = best[:len(at), :, None] + model.pairs
            back.append(options.argmax(axis=1))
            best = options.max(axis=1)
        best = best[:len(at)] + np.stack([np.zeros(len(at)), emitted[at]], axis=1)
        finals[:len(at)] = best
    label = np.zeros(len(emitted), dtype=np.int64)
    state = finals.argmax(axis=1)
    for k in range(len(columns) - 1, -1, -1):
        at = columns[k]
        label[at] = state[:len(at)]
        if k:
            state[:len(at)] = back[k - 1][np.arange(len(at)), state[:len(at)]]
    return label


def train(lines: Lines, good: np.ndarray, steps: int = 120, rate: float = 0.5, penalty: float = 0.01) -> LineModel:
    """Fit the field by gradient ascent; ``good`` holds the label of each line's text (0 or 1).

    Both labels weigh the same in total, and so does every text within its label.
    """
    if not len(good):
        return ALL_CONTENT
    _, text, size = np.unique(lines.text, return_inverse=True, return_counts=True)
    share = 1.0 / size[text]
    share /= np.bincount(good, share, minlength=2)[good]
    columns = _columns(lines.text)
    weights, pairs = np.zeros(lines.features.shape[1]), np.zeros((2, 2))
    for _ in range(steps):
        emitted = np.stack([np.zeros(len(good)), lines.features @ weights], axis=1)
        forward, backward = np.zeros_like(emitted), np.zeros_like(emitted)
        for k, at in enumerate(columns):
            forward[at] = emitted[at]
            if k:
                forward[at] += np.logaddexp.reduce(forward[columns[k - 1][:len(at)]][:, :, None] + pairs, axis=1)
        for k in range(len(columns) - 1, 0, -1):
            at = columns[k]
            backward[columns[k - 1][:len(at)]] = np.logaddexp.reduce(
                pairs + (emitted[at] + backward[at])[:, None, :], axis=2)
        joint = forward + backward
        norm = np.logaddexp.reduce(joint, axis=1)
        content = np.exp(joint[:, 1] - norm)
        pair_step = np.zeros((2, 2))
        for k in range(1, len(columns)):
            at = columns[k]
            before = columns[k - 1][:len(at)]
            found = np.exp(forward[before][:, :, None] + pairs + (emitted[at] + backward[at])[:, None, :] - norm[at][:, None, None])
            pair_step -= (found * share[at][:, None, None]).sum(axis=0)
            np.add.at(pair_step, (good[before], good[at]), share[at])
        weights += rate * (lines.features.T @ (share * (good - content)) - penalty * weights)
        pairs += rate * (pair_step - penalty * pairs)
    return LineModel(weights, pairs)


def fit(docs: DataFrame, labels: DataFrame, texts: int = TRAIN_TEXTS) -> LineModel:
    """Train on at most ``texts`` labelled documents, half of them good and half bad.

    ``labels`` has doc_id and quality (0 or 1; null is ignored).
    """
    def some(quality: int) -> DataFrame:
        return (labels.where(F.col("quality") == quality).select("doc_id", F.lit(quality).alias("good"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts // 2))

    sample = (docs.select("doc_id", "text").join(F.broadcast(some(0).union(some(1))), "doc_id")
              .orderBy("doc_id").select("text", "good").toArrow())
    found, good, first = [], [], 0
    for part in text_slices(sample["text"].combine_chunks()):
        _, lines = describe(part)
        found.append(lines._replace(text=lines.text + part.first))
    if not found:
        return ALL_CONTENT
    lines = Lines(*(np.concatenate(columns) for columns in zip(*found)))
    return train(lines, sample["good"].to_numpy()[lines.text].astype(np.int64))


def judge(text: Column, model: LineModel) -> Column:
    """A struct per text: the counts of ``STATS``, ``base_failed``, ``content_lines`` and ``kept``.

    ``content_lines`` holds, for each line with a word, whether it is content.
    """
    fields = ",".join(f"{name}:long" for name in STATS)

    @F.arrow_udf(f"struct<{fields},base_failed:boolean,content_lines:array<boolean>,kept:boolean>")
    def verdict(batch: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(batch, SHORT_SLICE_BYTES):
            stats, lines = describe(part)
            label = viterbi(model, lines)
            n_words, repeated = stats[:, 0], stats[:, 4]
            content = np.bincount(lines.text, label * lines.words, minlength=len(stats))
            failed = (n_words < MIN_WORDS) | (100 * repeated > 50 * n_words)
            ends = np.searchsorted(lines.text, np.arange(len(stats) + 1)).astype(np.int32)
            parts.append(pa.StructArray.from_arrays(
                [*(pa.array(column) for column in stats.T.astype(np.int64)), pa.array(failed),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(label.astype(bool))),
                 pa.array(~failed & (content >= MIN_CONTENT_SHARE * n_words))],
                names=[*STATS, "base_failed", "content_lines", "kept"]))
        return pa.concat_arrays(parts) if parts else pa.array([], type=_VERDICT)

    return verdict(text)


_VERDICT = pa.struct([*((name, pa.int64()) for name in STATS), ("base_failed", pa.bool_()),
                      ("content_lines", pa.list_(pa.bool_())), ("kept", pa.bool_())])
