"""Language identification by prediction by partial matching (PPM).

For every language a byte context tree holds how often each byte followed each
context of up to four bytes.  The trees are frozen after learning; a text then costs
each language an exact number of bits: a byte is coded in the longest known
context, after an escape for every longer one that has not seen it.  The language
with the shortest code wins.

Texts are compared in lower case, with everything but letters read as one space.
Sequences of every length are counted over all text.  A language's tree then keeps those that
make up at least ``MIN_SHARE`` of its bytes, which bounds it however much text there is; a byte that
follows in a rarer one costs an escape.  A text that is null or has
no letter is ``und``, as is every text if no language was learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.words import HashMemo, Texts, mix, text_slices

ORDER = 4
MIN_SHARE = 2e-6
UNKNOWN = "und"
_MEMO_BITS, _MEMO_ROWS = 20, 1 << 20
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[:128] = 0x20
_LETTER[0x61:0x7B] = np.arange(0x61, 0x7B)


def byte_sequences(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each byte that counts: its text, and the number made of it and the ``ORDER`` bytes before."""
    data = _LETTER[texts.data]
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    space = data == 0x20
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = ~(space[1:] & space[:-1])
    data, text = data[kept].astype(np.uint64), text[kept]
    code = data.copy()
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 0x20, dtype=np.uint64)
        before[back:] = np.where(text[back:] == text[:-back], data[:-back], np.uint64(0x20))
        code |= before << np.uint64(8 * back)
    return text, code


def add_up(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of each one's counts."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, np.int64)
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


class Tree(NamedTuple):
    """One language's costs in bits, per context length: of known sequences, and of escapes."""

    sequences: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def count_contexts(counts: DataFrame) -> DataFrame:
    """From counts (lang, code, n) of the longest sequences: those of every length, and of what they follow.

    Adds ``level`` (bytes before the last one), and for the bytes before it how often they were
    followed (``total``) and by how many different bytes (``followers``).
    """
    lengths = F.array(*(F.struct(F.lit(level).alias("level"), F.col("code").bitwiseAND(F.lit((1 << 8 * (level + 1)) - 1)).alias("code"))
                        for level in range(ORDER + 1)))
    sequences = counts.select("lang", "n", F.inline(lengths)).groupBy("lang", "level", "code").agg(F.sum("n").alias("n"))
    context = Window.partitionBy("lang", "level", F.shiftright("code", 8))
    return sequences.select("*", F.sum("n").over(context).alias("total"), F.count("*").over(context).alias("followers"))


def freeze(level: np.ndarray, codes: np.ndarray, often: np.ndarray, total: np.ndarray, followers: np.ndarray) -> Tree:
    """The context tree of one language's counted byte sequences."""
    tree = Tree([], [], [], [])
    for order in range(ORDER + 1):
        of_order = np.flatnonzero(level == order)
        of_order = of_order[np.argsort(codes[of_order])]
        seen = total[of_order] + followers[of_order]
        context, at = np.unique(codes[of_order] >> np.uint64(8), return_index=True)
        tree.sequences.append(codes[of_order])
        tree.costs.append(np.log2(seen / often[of_order]))
        tree.contexts.append(context)
        tree.escapes.append(np.log2(seen[at] / followers[of_order][at]))
    return tree


def _find(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
    return at, known[at] == values if len(known) else np.zeros(len(values), dtype=bool)


def code_lengths(tree: Tree, codes: np.ndarray) -> np.ndarray:
    """Bits that the last byte of each sequence costs after the bytes before it."""
    bits, left = np.zeros(len(codes)), np.arange(len(codes))
    for order in range(ORDER, -1, -1):
        part = codes[left] & np.uint64((1 << 8 * (order + 1)) - 1)
        at, known = _find(tree.sequences[order], part)
        bits[left[known]] += tree.costs[order][at[known]]
        left, part = left[~known], part[~known]
        at, known = _find(tree.contexts[order], part >> np.uint64(8))
        bits[left[known]] += tree.escapes[order][at[known]]
    bits[left] += 8
    return bits


class Model(NamedTuple):
    """Languages in alphabetical order and their frozen trees."""

    languages: list[str]
    trees: list[Tree]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def rows(language: str) -> pa.RecordBatch:
        codes, counts = add_up(*(np.concatenate(part) for part in zip(*held.pop(language))))
        return pa.RecordBatch.from_arrays([pa.array([language] * len(codes)), pa.array(codes.view(np.int64)), pa.array(counts)],
                                          names=["lang", "code", "n"])

    for batch in batches:
        language = np.array(batch["lang"].to_pylist(), dtype=object)
        for part in text_slices(batch["text"]):
            text, codes = byte_sequences(part)
            of_text = language[part.first:part.last]
            for name in set(of_text):
                found, counts = np.unique(codes[(of_text == name)[text]], return_counts=True)
                parts = held.setdefault(name, [])
                parts.append((found, counts.astype(np.int64)))
                if len(parts) > 16:
                    held[name] = [add_up(*(np.concatenate(column) for column in zip(*parts)))]
                    if len(held[name][0][0]) > 2_000_000:
                        yield rows(name)
    for name in list(held):
        yield rows(name)


def learn(docs: DataFrame, min_share: float = MIN_SHARE) -> Model:
    """Learn from all rows of ``docs`` (text, lang) in which neither is null."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", F.lower("text").alias("text"))
    counts = known.mapInArrow(_count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    sizes = known.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"))
    kept = count_contexts(counts).join(sizes, "lang").where(F.col("n") >= F.col("size") * min_share)
    rows = kept.select("lang", "level", "code", "n", "total", "followers").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    of_row = np.array(rows["lang"].to_pylist(), dtype=object)
    columns = [rows["level"].to_numpy(), rows["code"].to_numpy().astype(np.int64).view(np.uint64),
               *(rows[name].to_numpy().astype(np.float64) for name in ("n", "total", "followers"))]
    return Model(languages, [freeze(*(column[of_row == name] for column in columns)) for name in languages])


def identify(text: Column, model: Model) -> Column:
    """A struct per text: ``lang`` and ``score``, the share of that language if all are equally likely."""
    @F.arrow_udf("struct<lang:string,score:double>")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, trees = model
        memo, bits, used = HashMemo(_MEMO_BITS), np.zeros((2 * _MEMO_ROWS, len(trees)), dtype=np.float32), 0
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for part in text_slices(batch):
                of_text, codes = byte_sequences(part)
                hashes = mix(codes)
                row, missing = memo.find(hashes)
                if used + len(missing) > len(bits):
                    memo, used = HashMemo(_MEMO_BITS), 0
                    row, missing = memo.find(hashes)
                new, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
                for k, tree in enumerate(trees):
                    bits[used:used + len(new), k] = code_lengths(tree, codes[missing[at]])
                row[missing] = used + back
                memo.add(new, used + np.arange(len(new)))
                used += len(new)
                cost = np.stack([np.bincount(of_text, bits[row, k], minlength=part.last - part.first) for k in range(len(trees))], axis=1)
                winner = cost.argmin(axis=1)
                names += [languages[k] for k in winner.tolist()]
                scores.append(1 / np.exp2(np.maximum(cost.min(axis=1)[:, None] - cost, -1000)).sum(axis=1))
            yield pa.StructArray.from_arrays([pa.array(names, type=pa.string()), pa.array(np.concatenate(scores))], names=["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    has_letter = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    return F.when(has_letter, best(F.lower(text))).otherwise(nothing)
