"""How well the text before a phrase foretells it.

Texts are cut into phrases after words picked by their hash, about every ``PHRASE_WORDS``
words, so equal passages are cut alike wherever they stand.  The hash of one phrase is
the context of the next: the phrase that followed it most often is foretold, and one bit
says whether it comes.  The bit's probability mixes, in the logistic domain, what this context
has seen with how often contexts that have seen as much were right.  A phrase that comes
otherwise, or without a known context, is left to its words.

A learned text never foretells itself: its own phrases are taken out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import store
from eventlens.llm.words import Words, hash_runs, mix

PHRASE_WORDS = 12
_CUT = np.uint64(0x5851F42D4C957F2D)


def phrase_bounds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of every phrase; none reaches over the end of its text."""
    count = len(words.hash)
    cut = mix(words.hash ^ _CUT) % np.uint64(PHRASE_WORDS) == 0
    cut[:-1] |= words.text[1:] != words.text[:-1]
    cut[count - 1:] = True
    last = np.flatnonzero(cut) + 1
    return np.concatenate([np.zeros(min(count, 1), np.int64), last[:-1]]), last


def successions(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every phrase but the first of a text: the one before it, itself, its text, and its bounds."""
    first, last = phrase_bounds(words)
    value, text = hash_runs(words.hash, first, last).view(np.int64), words.text[first]
    follows = np.flatnonzero(text[1:] == text[:-1]) + 1
    return value[follows - 1], value[follows], text[follows], first[follows], last[follows]


def _odds(hits: Column, misses: Column) -> Column:
    return F.log((hits + 0.4) / (misses + 0.4))


def _magnitude(count: Column) -> Column:
    return F.least(F.floor(F.log2(count + 1)), F.lit(12))


def foretold(learned: DataFrame, phrases: DataFrame, folder: str) -> DataFrame:
    """Phrases whose context foretells one, with the log10 ``chance`` given to what came and whether it was a ``hit``.

    ``learned`` has a row (context, phrase) per learned phrase; ``phrases`` has context, phrase, ``own``
    (how often their own text was learned with that pair) and any other columns.
    Counts are added up before they are shuffled, so a passage that a third of all texts share is no hot key.
    """
    # A context with one learned phrase foretells it too: other texts may repeat it.
    pairs = learned.groupBy("context", "phrase").agg(F.count("*").alias("n"))
    known = pairs.groupBy("context").agg(F.max(F.struct("n", "phrase")).alias("best"), F.sum("n").alias("total"))
    hit = F.col("phrase") == F.col("best.phrase")
    right = F.col("best.n") - F.when(hit, F.col("own")).otherwise(0)
    wrong = F.col("total") - F.col("best.n") - F.when(hit, 0).otherwise(F.col("own"))
    seen = store(phrases.join(known, "context").select(
        *(name for name in phrases.columns if name not in ("context", "own")),
        hit.alias("hit"), right.alias("right"), F.greatest(wrong, F.lit(0)).alias("wrong")).where(F.col("right") > 0), folder, "foretold")
    gate = [_magnitude(F.col(name)).alias(f"{name}_gate") for name in ("right", "wrong")]
    rates = seen.groupBy(*gate).agg(F.count_if("hit").alias("hits"), F.count_if(~F.col("hit")).alias("misses"))
    mixed = (_odds(F.col("right"), F.col("wrong")) + 3 * _odds(F.col("hits"), F.col("misses"))) / 4
    chance = -F.log1p(F.exp(F.when(F.col("hit"), -mixed).otherwise(mixed))) / float(np.log(10))
    return (seen.select("*", *gate).join(F.broadcast(rates), ["right_gate", "wrong_gate"])
            .withColumn("chance", chance).withColumn("other", -F.log1p(F.exp(mixed)) / float(np.log(10)))
            .drop("right_gate", "wrong_gate", "right", "wrong", "hits", "misses"))


def unpack_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (phrase, hash) for every 64-bit hash packed into ``rare``."""
    for batch in batches:
        packed = [np.frombuffer(value, dtype="<i8") for value in batch["rare"].to_pylist()]
        times = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["phrase"].to_numpy(), times)),
                                          pa.array(np.concatenate([np.zeros(0, "<i8"), *packed]))], names=["phrase", "hash"])


def gains(seen: DataFrame, spelled: DataFrame) -> DataFrame:
    """Log10 of how much likelier (or less likely) each foretold phrase is than by its words alone: ``seen`` with ``gain``.

    ``seen`` has ``words``, the log10 chance of a phrase's frequent words, and ``rare``, the packed hashes of the
    others, whose chances are in ``spelled`` (hash, chance).  A phrase that comes as foretold could
    also have been spelled out, so both ways add up.
    """
    hits = seen.where("hit")
    rare = (hits.where(F.length("rare") > 0).select("phrase", "rare").dropDuplicates(["phrase"])
            .mapInArrow(unpack_hashes, "phrase long, hash long")
            .join(spelled, "hash").groupBy("phrase").agg(F.sum("chance").alias("rare_words")))
    by_words = F.col("words") + F.coalesce("rare_words", F.lit(0.0))
    # log10(foretold + (1 - foretold) * spelled) - log10(spelled)
    gain = F.col("chance") - by_words + F.log1p(F.pow(F.lit(10.0), F.col("other") + by_words - F.col("chance"))) / float(np.log(10))
    found = hits.join(rare, "phrase", "left").withColumn("gain", gain).drop("rare_words")
    return found.unionByName(seen.where("NOT hit").withColumn("gain", F.col("chance")))
