"""Sample documents so that token shares meet target weights on several margins.

Documents fall into cells by source, language and topic.  A document is kept with
its cell's probability.  Iterative proportional fitting scales the probabilities
until every margin has its target shares; none exceeds 1, so where a cell is kept
whole, others make up for it.  Of all such probabilities, those are taken that keep
the most tokens.

Targets flatten the margins: a value's target is its share to the power given for
the margin (1 keeps the shares, 0 makes them equal).  The flatter the targets, the more a
rare value limits the whole, so the caller says how much of the tokens must stay.  The powers
are moved towards 1, all by the same ``strength``, just as far as that asks for, and the targets
that follow are met.  Null is a value like any
other.  Texts without words weigh nothing; a cell of only such texts is not kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import discard, store
from eventlens.llm.words import Texts, split_words, text_slices
from eventlens.session import run_folder

POWERS = {"source": 0.5, "lang": 0.7, "topic": 0.5}
TOPICS, MIN_TOPIC_WORDS, WORD_SLOTS, MAX_ROUNDS = 8, 50, 256, 20
# Profiles are kept as 16-bit numbers; texts are read in short slices, as each needs many times its size.
STEPS, PROFILE_BYTES = 65_535, 1 << 17
LEAST_KEPT, STRENGTH_STEPS = 0.5, 7
MAX_SWEEPS, TOLERANCE = 500, 1e-3
_LARGEST_FACTOR = 1e100


def word_profile(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Word counts per text, and unit rows that tell which hashed words a text uses often."""
    words, count = split_words(texts), len(texts.offsets) - 1
    slot = words.text * WORD_SLOTS + (words.hash % np.uint64(WORD_SLOTS)).astype(np.int64)
    rows = np.sqrt(np.bincount(slot, minlength=count * WORD_SLOTS).reshape(count, WORD_SLOTS))
    return np.bincount(words.text, minlength=count), rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-12)[:, None]


def profiles(text: Column) -> Column:
    """A struct per text: its number of words, and its word profile in steps of 1 / ``STEPS``."""

    @F.arrow_udf("struct<tokens:long,profile:binary>")
    def build(batch: pa.Array) -> pa.Array:
        tokens, rows = [np.zeros(0, np.int64)], [np.zeros((0, WORD_SLOTS), "<u2")]
        for part in text_slices(batch, PROFILE_BYTES):
            count, profile = word_profile(part)
            tokens.append(count)
            rows.append(np.round(profile * STEPS).astype("<u2"))
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * (2 * WORD_SLOTS)
        packed = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(rows))])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(tokens)), packed], names=["tokens", "profile"])

    return build(text)


def _unpack(packed: pa.Array) -> np.ndarray:
    if not len(packed):
        return np.zeros((0, WORD_SLOTS), "<u2")
    _, offsets, data = packed.buffers()
    first = np.frombuffer(offsets, np.int32 if pa.types.is_binary(packed.type) else np.int64)[packed.offset]
    return np.frombuffer(data, "<u2", len(packed) * WORD_SLOTS, first).reshape(-1, WORD_SLOTS)


def fit_topics(found: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Topic centres by k-means on all profiles of texts (tokens, profile) that are long enough.

    Every round is one Spark job that adds up the profiles nearest to each centre.  The sums are
    whole numbers, so they do not depend on how the rows are dealt out.
    """
    fitted = found.where(F.col("tokens") >= MIN_TOPIC_WORDS).select("profile")
    # Equal profiles have equal hashes, so copies of a text give one first centre at most.
    name = F.xxhash64("profile")
    names = [row[1] for row in fitted.groupBy(F.pmod(name, F.lit(topics))).agg(F.min(name)).collect()]
    if not names:
        return np.zeros((1, WORD_SLOTS))
    first = fitted.where(name.isin(names)).distinct().orderBy(name, "profile").limit(topics).toArrow()
    centres = _unpack(first["profile"].combine_chunks()) / STEPS
    for _ in range(MAX_ROUNDS):
        before, sums = centres, np.zeros(centres.shape)
        nearby = fitted.mapInArrow(_add_up(centres), "topic int, slot int, total long").groupBy("topic", "slot").agg(F.sum("total").alias("total")).toArrow()
        sums[nearby["topic"].to_numpy(), nearby["slot"].to_numpy()] = nearby["total"].to_numpy()
        sizes = np.linalg.norm(sums, axis=1)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), centres)
        if np.array_equal(centres, before):
            break
    return centres


def _add_up(centres: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(centres.shape, dtype=np.int64)
        for batch in batches:
            rows = _unpack(batch["profile"])
            nearest = (rows @ centres.T).argmax(axis=1)
            for topic in range(len(centres)):
                total[topic] += rows[nearest == topic].sum(axis=0, dtype=np.int64)
        topic, slot = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(topic, pa.int32()), pa.array(slot, pa.int32()), pa.array(total[topic, slot])],
                                         names=["topic", "slot", "total"])
    return add


def nearest_topic(profile: Column, centres: np.ndarray) -> Column:
    """The number of the centre nearest to each profile."""

    @F.arrow_udf("int")
    def assign(batch: pa.Array) -> pa.Array:
        return pa.array((_unpack(batch) @ centres.T).argmax(axis=1), pa.int32())

    return assign(profile)


def fit_chances(margins: Sequence[np.ndarray], tokens: np.ndarray, powers: Sequence[float]) -> np.ndarray:
    """Probabilities per cell that keep the most tokens among those that meet all targets.

    ``margins`` holds each cell's value on every margin.  Where no probabilities meet
    all targets, the result comes as close as unbounded scaling does.
    """
    if not len(tokens):
        return np.zeros(0)
    codes = [np.unique(values, return_inverse=True)[1] for values in margins]
    shares = [np.bincount(code, tokens) / tokens.sum() for code in codes]
    targets = [share ** power / (share ** power).sum() for share, power in zip(shares, powers)]
    weights = tokens / tokens.sum()

    def scale(kept: float, bound: float) -> tuple[np.ndarray, float]:
        """Factors that keep this share of all tokens, and how far a margin was off in the last sweep."""
        factor = np.full(len(tokens), kept)
        for _ in range(MAX_SWEEPS):
            off = 0.0
            for code, target in zip(codes, targets):
                change = kept * target / np.bincount(code, weights * np.minimum(factor, bound))
                off = max(off, float(np.abs(change - 1).max()))
                factor = np.minimum(factor * change[code], _LARGEST_FACTOR)
            if off < TOLERANCE:
                break
        return np.minimum(factor, bound), off

    free, off = scale(1.0, np.inf)
    allowed = max(off, TOLERANCE)
    best, low = free / free.max(), 1 / free.max()
    high = min(1.0, *(float((share / target).min()) for share, target in zip(shares, targets)))
    middle = high
    while high - low > TOLERANCE * high:
        chance, off = scale(middle, 1.0)
        if off <= allowed:
            best, low = chance, middle
        else:
            high = middle
        middle = (low + high) / 2
    return best


def soften(powers: Sequence[float], strength: float) -> list[float]:
    """Powers between 1 (strength 0) and the given ones (strength 1)."""
    return [1 - strength * (1 - power) for power in powers]


def fit_strength(margins: Sequence[np.ndarray], tokens: np.ndarray, powers: Sequence[float], least_kept: float) -> tuple[np.ndarray, float]:
    """Probabilities for the flattest targets that keep this share of the tokens, and their strength."""
    chance, strength = fit_chances(margins, tokens, powers), 1.0
    if chance @ tokens >= least_kept * tokens.sum():
        return chance, strength
    chance, strength, high = np.ones(len(tokens)), 0.0, 1.0
    for _ in range(STRENGTH_STEPS):
        middle = (strength + high) / 2
        found = fit_chances(margins, tokens, soften(powers, middle))
        if found @ tokens >= least_kept * tokens.sum():
            chance, strength = found, middle
        else:
            high = middle
    return chance, strength


def mix_documents(docs: DataFrame, powers: Mapping[str, float] = POWERS, seed: int = 7, least_kept: float = LEAST_KEPT) -> DataFrame:
    """One row per document (doc_id, text, source, lang): its topic, tokens, probability and ``kept``.

    ``strength`` tells how far the targets follow ``powers``: 1 fully, 0 not at all.  With
    ``least_kept`` 0 they always do, however few tokens stay.

    The draw depends only on doc_id and ``seed``, so a repeated run keeps the same documents.
    The driver receives one row of numbers per cell.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "mixing")
    found = docs.select("doc_id", "source", "lang", profiles(F.col("text")).alias("found")).select("doc_id", "source", "lang", "found.*")
    found = store(found, folder, "profiles")
    topic = nearest_topic(F.col("profile"), fit_topics(found))
    rows = store(found.select("doc_id", "source", "lang", topic.alias("topic"), "tokens"), folder, "documents")
    discard(found, folder, "profiles")
    keys = {f"{margin}_key": F.xxhash64(F.isnull(margin), margin) for margin in powers}
    cells = rows.withColumns(keys).groupBy(*keys).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").toArrow()
    chances, strength = fit_strength([cells[key].to_numpy() for key in keys], cells["tokens"].to_numpy(), list(powers.values()), least_kept)
    fitted = spark.createDataFrame(cells.select(list(keys)).append_column("chance", pa.array(chances)))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return (rows.withColumns(keys).join(fitted, list(keys), "left")
            .select("doc_id", "source", "lang", "topic", "tokens", F.coalesce("chance", F.lit(0.0)).alias("probability"),
                    F.lit(strength).alias("strength"))
            .withColumn("kept", drawn < F.col("probability")))
