"""Event-sequence patterns per key: adjacent pairs, bursts and forward matches.

Adjacent pairs and bursts use the blocked scans of ``scan``, so a key with
a large share of the events is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import LAST, prefix_scan, with_previous
from eventlens.sources.sinks import stage


def adjacent_pairs(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str],
                   fields: Sequence[str], first: Column, second: Column,
                   pair: Column) -> DataFrame:
    """Rows whose previous row (per key, in ``order``) satisfies ``first`` and that satisfy ``second``.

    ``first`` and ``pair`` refer to the previous row as ``prev.<field>``;
    ``pair`` tests both rows together (for instance a time gap).
    """
    return with_previous(df, keys, block, order, fields).filter(
        F.col("prev").isNotNull() & first & second & pair)


def _span_openers(seconds: DataFrame, within: int) -> DataFrame:
    """The seconds (chain, t) at which a span opens: a chain's first, then always the first beyond the open span.

    In a chain the next opener is at most ``2 * within`` away, so every second links to the one that
    would open the next span after it.  Following the links in steps that double takes few rounds
    even for a chain of days, and spreads it over all tasks.
    """
    later = F.explode(F.sequence(F.col("t") + (within + 1), F.col("t") + 2 * within))
    places = seconds.select("chain", "t")
    links = (places.select("chain", "t", later.alias("to")).join(places.withColumnRenamed("t", "to"), ["chain", "to"])
             .groupBy("chain", "t").agg(F.min("to").alias("to")))
    openers, step = seconds.filter("t = chain.opened").select("chain", "t"), 0
    links = stage(links, "burst_spans", "links")
    while not links.isEmpty():
        further = stage(openers.join(links, ["chain", "t"]).select("chain", F.col("to").alias("t")), "burst_spans", f"openers-{step}")
        openers, step = openers.unionByName(further), step + 1
        beyond = links.select("chain", F.col("t").alias("to"), F.col("to").alias("next"))
        links = stage(links.join(beyond, ["chain", "to"]).select("chain", "t", F.col("next").alias("to")), "burst_spans", f"links-{step}")
    return openers


def hit_spans(df: DataFrame, keys: Sequence[str], block: Column, time_col: str,
              order: Sequence[str], is_hit: str, within: int) -> DataFrame:
    """All spans opened by a hit, joined by hits within ``within``, cancelled by any other event.

    Per key in ``order``: a hit at t0 with no open span opens ``[t0, t0 + within]``;
    later hits inside it join; any other event inside it cancels it; the
    span closes at the first event after it (or at the end of input).
    The closing event is then handled as usual.

    Non-hits reset everything, and a hit more than ``within`` after the
    previous hit can never share its span, so the hits fall into chains:
    maximal runs of consecutive hits with gaps up to ``within``.  Spans are
    found within chains, by whole seconds.

    Returns keys, first, last, hits, ``cancelled`` and ``last_row`` (the ``order`` columns of the last hit).
    """
    t = F.col(time_col)
    prev = with_previous(df, keys, block, order, [time_col, is_hit])
    chain_start = F.col(is_hit) & (
        F.col("prev").isNull() | ~F.col(f"prev.{is_hit}")
        | (t - F.col(f"prev.{time_col}") > F.lit(within)))
    marked = prev.withColumn("_start", F.when(chain_start, F.struct(t.alias("opened"), *[F.col(c).alias(f"s_{c}") for c in order])))
    chained = (prefix_scan(marked, keys, block, order, F.col("_start"), LAST, "_chain")
               .withColumn("chain", F.struct(*keys, "_chain.*")))
    seconds = (chained.filter(F.col(is_hit)).groupBy("chain", t.alias("t"))
               .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(*order)).alias("last_row")))
    # A non-hit right after a hit ends that hit's chain; it cancels the last span if it lies inside it.
    enders = chained.filter(~F.col(is_hit) & F.col("prev").isNotNull() & F.col(f"prev.{is_hit}")).select("chain", t.alias("ended"))
    seconds = stage(seconds, "burst_spans", "seconds")
    covered = _span_openers(seconds, within).select("chain", F.col("t").alias("first"), F.explode(F.sequence("t", F.col("t") + within)).alias("t"))
    spans = covered.join(seconds, ["chain", "t"]).groupBy("chain", "first").agg(
        F.max("t").alias("last"), F.sum("n").alias("hits"), F.max("last_row").alias("last_row"))
    return spans.join(enders, "chain", "left").select(
        *[F.col(f"chain.{k}").alias(k) for k in keys], "first", "last", "hits",
        F.coalesce(F.col("ended") <= F.col("first") + within, F.lit(False)).alias("cancelled"), "last_row")


def burst_spans(df: DataFrame, keys: Sequence[str], block: Column, time_col: str,
                order: Sequence[str], is_hit: str, within: int, min_hits: int) -> DataFrame:
    """Spans of ``hit_spans`` with at least ``min_hits`` hits that no other event cancels: keys, first, last, hits."""
    return (hit_spans(df, keys, block, time_col, order, is_hit, within)
            .filter((F.col("hits") >= min_hits) & ~F.col("cancelled")).select(*keys, "first", "last", "hits"))


def next_match(df: DataFrame, keys: Sequence[str], order: Sequence[str], is_target: Column,
               fields: Sequence[str], out: str = "next", block: Column | None = None) -> DataFrame:
    """Add ``out``: fields of the first later row (per key, in ``order``) satisfying ``is_target``.

    A forward as-of lookup: the latest target in *descending* order among
    the rows before the current one, computed with the blocked scan so a
    key with many rows is spread over tasks.  ``order`` columns must be
    numeric; ``block`` must be non-increasing in ``order`` (for instance
    ``-floor(ts / 3600)``), default one block per key.
    """
    row = F.when(is_target, F.struct(*[F.col(c) for c in fields]))
    desc = df.select("*", *[(-F.col(c)).alias(f"_desc_{c}") for c in order])
    blk = block if block is not None else F.lit(0)
    scanned = prefix_scan(desc, keys, blk, [f"_desc_{c}" for c in order], row, LAST, out,
                          inclusive=False)
    return scanned.drop(*[f"_desc_{c}" for c in order])
