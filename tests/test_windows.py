"""The window-count plans agree with each other and with Spark's own sliding windows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from eventlens.operators.scan import range_counts_at
from eventlens.operators.windows import range_counts, sliding_counts

EVENTS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 400)),
                  min_size=1, max_size=40)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=15, deadline=None)
@given(events=EVENTS, k=st.integers(1, 6), slide=st.sampled_from([1, 5, 7]))
def test_pane_range_and_window_agree(spark, events, k, slide):
    df = spark.createDataFrame(events, "key string, t long")
    size = k * slide
    pane = sliding_counts(df, ["key"], "t", size, slide, plan="pane")
    ranged = sliding_counts(df, ["key"], "t", size, slide, plan="range")
    assert _rows(pane) == _rows(ranged)
    spark_windows = (df.withColumn("ts", F.timestamp_seconds("t"))
                     .groupBy("key", F.window("ts", f"{size} seconds", f"{slide} seconds"))
                     .count()
                     .select("key", (F.unix_seconds("window.end") / slide).cast("long").alias("idx"),
                             "count"))
    assert _rows(pane) == _rows(spark_windows)


@settings(max_examples=15, deadline=None)
@given(ranges=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 50), st.integers(0, 12),
                                 st.integers(1, 3)), min_size=1, max_size=30),
       block=st.sampled_from([1, 4, 64]))
def test_range_counts_match_brute_force(spark, ranges, block):
    rows = [(key, lo, lo + span - 1, w) for key, lo, span, w in ranges]
    df = spark.createDataFrame(rows, "key string, lo long, hi long, w long")
    got = _rows(range_counts(df, ["key"], "lo", "hi", weight="w", max_span=13, block=block))
    expected = {}
    for key, lo, hi, w in rows:
        for i in range(lo, hi + 1):
            expected[(key, i)] = expected.get((key, i), 0) + w
    assert got == sorted(((k, i, c) for (k, i), c in expected.items()), key=repr)


@settings(max_examples=10, deadline=None)
@given(ranges=st.lists(st.tuples(st.sampled_from(["x", None]), st.integers(0, 50), st.integers(0, 50)), max_size=30),
       block=st.sampled_from([4, 64]))
def test_range_counts_at_places(spark, ranges, block):
    places = [(key, idx, name) for key in ("x", "y", None) for idx in range(0, 55, 3) for name in "ab"]
    df = spark.createDataFrame([(*one, 2) for one in ranges], "key string, lo long, hi long, w long")
    found = range_counts_at(spark.createDataFrame(places, "key string, idx long, name string"), df, ["key"], "lo", "hi", "w", block=block)
    expected = [(key, idx, name, 2 * sum(k == key and lo <= idx <= hi for k, lo, hi in ranges)) for key, idx, name in places]
    assert _rows(found.select("key", "idx", "name", "count")) == sorted(expected, key=repr)
