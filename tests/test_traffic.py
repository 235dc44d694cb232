"""Laws between the traffic jobs."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.operators.distinct import bitmap_distinct
from eventlens.plans import traffic


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approximate_visitors_within_five_percent(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    exact = traffic.unique_visitors(spark, base)
    approx = traffic.unique_visitors_approx(spark, base)
    joined = exact.join(approx, "window_end", "full_outer")
    assert joined.filter(F.col("count").isNull() | F.col("estimated_visitors").isNull()).count() == 0
    off = joined.filter(F.abs(F.col("estimated_visitors") - F.col("count")) > 0.05 * F.col("count"))
    assert off.count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bitmap_visitors_never_exceed_exact_ones(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    hourly = traffic.hourly_traffic(spark, base)
    bad = hourly.filter((F.col("bitmap_visitors") > F.col("visitors"))
                        | (F.col("visitors") > F.col("page_views")))
    assert bad.count() == 0
    forced = traffic.unique_visitors_bitmap(spark, base, bits=4)
    assert forced.join(traffic.unique_visitors(spark, base).withColumnRenamed("count", "exact"),
                       "window_end").filter(F.col("count") > F.col("exact")).count() == 0
    assert forced.agg(F.max("count")).first()[0] <= 16


def test_bitmap_keeps_small_fixed_buffers(spark, capsys):
    offsets = [0, 0, 63, 64, (1 << 29) - 1, None]
    rows = spark.createDataFrame([(1, offset) for offset in offsets] + [(2, None)], "hour long, offset long")
    counts = bitmap_distinct(rows, ["hour"], "offset")
    # Aggregates with byte-array buffers hold or sort kilobytes per key.
    counts.explain()
    plan = capsys.readouterr().out
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
    assert sorted(counts.collect()) == [(1, 4), (2, 0)]
