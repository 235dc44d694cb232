"""Laws of the hot-pages revisions: first = ranking at close, last = final ranking."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import pages


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revisions_start_at_close_and_end_final(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    rev = pages.hot_pages_revisions(spark, base).persist()
    cols = ["window_end", "rank", "url", "count"]
    last = rev.groupBy("window_end").agg(F.max("revision").alias("revision"))
    final = rev.join(last, ["window_end", "revision"]).select(*cols)
    expected_final = pages.final_rankings(spark, base)
    assert final.exceptAll(expected_final).count() == 0
    assert expected_final.exceptAll(final).count() == 0
    first = rev.filter("revision = 0").select(*cols)
    at_close = pages.hot_pages_on_time(spark, base)
    assert first.exceptAll(at_close).count() == 0
    assert at_close.exceptAll(first).count() == 0
    # Revisions are numbered without gaps and rank at most 3 urls each.
    per = rev.groupBy("window_end", "revision").agg(F.max("rank").alias("r"))
    assert per.filter(F.col("r") > 3).count() == 0
    gaps = rev.groupBy("window_end").agg(F.countDistinct("revision").alias("n"),
                                         F.max("revision").alias("hi"), F.min("revision").alias("lo"))
    assert gaps.filter(F.col("hi") - F.col("lo") + 1 != F.col("n")).count() == 0
    rev.unpersist()
