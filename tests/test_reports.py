"""Daily channel ranking and the item funnel, on small made-up tables."""

from datetime import date

from eventlens.plans.behavior import item_purchase_funnel
from eventlens.plans.marketing import channel_installs_daily


def test_channels_are_ranked_per_day(spark, tmp_path):
    rows = [("u", "install", "b", 5, 1), ("u", "install", "b", 5, 1), ("u", "install", "a", 6, 2), ("u", "install", None, 7, 3),
            ("u", " install", "a", 8, 4), ("u", "install", "b", 86_400_000, 5)]
    schema = "user_id string, behavior string, channel string, ts_ms long, seq long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/market_events.parquet")
    found = sorted(map(tuple, channel_installs_daily(spark, str(tmp_path)).collect()), key=lambda row: row[:2])
    first, second = date(1970, 1, 1), date(1970, 1, 2)
    assert found == [(first, 1, "a", 1), (first, 2, "b", 1), (first, 3, None, 1), (second, 1, "b", 1)]


def test_funnel_counts_only_what_follows_a_view(spark, tmp_path):
    rows = [(1, 7, "pv", 10, 1), (1, 7, "cart", 10, 2), (1, 7, "buy", 9, 3), (2, 7, "pv", 5, 4), (2, 7, "buy", 6, 5),
            (3, 7, "buy", 6, 6), (3, 8, "PV", 6, 7), (4, 9, "pv", None, 8), (5, 10, "pv", 1, 9)]
    schema = "user_id long, item_id long, behavior string, ts_sec long, seq long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/behavior_log.parquet")
    assert sorted(map(tuple, item_purchase_funnel(spark, str(tmp_path)).collect())) == [(7, 2, 1, 1), (10, 1, 0, 0)]
