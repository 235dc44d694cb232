"""The alert feed and the daily traffic loads over several runs."""

import os
from datetime import date, datetime, timezone

from eventlens.plans import traffic_loads
from eventlens.plans.expected_sql import expected_sql
from eventlens.streaming import alerts
from eventlens.streaming.alert_table import AT_END, read_alerts

from .compare import assert_same
from .test_emitted import in_two_runs


def test_alerts_are_written_while_the_streams_run(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    found = in_two_runs(spark, alerts.alert_feed, src, tmp_path)
    assert assert_same(found, expected_sql("alert_feed"), src, str(tmp_path)) > 0
    rows = read_alerts(spark, str(tmp_path / "work" / "alerts")).collect()
    assert all((row.final_seq is None) == (row.batch == AT_END) for row in rows)
    assert len({row.batch for row in rows if row.source == "orders"}) > 2


def test_a_load_that_runs_again_changes_nothing(spark, tmp_path):
    # Made-up messages: user 1 is seen in hour 0 on both days, and late records reach hour 0 on the second.
    def message(offset, user, behavior, ts, day):
        return 0, offset, f"{user},5,6,{behavior},{ts}", datetime(2026, 1, day, 12, tzinfo=timezone.utc)

    rows = [message(0, 1, "pv", 10, 1), message(0, 1, "pv", 10, 1), message(1, 2, "buy", 10, 1), message(2, 1, "pv", 4000, 1),
            message(3, 1, "pv", 20, 2), message(4, 3, "pv", 30, 2), message(5, 3, "pv", 1 << 62, 2)]
    feed = spark.createDataFrame(rows, "topic_part int, msg_offset bigint, payload string, arrived_at timestamp")
    table, first, second = str(tmp_path / "traffic"), date(2026, 1, 1), date(2026, 1, 2)

    def hours():
        return sorted(tuple(row)[1:] for row in traffic_loads.read_hours(spark, table).collect())

    traffic_loads.load_day(feed, table, first)
    assert hours() == [(1, 1, first, first, 1), (1, 1, first, first, 1)]
    traffic_loads.load_day(feed, table, second)
    expected = [(1, 1, first, first, 1), (3, 2, first, second, 2)]
    assert hours() == expected
    for day in (first, second, date(2026, 1, 3)):
        traffic_loads.load_day(feed, table, day)
        assert hours() == expected
