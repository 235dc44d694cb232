"""Login-failure bursts against a literal state machine, and boundary cases."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.plans import logins


def brute_force_bursts(rows, within=2, min_fails=2):
    """Walk each user's events in (ts, seq) order exactly as the rule states."""
    by_user = {}
    for seq, user, etype, ts in rows:
        by_user.setdefault(user, {})[seq] = (ts, seq, etype == "fail")
    alerts = []
    for user, evs in by_user.items():
        span = None  # [t0, first, last, count]
        for ts, seq, is_fail in sorted(evs.values()):
            if span is not None and ts > span[0] + within:
                if span[3] >= min_fails:
                    alerts.append((user, span[1], span[2], span[3]))
                span = None
            if span is None:
                if is_fail:
                    span = [ts, ts, ts, 1]
            elif is_fail:
                span[2] = ts
                span[3] += 1
            else:
                span = None
        if span is not None and span[3] >= min_fails:
            alerts.append((user, span[1], span[2], span[3]))
    return Counter(alerts)


def spark_bursts(df):
    out = df.select("user_id", F.unix_seconds("first_fail"), F.unix_seconds("last_fail"),
                    "fail_count", "msg").collect()
    for r in out:
        assert r[4] == f"login fail in 2s for{r[3]}times."
    return Counter(tuple(r[:4]) for r in out)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_bursts_match_state_machine(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    raw = spark.read.parquet(f"{base}/login_log.parquet").select(
        "seq", "user_id", "event_type", "ts_sec").collect()
    expected = brute_force_bursts([tuple(r) for r in raw])
    got = spark_bursts(logins.failure_bursts(logins.login_events(spark, base)))
    assert got == expected
    assert sum(expected.values()) > 0


CASES = [
    ([("fail", 10), ("fail", 11), ("fail", 12)], [(10, 12, 3)]),
    ([("fail", 10), ("fail", 12)], [(10, 12, 2)]),
    ([("fail", 10), ("success", 11), ("fail", 11)], []),
    ([("fail", 10), ("fail", 11), ("success", 12)], []),
    ([("fail", 10), ("fail", 12), ("fail", 14), ("fail", 16)], [(10, 12, 2), (14, 16, 2)]),
    ([("fail", t) for t in range(100)], [(t, min(t + 2, 99), min(3, 100 - t)) for t in range(0, 99, 3)]),
    ([("fail", 20), ("fail", 18)], [(18, 20, 2)]),
    ([("fail", 10), ("fail", 11), ("success", 13), ("fail", 14), ("fail", 14)], [(10, 11, 2), (14, 14, 2)]),
    ([("fail", 10), (None, 11), ("fail", 12), ("FAIL", 12)], []),
]


@pytest.mark.parametrize("case,expected", CASES)
def test_burst_boundaries(spark, case, expected):
    rows = [(i, 7, etype, ts) for i, (etype, ts) in enumerate(case)]
    ev = spark.createDataFrame(rows, "seq long, user_id long, event_type string, ts_sec long")
    ev = ev.withColumn("is_fail", F.coalesce(F.col("event_type") == "fail", F.lit(False)))
    got = spark_bursts(logins.failure_bursts(ev))
    assert got == Counter((7, *e) for e in expected)
    assert got == brute_force_bursts(rows)


def test_consecutive_uses_arrival_order(spark):
    rows = [(0, 7, "fail", 20), (1, 7, "fail", 18), (2, 8, "fail", 10), (3, 8, "fail", 11),
            (4, 8, "success", 12)]
    ev = spark.createDataFrame(rows, "seq long, user_id long, event_type string, ts_sec long")
    ev = ev.withColumn("is_fail", F.coalesce(F.col("event_type") == "fail", F.lit(False)))
    arrival = {(r.first_seq, r.last_seq) for r in logins.consecutive_failures(ev).collect()}
    event_time = {(r.first_seq, r.last_seq) for r in logins.adjacent_failures(ev).collect()}
    assert arrival == {(0, 1), (2, 3)}
    assert event_time == {(2, 3)}


def test_burst_stream_matches_state_machine_on_accepted_events(spark, data_root, tmp_path):
    """The stream ignores events at or more than 3 s behind the latest earlier event."""
    from eventlens.streaming import emitted

    from .test_streaming import PARTS, land

    src = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{src}/login_log.parquet").select(
        "seq", "user_id", "event_type", "ts_sec").dropDuplicates(["seq"]).collect()
    latest = None
    accepted = []
    for seq, user, etype, ts in sorted(tuple(r) for r in raw):
        if latest is None or ts > latest - 3:
            accepted.append((seq, user, etype, ts))
        latest = ts if latest is None else max(latest, ts)
    expected = brute_force_bursts(accepted)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(src, landing, range(0, 2))
    emitted.login_fail_bursts_stream(spark, landing, work_dir=work, max_files=1)
    land(src, landing, range(2, PARTS))
    got = spark_bursts(emitted.login_fail_bursts_stream(spark, landing, work_dir=work, max_files=1))
    assert got == expected
    assert sum(expected.values()) > 0
