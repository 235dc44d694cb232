"""Streams that name the event that settled each result, over several micro-batches.

All events written by hand are made up for the test.
"""

import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.plans import pages
from eventlens.plans.expected_sql import expected_sql
from eventlens.streaming import emitted, marketing, page_rankings
from eventlens.streaming.io import read_batches

from .compare import assert_same
from .test_logins import brute_force_bursts
from .test_streaming import PARTS, land


def land_rows(folder, name, batches, columns, types):
    """One file per micro-batch."""
    folder.mkdir(exist_ok=True)
    for i, rows in enumerate(batches):
        arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
        path = folder / f"{name}-{i:04d}.parquet"
        pq.write_table(pa.table(arrays, names=columns), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


def assert_in_order(found):
    """Later settling events come in later micro-batches, rows without one last."""
    rows = sorted((r.final_seq is None, r.final_seq or 0, r.batch_id) for r in found.collect())
    assert [r[2] for r in rows] == sorted(r[2] for r in rows)
    assert len({r[2] for r in rows}) > 1


def in_two_runs(spark, job, src, tmp_path):
    """The first files, a stop, then the others from the same checkpoint."""
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(src, landing, range(PARTS // 2))
    job(spark, landing, work_dir=work, max_files=1)
    land(src, landing, range(PARTS // 2, PARTS))
    return job(spark, landing, work_dir=work, max_files=1)


def test_order_outcomes(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    found = in_two_runs(spark, emitted.order_status_emitted, src, tmp_path).persist()
    assert_in_order(found)
    sql = f"SELECT * EXCLUDE (batch_id) FROM ({expected_sql('order_status_emitted')})"
    assert assert_same(found.drop("batch_id"), sql, src, str(tmp_path)) > 0


def test_login_bursts(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    found = in_two_runs(spark, emitted.login_fail_bursts_emitted, src, tmp_path).persist()
    assert_in_order(found)
    raw = {r.seq: (r.user_id, r.event_type, r.ts_sec) for r in spark.read.parquet(f"{src}/login_log.parquet").collect()}
    latest, accepted = None, []
    for seq, (user, event, ts) in sorted(raw.items()):
        if latest is None or ts > latest - 3:
            accepted.append((seq, user, event, ts))
        latest = max(ts, ts if latest is None else latest)
    times = sorted((seq, ts) for seq, (_, _, ts) in raw.items())
    expected = {(user, first, last, count, next((seq for seq, ts in times if ts >= first + 5), None))
                for user, first, last, count in brute_force_bursts(accepted)}
    rows = found.select("user_id", F.unix_seconds("first_fail"), F.unix_seconds("last_fail"), "fail_count", "final_seq").collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0


def test_reconciliation_emits_leftovers_while_running(spark, data_root, tmp_path):
    src, landing, work = os.path.join(data_root, "sf0.001"), str(tmp_path / "landing"), str(tmp_path / "work")
    land(src, landing, range(PARTS // 2))
    emitted.tx_reconcile_emitted(spark, landing, work_dir=work)
    early = {name: read_batches(spark, f"{work}/{name}", emitted.PAIR).count() for name in ("matched", "unmatched_pay", "unmatched_receipt")}
    assert min(early.values()) > 0
    land(src, landing, range(PARTS // 2, PARTS))
    final = emitted.tx_reconcile_emitted(spark, landing, work_dir=work)
    assert assert_same(final, expected_sql("tx_reconcile_emitted"), src, str(tmp_path)) > sum(early.values())


def test_page_rankings_equal_the_revisions_of_the_whole_log(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    found = in_two_runs(spark, page_rankings.hot_pages_emitted, src, tmp_path).drop("final_seq").persist()
    expected = pages.hot_pages_revisions(spark, src).withColumn("revision", F.col("revision").cast("bigint")).persist()
    assert found.exceptAll(expected).count() == 0
    assert expected.exceptAll(found).count() == 0


def test_one_revision_per_late_line(spark, tmp_path):
    def line(seq, second, url, method="GET"):
        return seq, f"10.0.0.1 - - 02/11/2026:{10 + second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d} +0000 {method} {url}"

    batches = [[line(0, 2, "/a"), line(1, 3, "/b")], [line(2, 606, "/x", "POST"), line(3, 4, "/b")], [line(4, 4, "/c"), line(5, 900, "/d")]]
    landing = land_rows(tmp_path / "landing", "access_log", batches, ["seq", "line"], [pa.int64(), pa.string()])
    found = defaultdict(list)
    rankings = page_rankings.hot_pages_emitted(spark, landing, str(tmp_path / "work"), 1).orderBy("revision", "rank")
    for window, revision, *ranked in rankings.select(F.date_format("window_end", "HH:mm:ss"), "revision", "url", "count", "final_seq").collect():
        found[window, revision].append(tuple(ranked))
    assert found["10:00:05", 0] == [("/a", 1, 2), ("/b", 1, 2)]
    assert found["10:00:05", 1] == []
    assert found["10:10:00", 0] == [("/a", 1, 2), ("/b", 1, 2)]
    assert found["10:10:00", 1] == [("/b", 2, 3), ("/a", 1, 3)]
    assert found["10:10:00", 2] == [("/b", 2, 4), ("/a", 1, 4), ("/c", 1, 4)]
    assert found["10:10:00", 3] == []


def test_marketing_counts_name_the_closing_event(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    found = in_two_runs(spark, marketing.marketing_counts_live, src, tmp_path)
    sql = f"""
        WITH c AS (SELECT 'channel' AS source, window_end, channel AS name, behavior, count FROM ({expected_sql('channel_counts_stream')})
                   UNION ALL SELECT 'province', window_end, province, NULL, count FROM ({expected_sql('ad_clicks_stream')})),
        e AS (SELECT 'channel' AS source, make_timestamp(ts_ms * 1000) AS t, seq FROM market_events
              UNION ALL SELECT 'province', make_timestamp(ts_sec * 1000000), seq FROM ad_click_log),
        r AS (SELECT * FROM (SELECT *, max(t) OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM e)
              WHERE m IS NULL OR t > m)
        SELECT c.*, r.seq AS final_seq FROM c ASOF LEFT JOIN r ON c.source = r.source AND c.window_end <= r.t"""
    assert assert_same(found, sql, src, str(tmp_path)) > 0


def test_a_bot_costs_one_counter_that_ends_after_its_day(spark, tmp_path):
    day = 86_400
    rows = [[(7, 1, "p", "c", 100 + i, i) for i in range(90)], [(7, 1, "p", "c", 300 + i, 90 + i) for i in range(500)], [(8, 1, "p", "c", 3 * day, 900)]]
    landing = land_rows(tmp_path / "landing", "ad_click_log", rows, ["user_id", "ad_id", "province", "city", "ts_sec", "seq"],
                        [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()])
    work = str(tmp_path / "work")
    counts, warnings = marketing.ad_clicks_live(spark, landing, work, 1)
    assert [(r.user_id, r.ad_id) for r in warnings.where("unix_seconds(warned_at) = 310").collect()] == [(7, 1)] and warnings.count() == 1
    assert counts.agg(F.max("count")).first()[0] == 100
    assert [tuple(r) for r in spark.read.parquet(f"{work}/counters/batch=1").select("user_id", "clicks").collect()] == [(7, 590)]
    assert [r.user_id for r in spark.read.parquet(f"{work}/counters/batch=2").collect()] == [8]
