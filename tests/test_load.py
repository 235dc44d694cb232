"""Loading text files, and the daily report.  All log lines are made up for the test."""

import os
from datetime import date

from pyspark.sql import functions as F

from eventlens.plans import business, load, logins, marketing, orders, traffic
from eventlens.plans.load import load_text_files

FILES = {
    "access_log": "10.0.0.1 - - 02/11/2026:23:59:59 +0000 GET /\n\n10.0.0.1 - - 03/11/2026:00:00:00 +0000 GET /é\rx y\n10.0.0.1 - - 32/11/2026:00:00:00 +0000 GET /\n",
    "behavior_log": "1,2,3,pv,1793577600\n1,2,3,pv,1793577600\n1,2,3,pv,1793577600\r\n1,2,,pv,1793577600\n",
    "ad_click_log": "1,2,p,c,99999999999999999\n1,2,split\nin two,c,0\n",
    "login_log": "1,10.0.0.1,fail,86400\n", "order_log": "1,create,,0\n", "receipt_log": "tx,,0"}


def test_lines_are_loaded_rejected_and_counted(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / "text" / name).mkdir(parents=True)
        (tmp_path / "text" / name / "part-0.txt").write_bytes(text.encode())
    out = str(tmp_path / "out")
    found = {(r.source, r.status, r.event_day): r.line_count for r in load_text_files(spark, str(tmp_path / "text"), out).where("event_day IS NULL OR year(event_day) < 9999").collect()}
    assert found == {
        ("access_log", "loaded", date(2026, 11, 2)): 1, ("access_log", "loaded", date(2026, 11, 3)): 1, ("access_log", "rejected", None): 2,
        ("behavior_log", "loaded", date(2026, 11, 2)): 2, ("behavior_log", "rejected", None): 2,
        ("ad_click_log", "loaded", None): 1, ("ad_click_log", "rejected", None): 2,
        ("login_log", "loaded", date(1970, 1, 2)): 1, ("order_log", "loaded", date(1970, 1, 1)): 1, ("receipt_log", "loaded", date(1970, 1, 1)): 1}
    rejects = spark.read.parquet(f"{out}/ad_click_log").where("status = 'rejected'").select("line", "reason").collect()
    assert sorted(map(tuple, rejects)) == [("1,2,split", "field_count"), ("in two,c,0", "field_count")]
    assert load.read_lines(spark, str(tmp_path / "text" / "behavior_log")).where(F.col("line").endswith("\r")).count() == 1


def test_daily_report_adds_up_to_its_sources(spark, data_root):
    base = os.path.join(data_root, "odd")
    days = business.daily_business_report(spark, base).persist()
    total = days.agg(*[F.sum(name).alias(name) for name in business.COUNTS]).first()
    status = orders.order_status(spark, base)
    assert total.page_views == traffic.page_views(spark, base).agg(F.sum("count")).first()[0]
    assert total.ad_clicks == marketing.ad_clicks_kept(spark, base).count()
    assert total.login_attacks == logins.login_fail_bursts(spark, base).count()
    assert (total.orders, total.paid_orders) == (status.count(), status.where("status = 'paid'").count())
    assert total.unconfirmed_payments == orders.tx_unmatched_pays(spark, base).count()
    table = {name: spark.read.parquet(f"{base}/{name}.parquet").dropDuplicates(["seq"]) for name in ("behavior_log", "market_events")}
    assert total.purchases == table["behavior_log"].where("behavior = 'buy' AND ts_sec IS NOT NULL").count()
    assert total.installs == table["market_events"].where("behavior = 'install'").count()
    views = table["behavior_log"].where("behavior = 'pv' AND ts_sec IS NOT NULL").withColumn("day", F.to_date(F.timestamp_seconds("ts_sec")))
    visitors = {tuple(r) for r in views.groupBy("day").agg(F.count_distinct("user_id")).collect()}
    assert visitors == {(r.day, r.visitors) for r in days.where("visitors > 0").collect()}


def test_visitor_table_keeps_one_row_per_hour(spark, data_root, tmp_path):
    table = str(tmp_path / "visitors")
    first = traffic.unique_visitors_bitmap(spark, os.path.join(data_root, "sf0.001"), table_dir=table).collect()
    again = traffic.unique_visitors_bitmap(spark, os.path.join(data_root, "sf0.001"), table_dir=table).collect()
    assert sorted(first) == sorted(again)
    assert len({r.window_end for r in again}) == len(again) > 0
