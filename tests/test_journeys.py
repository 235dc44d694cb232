"""Visits, credited purchases and guessed passwords on rows whose results are worked out by hand."""

from eventlens.operators.asof import with_latest
from eventlens.plans.journeys import guessed_passwords, visits

DAY = 86_400


def test_latest_mark_across_days_and_within_a_second(spark):
    marks = spark.createDataFrame([(1, 10, 1, "a"), (1, 10, 2, "b"), (1, 3 * DAY, 3, "c"), (2, 50, 4, "d")],
                                  "user_id long, ts_sec long, seq long, name string")
    rows = spark.createDataFrame([(1, 9, 1), (1, 10, 0), (1, 3 * DAY - 1, 2), (1, 9 * DAY, 3), (2, 49, 4), (3, 60, 5)],
                                 "user_id long, ts_sec long, seq long")
    found = with_latest(rows, marks, ["user_id"], ["name"], "mark").select("seq", "mark.name").collect()
    assert dict(map(tuple, found)) == {1: None, 0: "b", 2: "b", 3: "c", 4: None, 5: None}


def test_a_visit_ends_after_more_than_thirty_minutes(spark):
    rows = [("a", 0, 1, "/x"), ("a", 1800, 2, "/y"), ("a", 3601, 3, "/x"), ("a", 3601, 4, "/X"), ("b", 3500, 5, "/x")]
    found = visits(spark.createDataFrame(rows, "ip string, ts_sec long, seq long, url string")).selectExpr(
        "ip", "unix_seconds(visit_start)", "unix_seconds(visit_end)", "requests", "pages", "entry_url", "exit_url").collect()
    assert sorted(map(tuple, found)) == [("a", 0, 1800, 2, 2, "/x", "/y"), ("a", 3601, 3601, 2, 2, "/x", "/X"), ("b", 3500, 3500, 1, 1, "/x", "/x")]


def test_guessed_passwords(spark):
    # Invented logins: a guess over an hour's end, one failure only, a pause, and another event in between.
    rows = [(1, "fail", 3598), (1, "fail", 3599), (1, "fail", 3600), (1, "success", 3601), (1, "success", 9000),
            (2, "fail", 10), (2, "success", 11), (3, "fail", 10), (3, "fail", 11), (3, "success", 13),
            (4, "fail", 10), (4, None, 10), (4, "fail", 11), (4, "success", 11)]
    logins = spark.createDataFrame([(i, user, "ip", kind, at) for i, (user, kind, at) in enumerate(rows)],
                                   "seq long, user_id long, ip string, event_type string, ts_sec long")
    found = guessed_passwords(logins).select("user_id", "attack_start", "ts_sec", "fail_count", "next_login").collect()
    assert [tuple(row) for row in found] == [(1, 3598, 3601, 3, 9000)]
