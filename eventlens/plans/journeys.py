"""What one person or address did over time: site visits, purchases after ad clicks, stolen accounts.

Every scan over a key's history is split into blocks of time, so a crawler's address or
an attacked account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.asof import with_latest
from eventlens.operators.scan import LAST, MAX, SUM, prefix_scan, with_previous
from eventlens.plans.logins import FAIL, MIN_FAILS, TIME_BLOCK, WITHIN
from eventlens.plans.marketing import CLICK_CAP, ad_clicks, numbered_clicks
from eventlens.sources.access_log import parsed_requests
from eventlens.sources.sinks import write_result
from eventlens.sources.tables import ACCESS_LOG, BEHAVIOR_LOG, LOGIN_LOG, events, read_table

VISIT_GAP = 30 * 60
BUY = "buy"
SUCCESS = "success"


def visits(requests: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Requests (ip, ts_sec, seq, url) grouped into visits: a pause of more than ``gap`` seconds starts a new one."""
    order, block = ["ts_sec", "seq"], F.floor(F.col("ts_sec") / TIME_BLOCK)
    paused = with_previous(requests, ["ip"], block, order, ["ts_sec"])
    opens = F.col("prev").isNull() | (F.col("ts_sec") - F.col("prev.ts_sec") > gap)
    named = prefix_scan(paused, ["ip"], block, order, F.when(opens, F.col("ts_sec")), MAX, "opened")
    place = F.struct("ts_sec", "seq")
    pages = named.groupBy("ip", "opened", "url").agg(
        F.count("*").alias("n"), F.min(place).alias("first"), F.max(place).alias("last"))
    return pages.groupBy("ip", "opened").agg(
        F.max("last.ts_sec").alias("closed"), F.sum("n").alias("requests"), F.count("*").alias("pages"),
        F.min_by("url", "first").alias("entry_url"), F.max_by("url", "last").alias("exit_url"),
    ).select("ip", F.timestamp_seconds("opened").alias("visit_start"), F.timestamp_seconds("closed").alias("visit_end"),
             "requests", "pages", "entry_url", "exit_url")


def web_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per client address, from the GET requests of the access log."""
    requests = parsed_requests(read_table(spark, base_dir, ACCESS_LOG, ["seq", "line"])).where("method = 'GET'")
    return visits(write_result(requests.select("ip", F.col("time_sec").alias("ts_sec"), "seq", "url"), "web_requests"))


def ad_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and purchases per ad; a purchase belongs to the ad that its buyer clicked last, if any.

    Only clicks within the daily cap count.
    """
    clicks = numbered_clicks(ad_clicks(spark, base_dir)).where(F.col("click_no") <= CLICK_CAP).select("user_id", "ad_id", "ts_sec", "seq")
    bought = events(spark, base_dir, BEHAVIOR_LOG, ["seq", "user_id", "ts_sec"],
                    (F.col("behavior") == BUY) & F.col("ts_sec").isNotNull())
    credited = with_latest(bought, clicks, ["user_id"], ["ad_id"], "click").select("user_id", "click.ad_id", F.lit(True).alias("buys"))
    people = clicks.select("user_id", "ad_id", F.lit(False).alias("buys")).union(credited).groupBy("ad_id", "user_id").agg(
        F.count_if(~F.col("buys")).alias("clicks"), F.count_if("buys").alias("purchases"))
    return people.groupBy("ad_id").agg(
        F.sum("clicks").alias("clicks"), F.count_if(F.col("clicks") > 0).alias("clickers"),
        F.sum("purchases").alias("purchases"), F.count_if(F.col("purchases") > 0).alias("buyers"))


def guessed_passwords(logins: DataFrame, within: int = WITHIN, min_fails: int = MIN_FAILS) -> DataFrame:
    """Successes right after ``min_fails`` or more failures, each event less than ``within`` seconds after the last.

    Adds the user's next success (``next_login``, seconds; null if none).
    """
    keys, order, block = ["user_id"], ["ts_sec", "seq"], F.floor(F.col("ts_sec") / TIME_BLOCK)
    fail = F.coalesce(F.col("event_type") == FAIL, F.lit(False))
    ev = with_previous(logins.withColumn("fail", fail), keys, block, order, ["fail", "ts_sec"])
    goes_on = F.coalesce(F.col("prev.fail") & (F.col("ts_sec") - F.col("prev.ts_sec") < within), F.lit(False))
    ev = prefix_scan(ev.withColumn("goes_on", goes_on), keys, block, order, F.col("fail").cast("long"), SUM, "fails")
    first = F.when(F.col("fail") & ~F.col("goes_on"), F.struct(F.col("ts_sec").alias("start"), (F.col("fails") - 1).alias("before")))
    ev = prefix_scan(ev, keys, block, order, first, LAST, "run").withColumn("fail_count", F.col("fails") - F.col("run.before"))
    guessed = ev.where((F.col("event_type") == SUCCESS) & F.col("goes_on") & (F.col("fail_count") >= min_fails))
    successes = logins.where(F.col("event_type") == SUCCESS)
    after = with_previous(successes, keys, block, order, ["seq"]).where("prev IS NOT NULL").select(
        F.col("prev.seq").alias("seq"), F.col("ts_sec").alias("next_login"))
    return guessed.select("seq", "user_id", "ip", "ts_sec", F.col("run.start").alias("attack_start"), "fail_count").join(after, "seq", "left")


def account_takeovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins with a guessed password, and what was done and bought until the account's next login."""
    found = write_result(guessed_passwords(events(spark, base_dir, LOGIN_LOG, ["seq", "user_id", "ip", "event_type", "ts_sec"])), "guessed_passwords")
    done = events(spark, base_dir, BEHAVIOR_LOG, ["seq", "user_id", "behavior", "ts_sec"], F.col("ts_sec").isNotNull())
    done = done.join(found.select("user_id").distinct(), "user_id", "left_semi")
    during = with_latest(done, found, ["user_id"], ["seq", "next_login"], "login").where(
        "login IS NOT NULL AND (login.next_login IS NULL OR ts_sec < login.next_login)")
    counts = during.groupBy(F.col("login.seq").alias("seq")).agg(
        F.count("*").alias("actions"), F.count_if(F.col("behavior") == BUY).alias("purchases"))
    return found.join(counts, "seq", "left").select(
        F.col("seq").alias("takeover_seq"), "user_id", "ip", F.timestamp_seconds("attack_start").alias("attack_start"),
        F.timestamp_seconds("ts_sec").alias("takeover_time"), "fail_count", F.timestamp_seconds("next_login").alias("next_login"),
        F.coalesce("actions", F.lit(0)).alias("actions"), F.coalesce("purchases", F.lit(0)).alias("purchases"))
