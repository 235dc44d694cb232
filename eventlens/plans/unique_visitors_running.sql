-- Running distinct-offset count of the hour after every page view, in (ts_sec, seq) order.
WITH e AS (
  SELECT DISTINCT seq, user_id, ts_sec FROM behavior_log WHERE behavior = 'pv' AND ts_sec IS NOT NULL
), o AS (
  SELECT seq, ts_sec, CAST(floor(ts_sec / 3600) AS BIGINT) + 1 AS h,
         list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
                     lambda h, c: (h * 61 + c) % 536870912, CAST(0 AS BIGINT)) AS off
  FROM e
), f AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY h, off ORDER BY ts_sec, seq) = 1 THEN 1 ELSE 0 END AS first
  FROM o
)
SELECT make_timestamp(h * 3600 * 1000000) AS window_end, seq,
       CAST(sum(first) OVER (PARTITION BY h ORDER BY ts_sec, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_count
FROM f
