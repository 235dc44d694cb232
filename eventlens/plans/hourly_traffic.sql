-- Page views, exact visitors and bitmap visitors per UTC hour.
WITH e AS (
  SELECT DISTINCT seq, user_id, ts_sec FROM behavior_log WHERE behavior = 'pv' AND ts_sec IS NOT NULL
), o AS (
  SELECT user_id, ts_sec,
         list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
                     lambda h, c: (h * 61 + c) % 536870912, CAST(0 AS BIGINT)) AS off
  FROM e
)
SELECT make_timestamp((CAST(floor(ts_sec / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
       count(*) AS page_views, count(DISTINCT user_id) AS visitors, count(DISTINCT off) AS bitmap_visitors
FROM o GROUP BY 1
