-- Page views per UTC hour.
WITH e AS (
  SELECT DISTINCT seq, ts_sec FROM behavior_log WHERE behavior = 'pv' AND ts_sec IS NOT NULL
)
SELECT make_timestamp((CAST(floor(ts_sec / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
       count(*) AS count
FROM e GROUP BY 1
