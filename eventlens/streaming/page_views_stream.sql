-- Hourly page views counting only views that arrived before their hour closed.
WITH e AS (
  SELECT DISTINCT seq, user_id, behavior, ts_sec FROM behavior_log WHERE ts_sec IS NOT NULL
), m AS (
  SELECT *, max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         CAST(floor(ts_sec / 3600) AS BIGINT) + 1 AS h
  FROM e
), a AS (
  SELECT * FROM m WHERE behavior = 'pv' AND (m IS NULL OR h * 3600 > m)
)
SELECT make_timestamp(h * 3600 * 1000000) AS window_end, count(*) AS count FROM a GROUP BY h
