-- Page views of every item in every 1-hour window sliding by 5 minutes.
WITH e AS (
  SELECT DISTINCT seq, item_id, ts_sec FROM behavior_log
  WHERE behavior = 'pv' AND ts_sec IS NOT NULL
), w AS (
  SELECT item_id, CAST(floor(ts_sec / 300) AS BIGINT) + g.i AS idx
  FROM e, range(1, 13) AS g(i)
)
SELECT make_timestamp((idx * 300 - 3600) * 1000000) AS window_start,
       make_timestamp(idx * 300 * 1000000) AS window_end, item_id, count(*) AS count
FROM w GROUP BY idx, item_id
