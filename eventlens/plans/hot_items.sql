-- Top 5 items by page views per 1-hour window sliding by 5 minutes.
WITH e AS (
  SELECT DISTINCT seq, item_id, ts_sec FROM behavior_log
  WHERE behavior = 'pv' AND ts_sec IS NOT NULL
), w AS (
  SELECT item_id, CAST(floor(ts_sec / 300) AS BIGINT) + g.i AS idx
  FROM e, range(1, 13) AS g(i)
), c AS (
  SELECT idx, item_id, count(*) AS cnt FROM w GROUP BY idx, item_id
), r AS (
  SELECT idx, item_id, cnt,
         row_number() OVER (PARTITION BY idx ORDER BY cnt DESC, item_id) AS rk
  FROM c
)
SELECT make_timestamp(idx * 300 * 1000000) AS window_end, CAST(rk AS INTEGER) AS rank,
       item_id, cnt AS count
FROM r WHERE rk <= 5
