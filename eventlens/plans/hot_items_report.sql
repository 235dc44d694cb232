-- One text report per window of the top-5 item ranking.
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
SELECT make_timestamp(idx * 300 * 1000000) AS window_end,
       '窗口结束时间：' || strftime(make_timestamp(idx * 300 * 1000000 - 1000), '%Y-%m-%d %H:%M:%S.%g') || chr(10)
       || string_agg('NO' || rk || '：' || chr(9) || '商品ID = ' || item_id || chr(9) || '热门度 = ' || cnt || chr(10), '' ORDER BY rk)
       || chr(10) || repeat('=', 42) || chr(10) || chr(10) AS report
FROM r WHERE rk <= 5 GROUP BY idx
