-- Each create paired with the first later pay of its order in (ts_sec, seq) order; paid if under 900 s.
WITH e AS (
  SELECT DISTINCT seq, order_id, event_type, ts_sec FROM order_log WHERE event_type IN ('create', 'pay')
), c AS (
  SELECT c.seq, c.order_id, c.ts_sec,
         (SELECT p.ts_sec FROM e p WHERE p.order_id = c.order_id AND p.event_type = 'pay'
            AND (p.ts_sec > c.ts_sec OR (p.ts_sec = c.ts_sec AND p.seq > c.seq))
          ORDER BY p.ts_sec, p.seq LIMIT 1) AS pay_ts
  FROM e c WHERE c.event_type = 'create'
)
SELECT seq AS create_seq, order_id, make_timestamp(ts_sec * 1000000) AS create_time,
       make_timestamp((ts_sec + 900) * 1000000) AS deadline,
       CASE WHEN pay_ts - ts_sec < 900 THEN make_timestamp(pay_ts * 1000000) END AS pay_time,
       CASE WHEN pay_ts - ts_sec < 900 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN pay_ts - ts_sec < 900 THEN 'paid successfully' ELSE 'timeout：' || ((ts_sec + 900) * 1000) END AS msg
FROM c
