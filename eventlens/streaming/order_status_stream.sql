-- Four-way order outcome among events not behind the stream, with a 10-minute grace for late payments.
WITH all_e AS (
  SELECT DISTINCT seq, order_id, event_type, tx_id, ts_sec FROM order_log
), acc AS (
  SELECT * FROM (SELECT *, max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM all_e)
  WHERE m IS NULL OR ts_sec >= m
), f AS (
  SELECT order_id, min(ts_sec) FILTER (WHERE event_type = 'create') AS c, min(ts_sec) FILTER (WHERE event_type = 'pay') AS p
  FROM acc WHERE event_type IN ('create', 'pay') GROUP BY order_id
), s AS (
  SELECT order_id, c, p, unnest(CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN ['paid']
              WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 1500 THEN ['paid_late']
              WHEN c IS NOT NULL AND p IS NOT NULL THEN ['timeout', 'create_missing']
              WHEN p IS NOT NULL THEN ['create_missing'] ELSE ['timeout'] END) AS status
  FROM f
)
SELECT order_id, status, make_timestamp(c * 1000000) AS create_time, make_timestamp(p * 1000000) AS pay_time,
       CASE status WHEN 'paid' THEN 'paid successfully' WHEN 'paid_late' THEN 'paid but already timeout'
                   WHEN 'create_missing' THEN 'paid but create not found log' ELSE 'order timeout' END AS msg
FROM s
