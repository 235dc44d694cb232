-- Four-way outcome per order from its earliest create and earliest pay.
WITH e AS (
  SELECT DISTINCT seq, order_id, event_type, ts_sec FROM order_log WHERE event_type IN ('create', 'pay')
), f AS (
  SELECT order_id, min(ts_sec) FILTER (WHERE event_type = 'create') AS c,
         min(ts_sec) FILTER (WHERE event_type = 'pay') AS p
  FROM e GROUP BY order_id
), s AS (
  SELECT order_id, c, p,
         CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
              WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
              WHEN p IS NOT NULL THEN 'create_missing' ELSE 'timeout' END AS status
  FROM f
)
SELECT order_id, status, make_timestamp(c * 1000000) AS create_time, make_timestamp(p * 1000000) AS pay_time,
       CASE status WHEN 'paid' THEN 'paid successfully' WHEN 'paid_late' THEN 'paid but already timeout'
                   WHEN 'create_missing' THEN 'paid but create not found log' ELSE 'order timeout' END AS msg
FROM s
