-- Order outcome with whether any of its payments matched a receipt within -3 s to +5 s.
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
), pays AS (
  SELECT DISTINCT seq, order_id, tx_id, ts_sec FROM order_log WHERE event_type = 'pay' AND tx_id <> ''
), recs AS (
  SELECT DISTINCT seq, tx_id, pay_channel, ts_sec FROM receipt_log
), m AS (
  SELECT p.order_id, count(*) AS n FROM pays p JOIN recs r ON p.tx_id = r.tx_id AND r.ts_sec BETWEEN p.ts_sec - 3 AND p.ts_sec + 5
  GROUP BY p.order_id
)
SELECT s.order_id, s.status,
       CASE WHEN m.n > 0 THEN 'matched' WHEN s.order_id IN (SELECT order_id FROM pays) THEN 'unmatched' ELSE 'no_payment' END AS receipt_status,
       coalesce(m.n, 0) AS matched_receipts
FROM s LEFT JOIN m USING (order_id)
