-- Payments with no receipt of their transaction id from 3 s before to 5 s after.
WITH pays AS (
  SELECT DISTINCT seq, order_id, tx_id, ts_sec FROM order_log WHERE event_type = 'pay' AND tx_id <> ''
), recs AS (
  SELECT DISTINCT seq, tx_id, pay_channel, ts_sec FROM receipt_log
)
SELECT p.seq AS pay_seq, p.order_id, p.tx_id, make_timestamp(p.ts_sec * 1000000) AS pay_time FROM pays p
WHERE NOT EXISTS (SELECT 1 FROM recs r WHERE r.tx_id = p.tx_id AND r.ts_sec BETWEEN p.ts_sec - 3 AND p.ts_sec + 5)
