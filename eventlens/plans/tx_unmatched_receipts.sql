-- Receipts with no payment of their transaction id from 5 s before to 3 s after.
WITH pays AS (
  SELECT DISTINCT seq, order_id, tx_id, ts_sec FROM order_log WHERE event_type = 'pay' AND tx_id <> ''
), recs AS (
  SELECT DISTINCT seq, tx_id, pay_channel, ts_sec FROM receipt_log
)
SELECT r.seq AS receipt_seq, r.tx_id, r.pay_channel, make_timestamp(r.ts_sec * 1000000) AS receipt_time FROM recs r
WHERE NOT EXISTS (SELECT 1 FROM pays p WHERE p.tx_id = r.tx_id AND p.ts_sec BETWEEN r.ts_sec - 5 AND r.ts_sec + 3)
