-- Payments matched to receipts within -3 s to +5 s, with both kinds of leftovers.
WITH pays AS (
  SELECT DISTINCT seq, order_id, tx_id, ts_sec FROM order_log WHERE event_type = 'pay' AND tx_id <> ''
), recs AS (
  SELECT DISTINCT seq, tx_id, pay_channel, ts_sec FROM receipt_log
)
SELECT CASE WHEN p.seq IS NOT NULL AND r.seq IS NOT NULL THEN 'matched'
            WHEN r.seq IS NULL THEN 'unmatched_pay' ELSE 'unmatched_receipt' END AS status,
       coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, p.order_id, make_timestamp(p.ts_sec * 1000000) AS pay_time,
       r.seq AS receipt_seq, r.pay_channel, make_timestamp(r.ts_sec * 1000000) AS receipt_time
FROM pays p FULL OUTER JOIN recs r ON p.tx_id = r.tx_id AND r.ts_sec BETWEEN p.ts_sec - 3 AND p.ts_sec + 5
