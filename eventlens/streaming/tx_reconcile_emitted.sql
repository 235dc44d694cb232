-- Payments and receipts matched on the in-order streams, with the event of the other stream that settles each leftover.
WITH o AS (
  SELECT * FROM (SELECT *, max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
                 FROM (SELECT DISTINCT seq, event_type, tx_id, ts_sec FROM order_log)) WHERE m IS NULL OR ts_sec >= m
), r AS (
  SELECT * FROM (SELECT *, max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
                 FROM (SELECT DISTINCT seq, tx_id, ts_sec FROM receipt_log)) WHERE m IS NULL OR ts_sec >= m
), p AS (
  SELECT * FROM o WHERE event_type = 'pay' AND tx_id <> ''
), j AS (
  SELECT CASE WHEN p.seq IS NULL THEN 'unmatched_receipt' WHEN r.seq IS NULL THEN 'unmatched_pay' ELSE 'matched' END AS status,
         coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, r.seq AS receipt_seq, p.ts_sec AS pay_ts, r.ts_sec AS receipt_ts
  FROM p FULL JOIN r ON p.tx_id = r.tx_id AND r.ts_sec BETWEEN p.ts_sec - 3 AND p.ts_sec + 5
), new_o AS (
  SELECT seq, ts_sec FROM o WHERE m IS NULL OR ts_sec > m
), new_r AS (
  SELECT seq, ts_sec FROM r WHERE m IS NULL OR ts_sec > m
)
SELECT status, tx_id, pay_seq, receipt_seq,
       CASE status WHEN 'unmatched_pay' THEN new_r.seq WHEN 'unmatched_receipt' THEN new_o.seq END AS final_seq
FROM j ASOF LEFT JOIN new_r ON j.pay_ts + 5 < new_r.ts_sec ASOF LEFT JOIN new_o ON j.receipt_ts + 3 < new_o.ts_sec
