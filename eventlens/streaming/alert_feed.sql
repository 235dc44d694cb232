-- Alerts of the click, login, order and receipt logs, with the first event that reaches the time each one waits for.
WITH ad AS (
  SELECT seq, user_id, ts_sec,
         row_number() OVER (PARTITION BY user_id, ad_id, floor((ts_sec + 28800) / 86400) ORDER BY seq) AS click_no
  FROM (SELECT DISTINCT seq, user_id, ad_id, ts_sec FROM ad_click_log)
), lg AS (
  SELECT *, max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM (SELECT DISTINCT seq, user_id, event_type, ts_sec FROM login_log)
), lp AS (
  SELECT *, coalesce(event_type = 'fail', false) AS f, lag(ts_sec) OVER w AS pts, lag(coalesce(event_type = 'fail', false)) OVER w AS pf
  FROM lg WHERE m IS NULL OR ts_sec > m - 3 WINDOW w AS (PARTITION BY user_id ORDER BY ts_sec, seq)
), od AS (
  SELECT *, max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM (SELECT DISTINCT seq, order_id, event_type, tx_id, ts_sec FROM order_log)
), oa AS (
  SELECT * FROM od WHERE m IS NULL OR ts_sec >= m
), rc AS (
  SELECT *, max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM (SELECT DISTINCT seq, tx_id, ts_sec FROM receipt_log)
), ra AS (
  SELECT * FROM rc WHERE m IS NULL OR ts_sec >= m
), waits AS (
  SELECT 'login_fail' AS alert, seq AS record_seq, CAST(user_id AS VARCHAR) AS subject, ts_sec AS stamp, 'login' AS log, ts_sec + 3 AS due
  FROM lp WHERE f AND pf AND ts_sec - pts < 2
  UNION ALL
  SELECT 'order_timeout', seq, CAST(order_id AS VARCHAR), ts_sec + 900, 'order', ts_sec + 900 FROM oa c
  WHERE event_type = 'create' AND NOT EXISTS (
    SELECT 1 FROM oa p WHERE p.order_id = c.order_id AND p.event_type = 'pay' AND p.seq > c.seq AND p.ts_sec < c.ts_sec + 900)
  UNION ALL
  SELECT 'unmatched_pay', seq, tx_id, ts_sec, 'receipt', ts_sec + 6 FROM oa p
  WHERE event_type = 'pay' AND tx_id <> '' AND NOT EXISTS (
    SELECT 1 FROM ra r WHERE r.tx_id = p.tx_id AND r.ts_sec BETWEEN p.ts_sec - 3 AND p.ts_sec + 5)
  UNION ALL
  SELECT 'unmatched_receipt', seq, tx_id, ts_sec, 'order', ts_sec + 4 FROM ra r
  WHERE NOT EXISTS (
    SELECT 1 FROM oa p WHERE p.event_type = 'pay' AND p.tx_id <> '' AND r.tx_id = p.tx_id AND r.ts_sec BETWEEN p.ts_sec - 3 AND p.ts_sec + 5)
), reached AS (
  SELECT 'login' AS log, seq, ts_sec FROM lg WHERE m IS NULL OR ts_sec > m
  UNION ALL SELECT 'order', seq, ts_sec FROM od WHERE m IS NULL OR ts_sec > m
  UNION ALL SELECT 'receipt', seq, ts_sec FROM rc WHERE m IS NULL OR ts_sec > m
)
SELECT alert, record_seq, subject, make_timestamp(stamp * 1000000) AS alert_time, reached.seq AS final_seq
FROM waits ASOF LEFT JOIN reached ON waits.log = reached.log AND waits.due <= reached.ts_sec
UNION ALL
SELECT 'ad_fraud', seq, CAST(user_id AS VARCHAR), make_timestamp(ts_sec * 1000000), seq FROM ad WHERE click_no = 101
