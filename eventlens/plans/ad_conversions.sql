-- Purchases credited to the buyer's latest kept click, with clicks and people per ad.
WITH e AS (
  SELECT DISTINCT seq, user_id, ad_id, ts_sec FROM ad_click_log
), n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, floor((ts_sec + 28800) / 86400) ORDER BY ts_sec, seq) AS click_no FROM e
), c AS (
  SELECT * FROM n WHERE click_no <= 100
), b AS (
  SELECT DISTINCT seq, user_id, ts_sec FROM behavior_log WHERE behavior = 'buy' AND ts_sec IS NOT NULL
), p AS (
  SELECT b.user_id, (SELECT arg_max(c.ad_id, (c.ts_sec, c.seq)) FROM c WHERE c.user_id = b.user_id AND c.ts_sec <= b.ts_sec) AS ad_id FROM b
), a AS (
  SELECT ad_id, user_id AS clicker, NULL AS buyer FROM c UNION ALL SELECT ad_id, NULL, user_id FROM p
)
SELECT ad_id, count(clicker) AS clicks, count(DISTINCT clicker) AS clickers, count(buyer) AS purchases, count(DISTINCT buyer) AS buyers
FROM a GROUP BY ad_id
