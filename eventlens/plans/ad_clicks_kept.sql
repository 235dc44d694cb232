-- Clicks numbered 1 to 100 per (user, ad, UTC+8 day) in (ts_sec, seq) order.
WITH e AS (
  SELECT DISTINCT seq, user_id, ad_id, province, city, ts_sec FROM ad_click_log
), n AS (
  SELECT *, CAST(floor((ts_sec + 28800) / 86400) AS BIGINT) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(floor((ts_sec + 28800) / 86400) AS BIGINT) ORDER BY ts_sec, seq) AS click_no
  FROM e
)
SELECT seq, user_id, ad_id, province, city, make_timestamp(ts_sec * 1000000) AS ts FROM n WHERE click_no <= 100
