-- One warning per (user, ad, UTC+8 day) at its 101st click.
WITH e AS (
  SELECT DISTINCT seq, user_id, ad_id, province, city, ts_sec FROM ad_click_log
), n AS (
  SELECT *, CAST(floor((ts_sec + 28800) / 86400) AS BIGINT) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(floor((ts_sec + 28800) / 86400) AS BIGINT) ORDER BY ts_sec, seq) AS click_no
  FROM e
)
SELECT user_id, ad_id, make_timestamp((day * 86400 - 28800) * 1000000) AS day_start,
       make_timestamp(ts_sec * 1000000) AS warned_at, 'Click ad over 100 times today.' AS msg
FROM n WHERE click_no = 101
