-- One warning per (user, ad) at its 101st click over the whole table.
WITH e AS (
  SELECT DISTINCT seq, user_id, ad_id, ts_sec FROM ad_click_log
), n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY ts_sec, seq) AS click_no FROM e
)
SELECT user_id, ad_id, make_timestamp(ts_sec * 1000000) AS warned_at, 'Click ad over 100 times today.' AS msg
FROM n WHERE click_no = 101
