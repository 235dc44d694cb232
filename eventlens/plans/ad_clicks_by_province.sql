-- Capped clicks per province in 1-hour windows sliding by 5 s.
WITH e AS (
  SELECT DISTINCT seq, user_id, ad_id, province, city, ts_sec FROM ad_click_log
), n AS (
  SELECT *, CAST(floor((ts_sec + 28800) / 86400) AS BIGINT) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(floor((ts_sec + 28800) / 86400) AS BIGINT) ORDER BY ts_sec, seq) AS click_no
  FROM e
), w AS (
  SELECT province, CAST(floor(ts_sec / 5) AS BIGINT) + r.i AS idx FROM n, range(1, 721) AS r(i) WHERE click_no <= 100
)
SELECT make_timestamp(idx * 5 * 1000000) AS window_end, province, count(*) AS count FROM w GROUP BY idx, province
