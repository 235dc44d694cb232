-- Capped clicks (numbered in arrival order) per province in sliding hours open when each click arrived.
WITH e AS (
  SELECT DISTINCT seq, user_id, ad_id, province, ts_sec FROM ad_click_log
), n AS (
  SELECT *, CAST(floor((ts_sec + 28800) / 86400) AS BIGINT) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(floor((ts_sec + 28800) / 86400) AS BIGINT) ORDER BY seq) AS click_no,
         max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM e
), w AS (
  SELECT province, CAST(floor(ts_sec / 5) AS BIGINT) + r.i AS idx, m FROM n, range(1, 721) AS r(i) WHERE click_no <= 100
)
SELECT make_timestamp(idx * 5 * 1000000) AS window_end, province, count(*) AS count
FROM w WHERE m IS NULL OR idx * 5 > m GROUP BY idx, province
