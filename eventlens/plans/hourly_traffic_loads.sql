-- Page views and visitors per event hour, with the days on which messages for the hour arrived.
WITH m AS (
  SELECT DISTINCT topic_part, msg_offset, string_split(payload, ',') AS f, arrived_at FROM behavior_feed
), v AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[5] AS BIGINT) AS ts_sec, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS load
  FROM m WHERE len(f) = 5 AND f[4] = 'pv' AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND regexp_full_match(f[1] || f[2] || f[3] || f[5], '[0-9]+')
)
SELECT make_timestamp((ts_sec // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS page_views, count(DISTINCT user_id) AS visitors,
       min(load) AS first_load, max(load) AS last_load, count(DISTINCT load) AS load_count
FROM v WHERE ts_sec <= 9223372036854 - 3600 GROUP BY ALL
