-- Behaviour-topic messages that are not valid records, with the reason.
WITH m AS (
  SELECT DISTINCT topic_part, msg_offset, payload, arrived_at FROM behavior_feed
), d AS (
  SELECT *, string_split(payload, ',') AS f FROM m
), v AS (
  SELECT *, len(f) = 5 AS count_ok,
         len(f) = 5 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[5], '[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL AS ok
  FROM d
)
SELECT topic_part, msg_offset, payload, CASE WHEN NOT count_ok THEN 'field_count' ELSE 'bad_number' END AS reason
FROM v WHERE NOT ok
