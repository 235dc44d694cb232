-- Top 5 items per sliding hour from valid topic messages, counting windows open when each message arrived.
WITH msg AS (
  SELECT DISTINCT topic_part, msg_offset, payload, arrived_at FROM behavior_feed
), d AS (
  SELECT *, string_split(payload, ',') AS f FROM msg
), v AS (
  SELECT topic_part, msg_offset, arrived_at, CAST(f[2] AS BIGINT) AS item_id, f[4] AS behavior, CAST(f[5] AS BIGINT) AS ts
  FROM d
  WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
), m AS (
  SELECT *, max(ts) OVER (ORDER BY arrived_at, topic_part, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM v
), w AS (
  SELECT item_id, CAST(floor(ts / 300) AS BIGINT) + r.i AS idx, m FROM m, range(1, 13) AS r(i) WHERE behavior = 'pv'
), c AS (
  SELECT idx, item_id, count(*) AS cnt FROM w WHERE m IS NULL OR idx * 300 > m GROUP BY idx, item_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY idx ORDER BY cnt DESC, item_id) AS rk FROM c
)
SELECT make_timestamp(idx * 300 * 1000000) AS window_end, CAST(rk AS INTEGER) AS rank, item_id, cnt AS count
FROM r WHERE rk <= 5
