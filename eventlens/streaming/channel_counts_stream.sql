-- Market events per (channel, behavior) in 1-day windows sliding by 5 s that were open when they arrived.
WITH e AS (
  SELECT DISTINCT seq, channel, behavior, ts_ms FROM market_events
), m AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM e
), w AS (
  SELECT channel, behavior, CAST(floor(ts_ms / 5000) AS BIGINT) + r.i AS idx, m
  FROM m, range(1, 17281) AS r(i) WHERE behavior <> 'uninstall'
)
SELECT make_timestamp((idx * 5000 - 86400000) * 1000) AS window_start, make_timestamp(idx * 5000 * 1000) AS window_end,
       channel, behavior, count(*) AS count
FROM w WHERE m IS NULL OR idx * 5000 > m GROUP BY idx, channel, behavior
