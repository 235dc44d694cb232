-- Market events per (channel, behavior) in 1-day windows sliding by 5 s, uninstalls excluded.
WITH e AS (
  SELECT DISTINCT seq, channel, behavior, ts_ms FROM market_events WHERE behavior <> 'uninstall'
), w AS (
  SELECT channel, behavior, CAST(floor(ts_ms / 5000) AS BIGINT) + r.i AS idx FROM e, range(1, 17281) AS r(i)
)
SELECT make_timestamp((idx * 5000 - 86400000) * 1000) AS window_start, make_timestamp(idx * 5000 * 1000) AS window_end,
       channel, behavior, count(*) AS count
FROM w GROUP BY idx, channel, behavior
