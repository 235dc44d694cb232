-- Order outcomes on the in-order stream, with the event that settles each.
WITH all_e AS (
  SELECT DISTINCT seq, order_id, event_type, ts_sec FROM order_log
), acc AS (
  SELECT * FROM (SELECT *, max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM all_e)
  WHERE m IS NULL OR ts_sec >= m
), f AS (
  SELECT order_id, min(ts_sec) FILTER (WHERE event_type = 'create') AS c, min(ts_sec) FILTER (WHERE event_type = 'pay') AS p,
         min(seq) FILTER (WHERE event_type = 'create') AS c_seq, min(seq) FILTER (WHERE event_type = 'pay') AS p_seq
  FROM acc WHERE event_type IN ('create', 'pay') GROUP BY order_id
), s AS (
  SELECT *, unnest(CASE WHEN p < c + 900 THEN ['paid'] WHEN p < c + 1500 THEN ['paid_late']
                        WHEN p IS NOT NULL AND c IS NOT NULL THEN ['timeout', 'create_missing']
                        WHEN p IS NOT NULL THEN ['create_missing'] ELSE ['timeout'] END) AS status
  FROM f
), records AS (
  -- Events that are later than all before them, in time order and in arrival order alike.
  SELECT ts_sec, seq FROM acc WHERE m IS NULL OR ts_sec > m
)
SELECT order_id, status, CASE WHEN status = 'timeout' THEN r.seq WHEN c IS NOT NULL AND p IS NOT NULL THEN greatest(c_seq, p_seq) END AS final_seq,
       CAST(0 AS BIGINT) AS batch_id -- a table of one file is one micro-batch
FROM s ASOF LEFT JOIN records r ON s.c + 1500 <= r.ts_sec
