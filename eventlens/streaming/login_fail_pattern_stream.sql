-- Adjacent close failures in event-time order among logins at most 3 s behind the stream.
WITH e AS (
  SELECT DISTINCT seq, user_id, event_type, ts_sec FROM login_log
), a AS (
  SELECT * FROM (SELECT *, max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM e)
  WHERE m IS NULL OR ts_sec > m - 3
), p AS (
  SELECT *, coalesce(event_type = 'fail', false) AS f,
         lag(seq) OVER w AS pseq, lag(ts_sec) OVER w AS pts, lag(coalesce(event_type = 'fail', false)) OVER w AS pf
  FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts_sec, seq)
)
SELECT user_id, pseq AS first_seq, make_timestamp(pts * 1000000) AS first_fail, seq AS last_seq,
       make_timestamp(ts_sec * 1000000) AS last_fail, 'login fail 2 times in 2s.' AS msg
FROM p WHERE f AND pf AND ts_sec - pts < 2
