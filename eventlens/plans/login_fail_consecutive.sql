-- Failures whose previous event of the user in seq order is a failure less than 2 s earlier (signed).
WITH e AS (
  SELECT DISTINCT seq, user_id, event_type, ts_sec FROM login_log
), p AS (
  SELECT *, coalesce(event_type = 'fail', false) AS f,
         lag(seq) OVER w AS pseq, lag(ts_sec) OVER w AS pts, lag(coalesce(event_type = 'fail', false)) OVER w AS pf
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY seq)
)
SELECT user_id, pseq AS first_seq, make_timestamp(pts * 1000000) AS first_fail, seq AS last_seq,
       make_timestamp(ts_sec * 1000000) AS last_fail, 'login fail 2 times in 2s.' AS msg
FROM p WHERE f AND pf AND ts_sec - pts < 2
