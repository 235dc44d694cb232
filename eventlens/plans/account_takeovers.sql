-- Successes that end a quick run of failures, with the user's actions until the next success.
WITH e AS (
  SELECT DISTINCT seq, user_id, ip, event_type, ts_sec FROM login_log
), o AS (
  SELECT *, CASE WHEN lag(event_type) OVER w = 'fail' AND ts_sec - lag(ts_sec) OVER w < 2 THEN 0 ELSE 1 END AS cut,
         min(CASE WHEN event_type = 'success' THEN struct_pack(t := ts_sec, s := seq) END)
           OVER (PARTITION BY user_id ORDER BY ts_sec, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts_sec, seq)
), g AS (
  SELECT *, sum(cut) OVER (PARTITION BY user_id ORDER BY ts_sec, seq) AS run FROM o
), r AS (
  SELECT user_id, run, count(*) - 1 AS fails, min(ts_sec) AS started, arg_max(event_type, (ts_sec, seq)) AS ended,
         arg_max(seq, (ts_sec, seq)) AS seq FROM g GROUP BY user_id, run
), t AS (
  SELECT g.seq, g.user_id, g.ip, g.ts_sec, r.started, r.fails, g.later.t AS next_login
  FROM r JOIN g USING (seq) WHERE r.ended = 'success' AND r.fails >= 2
), b AS (
  SELECT DISTINCT seq, user_id, behavior, ts_sec FROM behavior_log
)
SELECT t.seq AS takeover_seq, t.user_id, t.ip, make_timestamp(t.started * 1000000) AS attack_start,
       make_timestamp(t.ts_sec * 1000000) AS takeover_time, t.fails AS fail_count, make_timestamp(t.next_login * 1000000) AS next_login,
       count(b.seq) AS actions, count(CASE WHEN b.behavior = 'buy' THEN 1 END) AS purchases
FROM t LEFT JOIN b ON b.user_id = t.user_id AND b.ts_sec >= t.ts_sec AND (t.next_login IS NULL OR b.ts_sec < t.next_login)
GROUP BY ALL
