-- Access-log lines that cannot be parsed, with the reason.
WITH t AS (
  SELECT seq, line, string_split(line, ' ') AS tok FROM access_log
), p AS (
  SELECT seq, line, tok, len(tok) AS n,
         CASE WHEN len(tok) >= 7 AND regexp_full_match(tok[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(epoch(try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S')) AS BIGINT) END AS ts
  FROM t
), v AS (
  SELECT seq, tok[1] AS ip, tok[2] AS user_name, ts, tok[6] AS method, tok[7] AS url FROM p WHERE ts IS NOT NULL
)
SELECT seq, line, CASE WHEN n < 7 THEN 'too_few_tokens' ELSE 'bad_time' END AS reason
FROM p WHERE ts IS NULL
