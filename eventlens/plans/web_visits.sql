-- GET requests per address, cut where more than 30 minutes pass without one.
WITH t AS (
  SELECT seq, string_split(line, ' ') AS tok FROM access_log
), r AS (
  SELECT seq, tok[1] AS ip, tok[7] AS url, CAST(epoch(try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S')) AS BIGINT) AS ts
  FROM t WHERE len(tok) >= 7 AND tok[6] = 'GET' AND regexp_full_match(tok[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
), s AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts, seq) <= 1800 THEN 0 ELSE 1 END AS opens FROM r WHERE ts IS NOT NULL
), v AS (
  SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY ts, seq) AS visit FROM s
)
SELECT ip, make_timestamp(min(ts) * 1000000) AS visit_start, make_timestamp(max(ts) * 1000000) AS visit_end,
       count(*) AS requests, count(DISTINCT url) AS pages,
       first(url ORDER BY ts, seq) AS entry_url, last(url ORDER BY ts, seq) AS exit_url
FROM v GROUP BY ip, visit
