-- Final top-3 URLs per 10-minute window sliding by 5 s after late-data handling.
WITH t AS (
  SELECT seq, line, string_split(line, ' ') AS tok FROM access_log
), p AS (
  SELECT seq, line, tok, len(tok) AS n,
         CASE WHEN len(tok) >= 7 AND regexp_full_match(tok[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(epoch(try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S')) AS BIGINT) END AS ts
  FROM t
), v AS (
  SELECT seq, tok[1] AS ip, tok[2] AS user_name, ts, tok[6] AS method, tok[7] AS url FROM p WHERE ts IS NOT NULL
), w AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM v
), g AS (
  SELECT * FROM w WHERE method = 'GET'
), x AS (
  SELECT g.seq, g.url, g.ts, g.wm, CAST(floor(g.ts / 5) AS BIGINT) + r.i AS idx FROM g, range(1, 121) AS r(i)
), counted AS (
  SELECT * FROM x WHERE wm IS NULL OR idx * 5000 - 1 + 60000 > wm * 1000
), c AS (
  SELECT idx, url, count(*) AS cnt FROM counted GROUP BY idx, url
), r AS (
  SELECT *, row_number() OVER (PARTITION BY idx ORDER BY cnt DESC, url) AS rk FROM c
)
SELECT make_timestamp(idx * 5 * 1000000) AS window_end, CAST(rk AS INTEGER) AS rank, url, cnt AS count
FROM r WHERE rk <= 3
