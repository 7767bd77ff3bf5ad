WITH ev AS (SELECT DISTINCT id, source, text FROM raw_events),
l AS (SELECT source, CAST(length(text) AS BIGINT) AS len FROM ev),
r AS (SELECT source, len, row_number() OVER (PARTITION BY source ORDER BY len) AS rn,
             COUNT(*) OVER (PARTITION BY source) AS n FROM l)
SELECT source, CAST(MAX(n) AS BIGINT) AS events, AVG(len) AS mean_len,
       MIN(CASE WHEN rn * 100 >= n * 50 THEN len END) AS p50_len,
       MIN(CASE WHEN rn * 100 >= n * 99 THEN len END) AS p99_len,
       MAX(len) AS max_len, CAST(COUNT(CASE WHEN len > 10000 THEN 1 END) AS BIGINT) AS over_10k
FROM r GROUP BY source
