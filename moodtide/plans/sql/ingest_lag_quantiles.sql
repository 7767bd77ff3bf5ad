WITH ev AS (SELECT DISTINCT id, source, created_at, ingested_at FROM raw_events),
lag AS (SELECT source, CAST(floor(epoch(ingested_at)) AS BIGINT) - CAST(floor(epoch(created_at)) AS BIGINT) AS lag FROM ev),
r AS (SELECT source, lag, row_number() OVER (PARTITION BY source ORDER BY lag) AS rn,
             COUNT(*) OVER (PARTITION BY source) AS n FROM lag)
SELECT source, CAST(MAX(n) AS BIGINT) AS events,
       MIN(CASE WHEN rn * 100 >= n * 50 THEN lag END) AS p50_seconds,
       MIN(CASE WHEN rn * 100 >= n * 95 THEN lag END) AS p95_seconds
FROM r GROUP BY source
