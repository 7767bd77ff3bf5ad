WITH ev AS (SELECT DISTINCT id, created_at, ingested_at FROM raw_events)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(CASE WHEN epoch_us(ingested_at) - epoch_us(created_at) > CAST(48 AS BIGINT) * 3600000000 THEN 1 END) AS BIGINT) AS late,
       MAX(epoch_us(ingested_at) - epoch_us(created_at)) / CAST(3600000000 AS DOUBLE) AS max_lag_hours
FROM ev GROUP BY 1
