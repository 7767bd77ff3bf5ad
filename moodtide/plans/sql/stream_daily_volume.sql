SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(COUNT(DISTINCT id) AS BIGINT) AS events
FROM raw_events GROUP BY 1
