WITH ev AS (SELECT id, MIN(ingested_at) AS ingested_at FROM raw_events GROUP BY id)
SELECT CAST(ev.ingested_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(m.id) AS BIGINT) AS cleaned,
       CAST(COUNT(*) - COUNT(m.id) AS BIGINT) AS pending,
       CAST(COUNT(CASE WHEN m.id IS NOT NULL AND s.id IS NOT NULL THEN 1 END) AS BIGINT) AS scored
FROM ev LEFT JOIN messages m ON m.id = ev.id LEFT JOIN sentiment s ON s.id = ev.id
GROUP BY 1
