SELECT DISTINCT id, source, created_at AT TIME ZONE 'UTC' AS created_at, author, text, lang, meta,
       COALESCE(ingested_at AT TIME ZONE 'UTC', TIMESTAMP '2024-03-01 00:00:00') AS ingested_at
FROM raw_events
