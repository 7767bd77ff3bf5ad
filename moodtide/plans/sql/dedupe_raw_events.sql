SELECT id, source, created_at AT TIME ZONE 'UTC' AS created_at, author, text, lang, meta,
       ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM raw_events
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at, created_at, text) = 1
