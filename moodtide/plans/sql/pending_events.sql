SELECT DISTINCT r.id, r.text, r.source, r.created_at AT TIME ZONE 'UTC' AS created_at, r.author
FROM raw_events r
WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.id = r.id)
