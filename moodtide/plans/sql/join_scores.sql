SELECT m.id, m.created_at AT TIME ZONE 'UTC' AS created_at, m.source, m.author, s.compound, s.label
FROM messages m JOIN sentiment s ON m.id = s.id
