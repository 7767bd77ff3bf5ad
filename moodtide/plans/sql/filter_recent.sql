WITH s AS (SELECT m.id, m.created_at, s.compound, s.label FROM messages m JOIN sentiment s ON m.id = s.id)
SELECT id, created_at, compound, label FROM s
WHERE created_at >= (SELECT max(created_at) FROM messages) - INTERVAL 7 DAY
