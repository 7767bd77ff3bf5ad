SELECT s.label, CAST(COUNT(*) AS BIGINT) AS cnt
FROM messages m JOIN sentiment s ON m.id = s.id
WHERE m.created_at >= TIMESTAMPTZ '2024-02-13 00:00:00+00'
GROUP BY s.label
