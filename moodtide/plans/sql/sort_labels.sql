SELECT s.label, CAST(COUNT(*) AS BIGINT) AS cnt
FROM messages m JOIN sentiment s ON m.id = s.id
GROUP BY s.label
