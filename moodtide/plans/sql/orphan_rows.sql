SELECT DISTINCT 'messages' AS layer, m.id FROM messages m
WHERE NOT EXISTS (SELECT 1 FROM raw_events r WHERE r.id = m.id)
UNION ALL
SELECT DISTINCT 'sentiment' AS layer, s.id FROM sentiment s
WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.id = s.id)
