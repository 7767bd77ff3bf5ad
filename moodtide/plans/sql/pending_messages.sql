SELECT m.id, m.text_clean FROM messages m
WHERE NOT EXISTS (SELECT 1 FROM sentiment s WHERE s.id = m.id)
