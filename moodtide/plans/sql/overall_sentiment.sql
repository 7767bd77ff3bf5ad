SELECT CAST(COUNT(*) AS BIGINT) AS scored,
       CAST(SUM(CAST(ROUND(s.compound * 10000) AS BIGINT)) AS DOUBLE) / (COUNT(s.compound) * 10000) AS avg_compound,
       CAST(COUNT(CASE WHEN s.label = 'positive' THEN 1 END) AS BIGINT) AS positive,
       CAST(COUNT(CASE WHEN s.label = 'negative' THEN 1 END) AS BIGINT) AS negative,
       CAST(COUNT(CASE WHEN s.label = 'neutral' THEN 1 END) AS BIGINT) AS neutral,
       CAST(COUNT(CASE WHEN s.label IS NULL THEN 1 END) AS BIGINT) AS unlabelled
FROM messages m JOIN sentiment s ON m.id = s.id
