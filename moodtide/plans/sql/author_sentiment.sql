SELECT m.author, CAST(COUNT(*) AS BIGINT) AS messages, CAST(COUNT(s.id) AS BIGINT) AS scored,
       CAST(SUM(CAST(ROUND(s.compound * 10000) AS BIGINT)) AS DOUBLE) / (COUNT(s.compound) * 10000) AS avg_compound,
       CASE WHEN COUNT(s.id) > 0 THEN CAST(COUNT(CASE WHEN s.label = 'positive' THEN 1 END) AS DOUBLE) / COUNT(s.id) END AS pos_ratio
FROM messages m LEFT JOIN sentiment s ON m.id = s.id
WHERE m.author IS NOT NULL
GROUP BY m.author
