SELECT date_trunc('hour', m.created_at AT TIME ZONE 'UTC') AS hour,
       CAST(SUM(CAST(ROUND(s.compound * 10000) AS BIGINT)) AS DOUBLE) / (COUNT(s.compound) * 10000) AS avg_compound,
       CAST(COUNT(CASE WHEN s.label = 'positive' THEN 1 END) AS DOUBLE) / COUNT(*) AS pos_ratio,
       CAST(COUNT(*) AS BIGINT) AS volume
FROM messages m JOIN sentiment s ON m.id = s.id
GROUP BY 1
