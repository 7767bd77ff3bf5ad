WITH f AS (
  SELECT CAST(m.created_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(SUM(CAST(ROUND(s.compound * 10000) AS BIGINT)) AS DOUBLE) / (COUNT(s.compound) * 10000) AS avg_compound,
         CAST(COUNT(CASE WHEN s.label = 'positive' THEN 1 END) AS DOUBLE) / COUNT(*) AS pos_ratio,
         CAST(COUNT(*) AS BIGINT) AS volume
  FROM messages m JOIN sentiment s ON m.id = s.id GROUP BY 1
  HAVING CAST(m.created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-14')
SELECT day, avg_compound, pos_ratio, volume FROM f
UNION ALL
SELECT day, avg_compound, pos_ratio, volume FROM daily_metrics d WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.day = d.day)
