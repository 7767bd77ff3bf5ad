WITH c AS (
  SELECT CAST(m.created_at AT TIME ZONE 'UTC' AS DATE) AS day, m.source,
         CAST(SUM(CAST(ROUND(s.compound * 10000) AS BIGINT)) AS DOUBLE) / (COUNT(s.compound) * 10000) AS avg_compound
  FROM messages m JOIN sentiment s ON m.id = s.id GROUP BY 1, 2)
SELECT day, source, avg_compound,
       CASE WHEN COUNT(avg_compound) OVER w >= 2 THEN AVG(avg_compound) OVER w END AS ma7
FROM c
WINDOW w AS (PARTITION BY source ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
