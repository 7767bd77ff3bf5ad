WITH d AS (
  SELECT CAST(m.created_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n,
         COUNT(CASE WHEN s.label = 'positive' THEN 1 END) AS pos, COUNT(CASE WHEN s.label = 'negative' THEN 1 END) AS neg,
         COUNT(CASE WHEN s.label = 'neutral' THEN 1 END) AS neu
  FROM messages m JOIN sentiment s ON m.id = s.id GROUP BY 1)
SELECT day, CAST(SUM(n) OVER w AS BIGINT) AS n,
       CAST(SUM(pos) OVER w AS DOUBLE) / SUM(n) OVER w AS pos_share,
       CAST(SUM(neg) OVER w AS DOUBLE) / SUM(n) OVER w AS neg_share,
       CAST(SUM(neu) OVER w AS DOUBLE) / SUM(n) OVER w AS neu_share
FROM d
WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
