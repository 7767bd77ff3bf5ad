WITH v AS (
  SELECT CAST(m.created_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS volume
  FROM messages m JOIN sentiment s ON m.id = s.id GROUP BY 1),
b AS (
  SELECT day, volume,
         COALESCE(SUM(volume) OVER (ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING), 0)
           / CAST(7 AS DOUBLE) AS baseline,
         MIN(day) OVER () AS first_day
  FROM v)
SELECT day, CAST(volume AS BIGINT) AS volume, baseline, volume / baseline AS ratio
FROM b
WHERE date_diff('day', first_day, day) >= 7 AND baseline > 0 AND volume >= 2 * baseline
