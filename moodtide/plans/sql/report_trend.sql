SELECT CAST(row_number() OVER (ORDER BY day) AS BIGINT) AS pos, CAST(day AS TIMESTAMP) AS day, avg_compound, volume,
       CASE WHEN COUNT(avg_compound) OVER w >= 2 THEN AVG(avg_compound) OVER w END AS ma7,
       'N=' || CAST(COALESCE(volume, 0) AS VARCHAR) AS caption
FROM daily_metrics
WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
