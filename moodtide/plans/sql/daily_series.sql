SELECT CAST(row_number() OVER (ORDER BY day) AS BIGINT) AS pos, CAST(day AS TIMESTAMP) AS day, avg_compound, volume
FROM daily_metrics
