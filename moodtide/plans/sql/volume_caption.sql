SELECT day, volume, 'N=' || CAST(COALESCE(volume, 0) AS BIGINT) AS caption FROM daily_metrics
