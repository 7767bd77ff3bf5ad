WITH f AS (
  SELECT CAST(m.created_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(SUM(CAST(ROUND(s.compound * 10000) AS BIGINT)) AS DOUBLE) / (COUNT(s.compound) * 10000) AS avg_compound,
         CAST(COUNT(CASE WHEN s.label = 'positive' THEN 1 END) AS DOUBLE) / COUNT(*) AS pos_ratio,
         CAST(COUNT(*) AS BIGINT) AS volume
  FROM messages m JOIN sentiment s ON m.id = s.id GROUP BY 1)
SELECT COALESCE(d.day, f.day) AS day, d.volume AS stored_volume, f.volume AS fresh_volume,
       CASE WHEN d.day IS NULL THEN 'missing'
            WHEN f.day IS NULL THEN 'orphan'
            WHEN d.volume IS DISTINCT FROM f.volume
              OR (CASE WHEN d.avg_compound IS NULL OR f.avg_compound IS NULL
                       THEN (d.avg_compound IS NULL) <> (f.avg_compound IS NULL)
                       ELSE abs(d.avg_compound - f.avg_compound) > 1e-9 END)
              OR (CASE WHEN d.pos_ratio IS NULL OR f.pos_ratio IS NULL
                       THEN (d.pos_ratio IS NULL) <> (f.pos_ratio IS NULL)
                       ELSE abs(d.pos_ratio - f.pos_ratio) > 1e-9 END) THEN 'stale'
            ELSE 'ok' END AS status
FROM daily_metrics d FULL OUTER JOIN f ON d.day = f.day
