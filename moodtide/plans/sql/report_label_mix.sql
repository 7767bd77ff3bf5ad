WITH d AS (
  SELECT s.label, COUNT(*) AS cnt
  FROM messages m JOIN sentiment s ON m.id = s.id
  WHERE m.created_at >= TIMESTAMPTZ '2024-02-13 00:00:00+00'
  GROUP BY s.label)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, label ASC NULLS LAST) AS BIGINT) AS pos, label,
       CAST(cnt AS BIGINT) AS cnt, CAST(cnt AS DOUBLE) / SUM(cnt) OVER () AS share
FROM d
