WITH t AS (
  SELECT DISTINCT id, TRY_CAST(json_extract_string(meta, '$.story_id') AS BIGINT) AS story_id
  FROM raw_events WHERE source = 'hn')
SELECT t.story_id, CAST(COUNT(*) AS BIGINT) AS scored,
       CAST(SUM(CAST(ROUND(s.compound * 10000) AS BIGINT)) AS DOUBLE) / (COUNT(s.compound) * 10000) AS avg_compound,
       CAST(COUNT(CASE WHEN s.label = 'positive' THEN 1 END) AS DOUBLE) / COUNT(*) AS pos_ratio
FROM messages m JOIN sentiment s ON m.id = s.id JOIN t ON t.id = m.id
WHERE t.story_id IS NOT NULL
GROUP BY t.story_id
