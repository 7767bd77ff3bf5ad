WITH ev AS (
  SELECT DISTINCT id, source,
         CASE WHEN source = 'hn' THEN json_extract_string(meta, '$.url')
              WHEN source = 'rss' THEN json_extract_string(meta, '$.link') END AS link
  FROM raw_events),
h AS (
  SELECT id, source, regexp_replace(lower(regexp_extract(link, '^.*?://([^/?#:]*)', 1)), '^www\.', '') AS host
  FROM ev WHERE link LIKE '%://%')
SELECT h.host, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(CASE WHEN h.source = 'hn' THEN 1 END) AS BIGINT) AS hn_events, CAST(COUNT(CASE WHEN h.source = 'rss' THEN 1 END) AS BIGINT) AS rss_events,
       CAST(SUM(CAST(ROUND(s.compound * 10000) AS BIGINT)) AS DOUBLE) / (COUNT(s.compound) * 10000) AS avg_compound
FROM h LEFT JOIN sentiment s ON s.id = h.id
WHERE h.host <> ''
GROUP BY h.host
