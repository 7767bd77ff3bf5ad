WITH p AS (
  SELECT page_id, body FROM search_pages
  WHERE status = 200 AND body IS NOT NULL AND body <> '' AND (CASE WHEN json_valid(body) THEN json_type(body, '$.hits') END) = 'ARRAY'),
h AS (
  SELECT json_extract(body, '$.hits[' || pos || ']') AS hit
  FROM (SELECT body, unnest(range(CAST(json_array_length(body, '$.hits') AS BIGINT))) AS pos FROM p)),
f AS (
  SELECT json_extract_string(hit, '$.objectID') AS objectID, json_extract_string(hit, '$.title') AS title,
         json_extract_string(hit, '$.comment_text') AS comment_text,
         TRY_CAST(json_extract_string(hit, '$.points') AS BIGINT) AS points FROM h),
g AS (
  SELECT objectID, COUNT(*) AS copies,
         COUNT(DISTINCT (COALESCE(title, chr(0)) || chr(1) || COALESCE(comment_text, chr(0)) || chr(1) || COALESCE(CAST(points AS VARCHAR), chr(0)))) AS variants
  FROM f GROUP BY objectID HAVING COUNT(*) >= 2)
SELECT objectID, CAST(copies AS BIGINT) AS copies, CAST(variants AS BIGINT) AS variants,
       EXISTS (SELECT 1 FROM raw_events r WHERE r.id = 'hn_' || g.objectID) AS stored
FROM g
