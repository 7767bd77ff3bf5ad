WITH p AS (
  SELECT page_id, body FROM search_pages
  WHERE status = 200 AND body IS NOT NULL AND body <> '' AND (CASE WHEN json_valid(body) THEN json_type(body, '$.hits') END) = 'ARRAY'),
h AS (
  SELECT page_id, pos, json_extract(body, '$.hits[' || pos || ']') AS hit
  FROM (SELECT page_id, body, unnest(range(CAST(json_array_length(body, '$.hits') AS BIGINT))) AS pos FROM p))
SELECT page_id, CAST(pos AS INTEGER) AS pos, json_extract_string(hit, '$.objectID') AS objectID
FROM h
WHERE contains(lower(COALESCE(json_extract_string(hit, '$.title'), '') || ' ' || COALESCE(json_extract_string(hit, '$.comment_text'), '')), 'electric')
  AND contains(lower(COALESCE(json_extract_string(hit, '$.title'), '') || ' ' || COALESCE(json_extract_string(hit, '$.comment_text'), '')), 'vehicle')
  AND (list_contains(CAST(json_extract(hit, '$._tags') AS VARCHAR[]), 'story')
       OR list_contains(CAST(json_extract(hit, '$._tags') AS VARCHAR[]), 'comment'))
