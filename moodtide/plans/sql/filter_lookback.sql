WITH p AS (
  SELECT page_id, fetched_at, body FROM search_pages
  WHERE status = 200 AND body IS NOT NULL AND body <> '' AND (CASE WHEN json_valid(body) THEN json_type(body, '$.hits') END) = 'ARRAY'),
h AS (
  SELECT page_id, fetched_at, pos, json_extract(body, '$.hits[' || pos || ']') AS hit
  FROM (SELECT page_id, fetched_at, body, unnest(range(CAST(json_array_length(body, '$.hits') AS BIGINT))) AS pos FROM p))
SELECT page_id, CAST(pos AS INTEGER) AS pos, json_extract_string(hit, '$.objectID') AS objectID,
       TRY_CAST(json_extract_string(hit, '$.created_at_i') AS BIGINT) AS created_at_i
FROM h
WHERE TRY_CAST(json_extract_string(hit, '$.created_at_i') AS BIGINT) > CAST(floor(epoch(fetched_at)) AS BIGINT) - 86400
