WITH p AS (
  SELECT page_id, body FROM search_pages
  WHERE status = 200 AND body IS NOT NULL AND body <> ''
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.hits') END) = 'ARRAY'),
h AS (
  SELECT page_id, pos, json_extract(body, '$.hits[' || pos || ']') AS hit
  FROM (SELECT page_id, body, unnest(range(CAST(json_array_length(body, '$.hits') AS BIGINT))) AS pos FROM p)),
f AS (
  SELECT page_id, CAST(pos AS INTEGER) AS pos, json_extract_string(hit, '$.objectID') AS objectID,
         TRY_CAST(json_extract_string(hit, '$.created_at_i') AS BIGINT) AS created_at_i,
         json_extract_string(hit, '$.author') AS author, json_extract_string(hit, '$.title') AS title,
         json_extract_string(hit, '$.comment_text') AS comment_text, json_extract_string(hit, '$.url') AS url,
         TRY_CAST(json_extract_string(hit, '$.points') AS BIGINT) AS points,
         TRY_CAST(json_extract_string(hit, '$.parent_id') AS BIGINT) AS parent_id,
         TRY_CAST(json_extract_string(hit, '$.story_id') AS BIGINT) AS story_id,
         json_extract_string(hit, '$.story_title') AS story_title FROM h)
SELECT page_id, pos, created_at_i, CAST(to_timestamp(created_at_i) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at FROM f
