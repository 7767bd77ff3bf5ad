-- '#' plus word characters, not preceded by a word character or '&'; the preceding character is
-- matched instead of looked behind (RE2 has no look-behind). Full lower-casing rules as in clean_messages.
WITH ev AS (SELECT DISTINCT id, created_at, text FROM raw_events),
t AS (SELECT id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
             unnest(regexp_extract_all(text, '(?:^|[^\p{L}\p{N}_&])#([\p{L}\p{N}_]+)', 1)) AS tag FROM ev)
SELECT day, lower(regexp_replace(replace(tag, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS tag, CAST(COUNT(DISTINCT id) AS BIGINT) AS events FROM t GROUP BY 1, 2
