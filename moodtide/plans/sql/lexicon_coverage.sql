WITH t AS (SELECT id, source, list_filter(list_transform(string_split(text_clean, ' '), lambda w: CASE WHEN regexp_matches(w, '[\p{L}\p{N}]') THEN regexp_replace(w, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') ELSE w END), lambda w: length(w) >= 2) AS toks FROM messages),
e AS (SELECT id, unnest(toks) AS token FROM t),
covered AS (SELECT DISTINCT e.id FROM e JOIN lexicon l ON l.token = e.token)
SELECT t.source, CAST(COUNT(*) AS BIGINT) AS messages, CAST(COUNT(c.id) AS BIGINT) AS covered,
       CAST(COUNT(c.id) AS DOUBLE) / COUNT(*) AS share
FROM t LEFT JOIN covered c ON c.id = t.id
GROUP BY t.source
