-- Tokens: split on spaces, strip non-alphanumerics from the ends of tokens that have one, keep length >= 2.
WITH t AS (SELECT id, list_filter(list_transform(string_split(text_clean, ' '), lambda w: CASE WHEN regexp_matches(w, '[\p{L}\p{N}]') THEN regexp_replace(w, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') ELSE w END), lambda w: length(w) >= 2) AS toks FROM messages),
e AS (SELECT id, unnest(toks) AS token FROM t),
c AS (SELECT token, COUNT(*) AS cnt, COUNT(DISTINCT id) AS docs FROM e GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, token) AS INTEGER) AS rank, token,
       CAST(cnt AS BIGINT) AS cnt, CAST(docs AS BIGINT) AS docs
FROM c
QUALIFY rank <= 100
