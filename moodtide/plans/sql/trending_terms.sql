-- Tokens rising most in the seven days before 2024-02-20 against the seven days before that.
WITH t AS (SELECT created_at, list_filter(list_transform(string_split(text_clean, ' '), lambda w: CASE WHEN regexp_matches(w, '[\p{L}\p{N}]') THEN regexp_replace(w, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') ELSE w END), lambda w: length(w) >= 2) AS toks
           FROM messages
           WHERE created_at >= TIMESTAMP '2024-02-20 00:00:00' - INTERVAL 14 DAY AND created_at < TIMESTAMP '2024-02-20 00:00:00'),
e AS (SELECT created_at, unnest(toks) AS token FROM t),
c AS (SELECT token,
             COUNT(*) FILTER (WHERE created_at >= TIMESTAMP '2024-02-20 00:00:00' - INTERVAL 7 DAY) AS recent,
             COUNT(*) FILTER (WHERE created_at < TIMESTAMP '2024-02-20 00:00:00' - INTERVAL 7 DAY) AS prior
      FROM e GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY (recent + 1.0) / (prior + 1.0) DESC, token) AS INTEGER) AS rank, token,
       CAST(recent AS BIGINT) AS recent, CAST(prior AS BIGINT) AS prior, (recent + 1.0) / (prior + 1.0) AS lift
FROM c
WHERE recent >= 5
QUALIFY rank <= 20
