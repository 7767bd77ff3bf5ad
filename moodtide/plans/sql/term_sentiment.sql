WITH t AS (SELECT m.id, s.compound, s.label, list_distinct(list_filter(list_transform(string_split(text_clean, ' '), lambda w: CASE WHEN regexp_matches(w, '[\p{L}\p{N}]') THEN regexp_replace(w, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') ELSE w END), lambda w: length(w) >= 2)) AS toks
           FROM messages m JOIN sentiment s ON m.id = s.id),
e AS (SELECT id, compound, label, unnest(toks) AS token FROM t)
SELECT token, CAST(COUNT(*) AS BIGINT) AS docs,
       CAST(SUM(CAST(ROUND(compound * 10000) AS BIGINT)) AS DOUBLE) / (COUNT(compound) * 10000) AS avg_compound,
       CAST(COUNT(CASE WHEN label = 'positive' THEN 1 END) AS DOUBLE) / COUNT(*) AS pos_ratio,
       CAST(COUNT(CASE WHEN label = 'negative' THEN 1 END) AS DOUBLE) / COUNT(*) AS neg_ratio
FROM e GROUP BY token HAVING COUNT(*) >= 50
