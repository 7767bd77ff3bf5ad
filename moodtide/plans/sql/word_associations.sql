-- Log-likelihood ratio of neighbouring tokens over all messages; tokens as for term_frequency.
WITH t AS (SELECT list_filter(list_transform(string_split(text_clean, ' '), lambda w: CASE WHEN regexp_matches(w, '[\p{L}\p{N}]') THEN regexp_replace(w, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') ELSE w END), lambda w: length(w) >= 2) AS toks FROM messages),
p AS (SELECT unnest(list_zip(toks[:-2], toks[2:])) AS p FROM t WHERE len(toks) > 1),
c AS (SELECT p[1] AS first, p[2] AS second, COUNT(*) AS cnt FROM p GROUP BY ALL),
m AS (SELECT *, SUM(cnt) OVER (PARTITION BY first) AS r, SUM(cnt) OVER (PARTITION BY second) AS k, SUM(cnt) OVER () AS n FROM c),
cells AS (SELECT *, unnest([[cnt, r * k], [r - cnt, r * (n - k)], [k - cnt, (n - r) * k], [n - r - k + cnt, (n - r) * (n - k)]]::DOUBLE[][]) AS cell FROM m WHERE cnt >= 5),
s AS (SELECT first, second, cnt, CAST(r * k AS DOUBLE) / n AS expected,
             2 * SUM(CASE WHEN cell[1] > 0 THEN cell[1] * ln(cell[1] * n / cell[2]) ELSE 0 END) AS strength
      FROM cells GROUP BY ALL)
SELECT first, second, CAST(cnt AS BIGINT) AS cnt, expected, strength FROM s WHERE cnt > expected AND strength >= 10.83
