-- DuckDB's lower() misses two full lower-casing rules, so they are spelled out: 'İ' -> 'i' + U+0307, and a
-- word-final capital sigma -> 'ς'.
-- Character-trigram profiles: ln((count + 1) / (T + V)) in integer millionths, every label x gram.
WITH lab AS (SELECT lower(trim(lang, ' ')) AS lang, text FROM lang_samples),
cnt AS (SELECT lang, gram, COUNT(*) AS c FROM (SELECT lang, substring(p, i, 3) AS gram FROM (SELECT lang, p, unnest(range(1, length(p) - 1)) AS i FROM (SELECT lang, CASE WHEN trim(regexp_replace(lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[^\p{L}]+', ' ', 'g'), ' ') <> '' THEN ' ' || trim(regexp_replace(lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[^\p{L}]+', ' ', 'g'), ' ') || ' ' END AS p FROM lab WHERE lang IS NOT NULL AND lang <> '') WHERE p IS NOT NULL)) GROUP BY lang, gram),
tot AS (SELECT lang, SUM(c) AS t FROM cnt GROUP BY lang),
voc AS (SELECT DISTINCT gram FROM cnt),
vn AS (SELECT COUNT(*) AS v FROM voc),
grid AS (SELECT tot.lang, voc.gram, tot.t FROM tot CROSS JOIN voc),
prof AS (SELECT g.lang, g.gram, CAST(sign(x) * floor(abs(x) + 0.5) AS BIGINT) AS weight FROM (
           SELECT grid.lang, grid.gram, ln((COALESCE(cnt.c, 0) + 1) / CAST(grid.t + vn.v AS DOUBLE)) * 1e6 AS x
           FROM grid CROSS JOIN vn LEFT JOIN cnt ON cnt.lang = grid.lang AND cnt.gram = grid.gram) g)
SELECT lang, gram, weight FROM prof
