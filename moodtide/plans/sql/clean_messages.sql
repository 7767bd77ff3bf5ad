-- DuckDB's lower() misses two full lower-casing rules, so they are spelled out: 'İ' -> 'i' + U+0307,
-- and a word-final capital sigma -> 'ς'.
WITH pend AS (SELECT DISTINCT r.id, r.text, r.source, r.created_at, r.author FROM raw_events r
         WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.id = r.id)),
norm AS (SELECT id, source, created_at, author, trim(regexp_replace(lower(regexp_replace(replace(regexp_replace(regexp_replace(COALESCE(text, ''), 'http[^\t-\r\x1c-\x1f\x{85}\p{Z}]+', '', 'g'), '[@#][\p{L}\p{N}_]+', '', 'g'), 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' ') AS text_clean FROM pend),
lab AS (SELECT lower(trim(lang, ' ')) AS lang, text FROM lang_samples),
cnt AS (SELECT lang, gram, COUNT(*) AS c FROM (SELECT lang, substring(p, i, 3) AS gram FROM (SELECT lang, p, unnest(range(1, length(p) - 1)) AS i FROM (SELECT lang, CASE WHEN trim(regexp_replace(lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[^\p{L}]+', ' ', 'g'), ' ') <> '' THEN ' ' || trim(regexp_replace(lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[^\p{L}]+', ' ', 'g'), ' ') || ' ' END AS p FROM lab WHERE lang IS NOT NULL AND lang <> '') WHERE p IS NOT NULL)) GROUP BY lang, gram),
tot AS (SELECT lang, SUM(c) AS t FROM cnt GROUP BY lang),
voc AS (SELECT DISTINCT gram FROM cnt),
vn AS (SELECT COUNT(*) AS v FROM voc),
grid AS (SELECT tot.lang, voc.gram, tot.t FROM tot CROSS JOIN voc),
prof AS (SELECT g.lang, g.gram, CAST(sign(x) * floor(abs(x) + 0.5) AS BIGINT) AS weight FROM (
           SELECT grid.lang, grid.gram, ln((COALESCE(cnt.c, 0) + 1) / CAST(grid.t + vn.v AS DOUBLE)) * 1e6 AS x
           FROM grid CROSS JOIN vn LEFT JOIN cnt ON cnt.lang = grid.lang AND cnt.gram = grid.gram) g),
tg AS (SELECT id, substring(p, i, 3) AS gram FROM (SELECT id, p, unnest(range(1, length(p) - 1)) AS i FROM (SELECT id, CASE WHEN trim(regexp_replace(lower(regexp_replace(replace(tc, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[^\p{L}]+', ' ', 'g'), ' ') <> '' THEN ' ' || trim(regexp_replace(lower(regexp_replace(replace(tc, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[^\p{L}]+', ' ', 'g'), ' ') || ' ' END AS p FROM (SELECT id, substring(text_clean, 1, 1000) AS tc FROM norm WHERE text_clean <> '')) WHERE p IS NOT NULL)),
sc AS (SELECT tg.id, prof.lang, SUM(prof.weight) AS score FROM tg JOIN prof ON prof.gram = tg.gram GROUP BY 1, 2),
det AS (SELECT id, lang FROM sc QUALIFY row_number() OVER (PARTITION BY id ORDER BY score DESC, lang) = 1)
SELECT norm.id, norm.created_at AT TIME ZONE 'UTC' AS created_at, norm.author, norm.text_clean, det.lang, norm.source
FROM norm LEFT JOIN det ON det.id = norm.id WHERE (CASE WHEN norm.text_clean = '' THEN 'empty' WHEN det.lang IS NOT NULL AND det.lang <> 'en' THEN 'language' END) IS NULL
