-- Rebuild from the raw layer alone: clean every raw event, score every message, roll up by day.
-- DuckDB's lower() misses two full lower-casing rules, so they are spelled out (see clean_messages).
WITH pend AS (SELECT DISTINCT r.id, r.text, r.source, r.created_at, r.author FROM raw_events r
         WHERE TRUE),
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
det AS (SELECT id, lang FROM sc QUALIFY row_number() OVER (PARTITION BY id ORDER BY score DESC, lang) = 1),
cleaned AS (SELECT norm.id, norm.created_at, norm.author, norm.text_clean, det.lang, norm.source
FROM norm LEFT JOIN det ON det.id = norm.id WHERE (CASE WHEN norm.text_clean = '' THEN 'empty' WHEN det.lang IS NOT NULL AND det.lang <> 'en' THEN 'language' END) IS NULL),
t AS (SELECT id, text_clean, list_filter(list_transform(string_split(text_clean, ' '), lambda w: CASE WHEN regexp_matches(w, '[\p{L}\p{N}]') AND NOT list_contains(known, w) THEN regexp_replace(w, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') ELSE w END), lambda w: length(w) >= 2) AS toks FROM cleaned, (SELECT list(token) AS known FROM lexicon) AS lex),
e AS (SELECT id, toks, list_position(toks, 'but') AS but_at, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS i FROM t),
v AS (SELECT e.id, e.i, COALESCE(e.but_at, 0) AS but_at, l.valence AS v0,
             CASE WHEN e.i > 1 THEN e.toks[e.i - 1] END AS p1,
             CASE WHEN e.i > 2 THEN e.toks[e.i - 2] END AS p2,
             CASE WHEN e.i > 3 THEN e.toks[e.i - 3] END AS p3
      FROM e JOIN lexicon l ON l.token = e.tok),
k AS (SELECT v.*, CASE WHEN p1 IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM lexicon x WHERE x.token = p1) THEN 'lexicon' ELSE (SELECT y.kind FROM modifiers y WHERE y.token = p1) END AS k1, CASE WHEN p2 IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM lexicon x WHERE x.token = p2) THEN 'lexicon' ELSE (SELECT y.kind FROM modifiers y WHERE y.token = p2) END AS k2, CASE WHEN p3 IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM lexicon x WHERE x.token = p3) THEN 'lexicon' ELSE (SELECT y.kind FROM modifiers y WHERE y.token = p3) END AS k3 FROM v),
v1 AS (SELECT *, CASE WHEN p1 IS NULL OR k1 = 'lexicon' THEN v0 ELSE (v0 + sign(v0) * CASE k1 WHEN 'booster' THEN CAST(0.293 AS DOUBLE) * CAST(1.0 AS DOUBLE) WHEN 'dampener' THEN -(CAST(0.293 AS DOUBLE) * CAST(1.0 AS DOUBLE)) ELSE CAST(0 AS DOUBLE) END) * CASE WHEN k1 = 'negator' OR contains(p1, 'n''t') THEN CAST(-0.74 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END END AS w1 FROM k),
v2 AS (SELECT *, CASE WHEN p2 IS NULL OR k2 = 'lexicon' THEN w1 ELSE (w1 + sign(w1) * CASE k2 WHEN 'booster' THEN CAST(0.293 AS DOUBLE) * CAST(0.95 AS DOUBLE) WHEN 'dampener' THEN -(CAST(0.293 AS DOUBLE) * CAST(0.95 AS DOUBLE)) ELSE CAST(0 AS DOUBLE) END) * CASE WHEN k2 = 'negator' OR contains(p2, 'n''t') THEN CAST(-0.74 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END END AS w2 FROM v1),
v3 AS (SELECT *, CASE WHEN p3 IS NULL OR k3 = 'lexicon' THEN w2 ELSE (w2 + sign(w2) * CASE k3 WHEN 'booster' THEN CAST(0.293 AS DOUBLE) * CAST(0.9 AS DOUBLE) WHEN 'dampener' THEN -(CAST(0.293 AS DOUBLE) * CAST(0.9 AS DOUBLE)) ELSE CAST(0 AS DOUBLE) END) * CASE WHEN k3 = 'negator' OR contains(p3, 'n''t') THEN CAST(-0.74 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END END AS w3 FROM v2),
s AS (SELECT id, CAST(SUM(CAST(w3 * CASE WHEN but_at = 0 THEN 1.0 WHEN i < but_at THEN 0.5 WHEN i > but_at THEN 1.5 ELSE 1.0 END AS DECIMAL(28,12))) AS DOUBLE) AS s
      FROM v3 GROUP BY id),
q AS (SELECT t.id, COALESCE(s.s, 0) AS s,
             length(t.text_clean) - length(replace(t.text_clean, '!', '')) AS bangs,
             length(t.text_clean) - length(replace(t.text_clean, '?', '')) AS qm
      FROM t LEFT JOIN s ON s.id = t.id),
p AS (SELECT id, CASE WHEN s > 0 THEN s + emph WHEN s < 0 THEN s - emph ELSE s END AS s2 FROM (
        SELECT id, s, least(bangs, 4) * CAST(0.292 AS DOUBLE)
               + CASE WHEN qm > 3 THEN CAST(0.96 AS DOUBLE) WHEN qm > 1 THEN qm * CAST(0.18 AS DOUBLE) ELSE 0 END AS emph FROM q)),
scores AS (SELECT id, sign(s2 / sqrt(s2 * s2 + 15)) * floor(abs(s2 / sqrt(s2 * s2 + 15)) * 10000 + 0.5) / 10000 AS compound FROM p)
SELECT CAST(c.created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(SUM(CAST(ROUND(s.compound * 10000) AS BIGINT)) AS DOUBLE) / (COUNT(s.compound) * 10000) AS avg_compound,
       CAST(COUNT(CASE WHEN s.compound >= 0.05 THEN 1 END) AS DOUBLE) / COUNT(*) AS pos_ratio,
       CAST(COUNT(*) AS BIGINT) AS volume
FROM cleaned c JOIN scores s ON s.id = c.id
GROUP BY 1
