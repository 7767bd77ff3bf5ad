-- The lexicon-and-rules score, written independently of the Spark version.
WITH t AS (SELECT id, text_clean, list_filter(list_transform(string_split(text_clean, ' '), lambda w: CASE WHEN regexp_matches(w, '[\p{L}\p{N}]') AND NOT list_contains(known, w) THEN regexp_replace(w, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') ELSE w END), lambda w: length(w) >= 2) AS toks FROM messages, (SELECT list(token) AS known FROM lexicon) AS lex),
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
scores AS (SELECT id, sign(s2 / sqrt(s2 * s2 + 15)) * floor(abs(s2 / sqrt(s2 * s2 + 15)) * 10000 + 0.5) / 10000 AS compound FROM p),
fresh AS (SELECT c.id, CASE WHEN c.compound >= 0.05 THEN 'positive' WHEN c.compound <= -0.05 THEN 'negative' ELSE 'neutral' END AS new_label FROM scores c)
SELECT x.label AS old_label, f.new_label, CAST(COUNT(*) AS BIGINT) AS cnt
FROM sentiment x JOIN fresh f ON f.id = x.id
GROUP BY 1, 2
