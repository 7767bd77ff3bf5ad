WITH e AS (
  SELECT id, compound, label,
         CASE WHEN compound IS NULL THEN NULL WHEN compound >= 0.05 THEN 'positive'
              WHEN compound <= -0.05 THEN 'negative' ELSE 'neutral' END AS expected_label
  FROM sentiment)
SELECT * FROM e WHERE label IS DISTINCT FROM expected_label
