SELECT id, compound,
       CASE WHEN compound IS NULL THEN NULL WHEN compound >= 0.05 THEN 'positive'
            WHEN compound <= -0.05 THEN 'negative' ELSE 'neutral' END AS label
FROM sentiment
