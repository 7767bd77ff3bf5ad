SELECT text_clean, CAST(COUNT(*) AS BIGINT) AS n_ids, MIN(id) AS first_id,
       CAST(COUNT(DISTINCT source) AS BIGINT) AS sources
FROM messages GROUP BY text_clean HAVING COUNT(*) >= 2
