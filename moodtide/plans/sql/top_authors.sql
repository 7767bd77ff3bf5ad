WITH per AS (
  SELECT m.author, COUNT(*) AS messages, COUNT(s.id) AS scored,
         CAST(SUM(CAST(ROUND(s.compound * 10000) AS BIGINT)) AS DOUBLE) / (COUNT(s.compound) * 10000) AS avg_compound
  FROM messages m LEFT JOIN sentiment s ON m.id = s.id
  WHERE m.author IS NOT NULL
  GROUP BY m.author)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, author) AS INTEGER) AS rank, author,
       CAST(messages AS BIGINT) AS messages, CAST(scored AS BIGINT) AS scored, avg_compound
FROM per
QUALIFY rank <= 20
