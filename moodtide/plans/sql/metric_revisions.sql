-- Each day's metrics from the scores stored up to each date.
WITH s AS (SELECT CAST(m.created_at AS DATE) AS day, CAST(s.scored_at AS DATE) AS known_on, s.compound, s.label
           FROM messages m JOIN sentiment s ON m.id = s.id),
d AS (SELECT DISTINCT day, known_on FROM s)
SELECT d.day, d.known_on, SUM(CAST(round(compound * 10000) AS BIGINT)) / (COUNT(compound) * 10000.0) AS avg_compound,
       CAST(COUNT(*) FILTER (WHERE label = 'positive') AS DOUBLE) / COUNT(*) AS pos_ratio, COUNT(*) AS volume
FROM d JOIN s ON s.day = d.day AND s.known_on <= d.known_on
GROUP BY d.day, d.known_on
