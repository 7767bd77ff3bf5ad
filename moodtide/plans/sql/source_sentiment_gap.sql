-- Per day: search ('hn') minus feed ('rss') mean compound, Welch t and |t| >= 1.96.
WITH j AS (SELECT CAST(m.created_at AT TIME ZONE 'UTC' AS DATE) AS day, m.source, s.compound
           FROM messages m JOIN sentiment s ON m.id = s.id),
g AS (SELECT day,
             COUNT(compound) FILTER (WHERE source = 'hn') AS n_search,
             CAST(SUM(CAST(ROUND(compound * 10000) AS BIGINT)) FILTER (WHERE source = 'hn') AS DOUBLE)
               / (COUNT(compound) FILTER (WHERE source = 'hn') * 10000) AS avg_search,
             var_samp(compound) FILTER (WHERE source = 'hn') AS vs,
             COUNT(compound) FILTER (WHERE source = 'rss') AS n_feed,
             CAST(SUM(CAST(ROUND(compound * 10000) AS BIGINT)) FILTER (WHERE source = 'rss') AS DOUBLE)
               / (COUNT(compound) FILTER (WHERE source = 'rss') * 10000) AS avg_feed,
             var_samp(compound) FILTER (WHERE source = 'rss') AS vf
      FROM j GROUP BY day),
t AS (SELECT *, avg_search - avg_feed AS gap,
             CASE WHEN n_search >= 2 AND n_feed >= 2 AND sqrt(vs / n_search + vf / n_feed) > 0
                  THEN (avg_search - avg_feed) / sqrt(vs / n_search + vf / n_feed) END AS t
      FROM g)
SELECT day, CAST(n_search AS BIGINT) AS n_search, avg_search, CAST(n_feed AS BIGINT) AS n_feed, avg_feed, gap, t,
       coalesce(abs(t) >= 1.96, false) AS significant
FROM t
