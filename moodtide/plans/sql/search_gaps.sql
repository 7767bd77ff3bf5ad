-- Periods between neighbouring good pages over a day apart that the later page does not reach back to.
WITH good AS (SELECT DISTINCT date_trunc('second', fetched_at) AS t FROM search_pages
              WHERE status = 200 AND json_valid(body) AND json_type(body, '$.hits') = 'ARRAY'),
gaps AS (SELECT lag(t) OVER (ORDER BY t) AS start, t - INTERVAL 24 HOUR AS finish FROM good QUALIFY start < finish)
SELECT start, finish, (SELECT COUNT(DISTINCT id) FROM raw_events WHERE source = 'hn' AND created_at > start AND created_at <= finish) AS stored
FROM gaps
