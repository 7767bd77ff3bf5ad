-- Runs of an author's posts at most 30 minutes apart, with at least 3 posts.
WITH ev AS (SELECT DISTINCT id, author, created_at AT TIME ZONE 'UTC' AS ts FROM raw_events WHERE author IS NOT NULL),
g AS (SELECT author, ts,
             CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY author ORDER BY ts)) <= 1800000000 THEN 0 ELSE 1 END AS brk
      FROM ev),
r AS (SELECT author, ts, SUM(brk) OVER (PARTITION BY author ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT author, MIN(ts) AS start, MAX(ts) AS finish, CAST(COUNT(*) AS BIGINT) AS posts
FROM r GROUP BY author, run HAVING COUNT(*) >= 3
