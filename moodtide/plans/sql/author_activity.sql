WITH ev AS (SELECT DISTINCT id, author, source, created_at FROM raw_events WHERE author IS NOT NULL)
SELECT author, CAST(COUNT(*) AS BIGINT) AS posts,
       CAST(COUNT(CASE WHEN source = 'hn' THEN 1 END) AS BIGINT) AS hn_posts, CAST(COUNT(CASE WHEN source = 'rss' THEN 1 END) AS BIGINT) AS rss_posts,
       MIN(created_at AT TIME ZONE 'UTC') AS first_post, MAX(created_at AT TIME ZONE 'UTC') AS last_post,
       CAST(COUNT(DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS active_days
FROM ev GROUP BY author
