SELECT TIMESTAMP '2024-03-01 00:00:00' AS now_utc, CAST(COUNT(*) AS BIGINT) AS total_msgs,
       COALESCE(MAX(created_at AT TIME ZONE 'UTC'), TIMESTAMP '2024-03-01 00:00:00') AS last_msg_ts
FROM messages
