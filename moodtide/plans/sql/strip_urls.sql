SELECT id, regexp_replace(COALESCE(text, ''), 'http[^\t-\r\x1c-\x1f\x{85}\p{Z}]+', '', 'g') AS text FROM raw_events
