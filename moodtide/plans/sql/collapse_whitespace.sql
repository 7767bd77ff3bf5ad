SELECT id, trim(regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' ') AS text FROM raw_events
