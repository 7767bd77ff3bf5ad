SELECT id, regexp_replace(text, '[@#][\p{L}\p{N}_]+', '', 'g') AS text FROM raw_events
