-- DuckDB's lower() misses two full lower-casing rules, so they are spelled out: 'İ' -> 'i' + U+0307,
-- and a word-final capital sigma -> 'ς'.
WITH norm AS (SELECT id, trim(regexp_replace(lower(regexp_replace(replace(regexp_replace(regexp_replace(COALESCE(text, ''), 'http[^\t-\r\x1c-\x1f\x{85}\p{Z}]+', '', 'g'), '[@#][\p{L}\p{N}_]+', '', 'g'), 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' ') AS text_clean FROM raw_events)
SELECT id, text_clean FROM norm WHERE length(text_clean) > 0
