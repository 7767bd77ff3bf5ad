-- DuckDB's lower() misses two full lower-casing rules, so they are spelled out: 'İ' -> 'i' + U+0307,
-- and a word-final capital sigma -> 'ς'.
SELECT id, lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS text FROM raw_events
