-- Follow parents with a recursive query; a chain that comes back to an id on it gets NULLs.
WITH RECURSIVE ev AS (SELECT DISTINCT id, meta FROM raw_events WHERE source = 'hn'),
edges AS (
  SELECT e.id, p.id AS parent FROM ev e
  LEFT JOIN ev p ON p.id = 'hn_' || json_extract_string(e.meta, '$.parent_id')),
walk(id, cur, steps, path) AS (
  SELECT id, id, 0, [id] FROM edges
  UNION ALL
  SELECT w.id, e.parent, w.steps + 1, list_append(w.path, e.parent)
  FROM walk w JOIN edges e ON e.id = w.cur
  WHERE e.parent IS NOT NULL AND NOT list_contains(w.path, e.parent)),
ends AS (
  SELECT w.id, w.cur, w.steps, e.parent AS next FROM walk w JOIN edges e ON e.id = w.cur
  QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY w.steps DESC) = 1)
SELECT id, CASE WHEN next IS NULL THEN CAST(steps AS INTEGER) END AS depth,
       CASE WHEN next IS NULL THEN cur END AS root_id
FROM ends
