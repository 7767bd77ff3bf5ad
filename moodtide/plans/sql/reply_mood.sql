-- Each scored reply, its author's last scored message at an earlier instant, and the score of the post it answers.
WITH raw AS (SELECT DISTINCT id, source, meta FROM raw_events),
scored AS (SELECT m.id, m.author, m.created_at, s.compound FROM messages m JOIN sentiment s ON m.id = s.id WHERE s.compound IS NOT NULL),
replies AS (SELECT c.*, p.id AS parent FROM scored c JOIN raw r ON r.id = c.id AND r.source = 'hn'
            JOIN raw p ON p.id = 'hn_' || (r.meta ->> '$.parent_id')),
earlier AS (SELECT r.id, arg_min(o.id, {'t': -epoch_us(o.created_at), 'id': o.id}) AS prior_id
            FROM replies r JOIN scored o ON o.author = r.author AND o.created_at < r.created_at GROUP BY r.id)
SELECT r.id, r.compound, e.prior_id, r.compound - o.compound AS change, p.compound AS parent_compound
FROM replies r LEFT JOIN earlier e ON e.id = r.id LEFT JOIN scored o ON o.id = e.prior_id LEFT JOIN scored p ON p.id = r.parent
