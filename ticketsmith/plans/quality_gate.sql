-- Four expectations on Silver: not-null id, unique id, not-null body, category in the four classes.
WITH t AS (SELECT * FROM ticket_silver),
n AS (SELECT count(*) AS c FROM t),
dup AS (SELECT coalesce(sum(k), 0) AS u FROM (
          SELECT count(*) AS k FROM t WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1))
SELECT 'not_null' AS expectation, 'ticket_id' AS column_name, n.c AS element_count,
       (SELECT count(*) FROM t WHERE ticket_id IS NULL) AS unexpected_count,
       (SELECT count(*) FROM t WHERE ticket_id IS NULL) = 0 AS success FROM n
UNION ALL
SELECT 'unique', 'ticket_id', n.c, dup.u, dup.u = 0 FROM n, dup
UNION ALL
SELECT 'not_null', 'body', n.c, (SELECT count(*) FROM t WHERE body IS NULL),
       (SELECT count(*) FROM t WHERE body IS NULL) = 0 FROM n
UNION ALL
SELECT 'in_set', 'category', n.c,
       (SELECT count(*) FROM t WHERE category IS NOT NULL
          AND category NOT IN ('account', 'billing', 'technical', 'other')),
       (SELECT count(*) FROM t WHERE category IS NOT NULL
          AND category NOT IN ('account', 'billing', 'technical', 'other')) = 0 FROM n
