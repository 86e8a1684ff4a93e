-- Null ticket ids and null bodies in Silver.
WITH n AS (SELECT count(*) AS c FROM ticket_silver)
SELECT 'not_null' AS expectation, 'ticket_id' AS column_name, n.c AS element_count,
       (SELECT count(*) FROM ticket_silver WHERE ticket_id IS NULL) AS unexpected_count,
       (SELECT count(*) FROM ticket_silver WHERE ticket_id IS NULL) = 0 AS success FROM n
UNION ALL
SELECT 'not_null', 'body', n.c, (SELECT count(*) FROM ticket_silver WHERE body IS NULL),
       (SELECT count(*) FROM ticket_silver WHERE body IS NULL) = 0 FROM n
