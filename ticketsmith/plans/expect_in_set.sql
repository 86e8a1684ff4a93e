-- Silver rows whose non-null category is not one of the four classes.
WITH n AS (SELECT count(*) AS c FROM ticket_silver),
b AS (SELECT count(*) AS u FROM ticket_silver
      WHERE category IS NOT NULL AND category NOT IN ('account', 'billing', 'technical', 'other'))
SELECT 'in_set' AS expectation, 'category' AS column_name, n.c AS element_count,
       b.u AS unexpected_count, b.u = 0 AS success
FROM n, b
