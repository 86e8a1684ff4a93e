-- Rows whose non-null ticket id occurs more than once in Silver.
WITH n AS (SELECT count(*) AS c FROM ticket_silver),
dup AS (SELECT coalesce(sum(k), 0) AS u FROM (
          SELECT count(*) AS k FROM ticket_silver WHERE ticket_id IS NOT NULL
          GROUP BY ticket_id HAVING count(*) > 1))
SELECT 'unique' AS expectation, 'ticket_id' AS column_name, n.c AS element_count,
       dup.u AS unexpected_count, dup.u = 0 AS success
FROM n, dup
