-- Messages of one partition delivered more than once with equal key and value.
SELECT "partition", min("offset") AS first_offset, "key", count(*) AS copies,
       max("offset") AS last_offset, length("value") AS value_chars
FROM ticket_messages
GROUP BY "partition", "key", "value"
HAVING count(*) >= 2
