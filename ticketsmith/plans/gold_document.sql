-- Gold row per Silver row: subject '. ' body, null parts skipped.
SELECT ticket_id, customer, category,
       concat_ws('. ', subject, body) AS document_text,
       created_at
FROM ticket_silver
