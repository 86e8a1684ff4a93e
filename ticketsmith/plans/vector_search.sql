-- Exact top 10 passages per question by inner product, ties by (ticket_id, chunk_idx).
WITH scored AS (
  SELECT q.query_id, p.chunk_id, p.ticket_id, p.chunk_idx,
         round(list_inner_product(q.embedding::DOUBLE[], p.embedding::DOUBLE[]), 6) AS vector_score
  FROM question_vectors q JOIN passage_vectors p ON len(q.embedding) = len(p.embedding)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id
                               ORDER BY vector_score DESC, ticket_id, chunk_idx, chunk_id) AS rank
  FROM scored)
SELECT query_id, rank::INTEGER AS rank, chunk_id, ticket_id, vector_score
FROM ranked WHERE rank <= 10
