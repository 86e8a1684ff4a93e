from ticketsmith.operators import answers as A
from ticketsmith.operators import fusion as U
from ticketsmith.operators import messages as MS


def test_rank_fusion_ties_keep_first_seen(spark):
    vec = spark.createDataFrame([(1, r, c, "T", 1.0) for r, c in [(1, "a"), (2, "b"), (3, "c")]],
                                "query_id long, rank int, chunk_id string, ticket_id string, vector_score double")
    lex = spark.createDataFrame([(1, r, c, "T", 2.0) for r, c in [(1, "c"), (2, "d"), (3, "a")]],
                                "query_id long, rank int, chunk_id string, ticket_id string, bm25_score double")
    fused = U.rank_fusion(U.union_candidates((vec, "vector_score"), (lex, "bm25_score"))).orderBy("fused_rank")
    got = [(r.chunk_id, round(r.rrf_score, 6), r.vector_score, r.bm25_score) for r in fused.collect()]
    assert got == [("a", 0.032266, 1.0, 2.0), ("c", 0.032266, 1.0, 2.0), ("b", 0.016129, 1.0, None),
                   ("d", 0.016129, None, 2.0)]


def test_context_and_sources(spark):
    passages = spark.createDataFrame(
        [(1, 1, "c1", "T-2", "x", 0.5), (1, 2, "c2", "T-1", "y", 0.4), (1, 3, "c3", "T-2", None, 0.1)],
        "query_id long, rank int, chunk_id string, ticket_id string, text string, rerank_score double")
    qs = spark.createDataFrame([(1, "q"), (2, None)], "query_id long, question string")
    ctx = {r.query_id: r.context for r in A.context_block(passages, qs).collect()}
    assert ctx == {1: "[T-2] x\n\n[T-1] y\n\n[T-2] ", 2: ""}
    src = {r.query_id: (r.sources, len(r.passages_used)) for r in A.answer_sources(passages, qs).collect()}
    assert src == {1: (["T-2", "T-1", "T-2"], 3), 2: ([], 0)}
    prompts = {r.query_id: r.prompt for r in A.render_prompt(A.context_block(passages, qs), qs).collect()}
    assert prompts[2] == A.DEFAULT_INSTRUCTIONS + "\n\nContext:\n\n\nQuestion: \nAnswer:"


def test_late_flags_with_small_segments(spark):
    ts = ["2026-01-01 00:00:05", "2026-01-01 00:00:01", "2026-01-01 00:00:09", "2026-01-01 00:00:07",
          "2026-01-01 00:00:08"]
    df = spark.createDataFrame([("k", 0, i, t) for i, t in enumerate(ts)],
                               "key string, partition int, offset long, timestamp string") \
        .selectExpr("key", "partition", "offset", "cast(timestamp as timestamp) timestamp")
    for seg in (1, 2, 100):
        got = [r.late for r in MS.late_flags(df, segment=seg).orderBy("offset").collect()]
        assert got == [False, True, False, True, True]
