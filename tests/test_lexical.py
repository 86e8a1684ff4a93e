import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketsmith.operators import documents as D
from ticketsmith.operators import lexical as L
from ticketsmith.plans import retrieval as R

CORPUS = ["the refund was late", "the refund refund failed", "the login failed", "reset the password", "app crash"]


def _small_corpus(spark):
    rows = [(f"c{i}", "T", i, t) for i, t in enumerate(CORPUS)]
    df = spark.createDataFrame(rows, "chunk_id string, ticket_id string, chunk_idx int, text string")
    return D.with_tokens(df)


def _stored_top_k(chunks, questions, stats, totals, k):
    """The search of stored postings."""
    numbered = chunks.withColumn("passage_no", F.monotonically_increasing_id())
    hits = L.stored_hits(L.postings(numbered, stats, totals), questions)
    return L.fill_to_k(hits, chunks, questions, totals.idf_floor < 0, k)


def _top3(spark, question, blocked=False):
    chunks = _small_corpus(spark)
    stats, totals = L.term_statistics(chunks)
    qs = spark.createDataFrame([(1, question)], "query_id long, question string")
    fn = L.bm25_top_k_blocked if blocked else _stored_top_k
    rows = fn(chunks, qs, stats, totals, 3).orderBy("rank").collect()
    return [(r.chunk_id, r.bm25_score) for r in rows]


@pytest.mark.parametrize("blocked", [False, True])
def test_bm25_cases(spark, blocked):
    assert _top3(spark, "refund", blocked) == [("c1", 0.444922), ("c0", 0.302447), ("c2", 0.0)]
    assert _top3(spark, "refund refund", blocked) == [("c1", 0.889844), ("c0", 0.604894), ("c2", 0.0)]
    assert _top3(spark, "the", blocked) == [("c2", 0.186871), ("c3", 0.186871), ("c0", 0.16325)]
    assert _top3(spark, "login failed", blocked) == [("c2", 1.476614), ("c1", 0.302447), ("c0", 0.0)]
    assert _top3(spark, "refund?", blocked) == [("c0", 0.0), ("c1", 0.0), ("c2", 0.0)]
    assert _top3(spark, None, blocked) == [("c0", 0.0), ("c1", 0.0), ("c2", 0.0)]


def test_statistics_match_brute_force(spark, small_tables):
    chunks = R.passages(spark, small_tables)
    stats, totals = L.term_statistics(chunks)
    pdf = chunks.select("tokens").toPandas()
    toks = [list(t) for t in pdf.tokens]
    assert totals.n_chunks == len(toks)
    df = {}
    for t in toks:
        for term in set(t):
            df[term] = df.get(term, 0) + 1
    got = {r.term: r.df for r in stats.select("term", "df").collect()}
    assert got == df


def test_best_of_a_block_follows_exact_scores():
    # Common terms, tied scores and a term of negative weight, over more passages than there are groups.
    rng = np.random.default_rng(3)
    n, shares = 5000, (0.6, 0.3, 0.02, 0.001, 0.5)
    table = np.stack([(rng.random(n) < share) * rng.integers(1, 5, n) / 3 for share in shares])
    table[4] *= -1
    terms, places = np.nonzero(table)
    weights = L._TermWeights(n, len(table), terms, places, table[terms, places])
    for asked in ([(0, 1.0)], [(0, 1.0), (1, 2.0), (2, 1.0)], [(3, 1.0)], [(4, 1.0)], [(1, 1.0), (4, 3.0)], []):
        exact = np.round(sum((table[t] * times for t, times in asked), np.zeros(n)), 6)
        want = np.lexsort((np.arange(n), -exact))[:10]
        got, scores = weights.best(asked, 10)
        assert got.tolist() == want.tolist() and scores.tolist() == exact[want].tolist()


def test_scored_pairs_are_not_shuffled(spark):
    chunks = _small_corpus(spark)
    stats, totals = L.term_statistics(chunks)
    qs = spark.createDataFrame([(1, "refund the"), (2, "app"), (3, None)], "query_id long, question string")
    hits = L.bm25_hits(chunks.union(chunks.limit(1)), qs, stats, totals)
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert plan.strip().startswith("FlatMapCoGroupsInArrow")
    assert sorted((r.query_id, r.chunk_id) for r in hits.collect()) == [(1, f"c{i}") for i in range(4)] + [(2, "c4")]


def test_stored_postings_give_the_best_hits_of_each_block(spark):
    chunks = _small_corpus(spark).withColumn("passage_no", F.monotonically_increasing_id())
    stats, totals = L.term_statistics(chunks)
    qs = spark.createDataFrame([(1, "refund the"), (2, "login login"), (3, None)], "query_id long, question string")
    stored = L.postings(chunks, stats, totals)
    rows = lambda hits: sorted(map(tuple, L.fill_to_k(hits, chunks, qs, False, 3).collect()))
    assert rows(L.stored_hits(stored, qs, 3, 5)) == rows(L.stored_hits(stored, qs))


def test_all_pairs_are_ranked_by_numbers_alone(spark):
    chunks = _small_corpus(spark)
    stats, totals = L.term_statistics(chunks)
    qs = spark.createDataFrame([(1, "the"), (2, "refund")], "query_id long, question string")
    ranked = L.rank_hits(chunks.union(chunks.limit(1)), qs, stats, totals)
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    pairs = next(line for line in plan.splitlines() if "FlatMapCoGroupsInArrow" in line)
    assert "place" in pairs and "ticket_id" not in pairs.split("[")[-1]
    assert [tuple(r)[:3] for r in ranked.orderBy("query_id", "rank").collect()] == [
        (1, 1, "c2"), (1, 2, "c3"), (1, 3, "c0"), (1, 4, "c1"), (2, 1, "c1"), (2, 2, "c0")]
