"""Retrieval jobs over the ticket tables.

Each function takes (spark, tables_dir), reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame.  The corpus is Gold
built from the Silver table; passage vectors and question vectors are the
caller's embedding model output stored as tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_sentences as split_sentences_expr
from ..operators import answers as A
from ..operators import documents as D
from ..operators import fusion as U
from ..operators import inference as M
from ..operators import lexical as L
from ..operators import vectors as V
from ..sources.tables import read_table

CANDIDATES = 10
FINAL = 5

#: Adds ``rerank_score`` to candidates with ``question`` and ``text``: a cross-encoder or a judging model.
Reranker = Callable[[DataFrame], DataFrame]


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_silver")


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold documents with a ticket id, hash-partitioned by ticket id.

    Partitioning once by ticket id keeps every chunk of a document, and all
    per-passage aggregations downstream, inside one task.
    """
    return D.corpus_documents(_silver(spark, tables_dir))


def passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunked corpus with tokens, persisted for reuse within the job."""
    chunks = D.with_tokens(D.chunk_documents(corpus(spark, tables_dir)))
    return chunks.persist(StorageLevel.MEMORY_AND_DISK)


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "support_questions").select("query_id", "question")


def gold_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold row per Silver row, document text = subject '. ' body."""
    return D.gold_document(_silver(spark, tables_dir))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of every indexable Gold document."""
    docs = D.corpus_documents(_silver(spark, tables_dir))
    return docs.select("ticket_id", F.posexplode(split_sentences_expr("document_text")).alias("sentence_idx", "sentence")) \
               .select("ticket_id", F.col("sentence_idx").cast("int"), "sentence")


def chunk_text(spark: SparkSession, tables_dir: str, settings=((300, 1), (120, 0))) -> DataFrame:
    """Chunks of every Gold document under each (max_chars, overlap) setting."""
    docs = D.corpus_documents(_silver(spark, tables_dir))
    out = None
    for max_chars, overlap in settings:
        part = D.chunk_text(docs, max_chars, overlap).select(
            F.lit(max_chars).alias("max_chars"), F.lit(overlap).alias("overlap"),
            "ticket_id", F.col("chunk_idx").cast("int"), "text")
        out = part if out is None else out.unionByName(part)
    return out


def chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passage rows with stable chunk ids."""
    return D.chunk_documents(D.corpus_documents(_silver(spark, tables_dir)))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and token count per passage."""
    return D.with_tokens(chunk_documents(spark, tables_dir)).select("chunk_id", "tokens", "n_tokens")


def bm25_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term statistics of the passage corpus."""
    stats, _ = L.term_statistics(passages(spark, tables_dir))
    return stats


def bm25_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BM25 score of every (question, passage) pair sharing a term."""
    chunks = passages(spark, tables_dir)
    stats, totals = L.term_statistics(chunks)
    return L.bm25_hits(chunks, questions(spark, tables_dir), stats, totals).select("query_id", "chunk_id", "bm25_score")


def rank_per_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored pair ranked per question, ties by corpus order; no cut."""
    chunks = passages(spark, tables_dir)
    stats, totals = L.term_statistics(chunks)
    return L.rank_hits(chunks, questions(spark, tables_dir), stats, totals)


def _bm25_top(spark, tables_dir, k, chunks=None):
    chunks = chunks if chunks is not None else passages(spark, tables_dir)
    stats, totals = L.term_statistics(chunks)
    return L.bm25_top_k_blocked(chunks, questions(spark, tables_dir), stats, totals, k)


def bm25_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 passages per question by BM25, zero-score padding in corpus order."""
    return _bm25_top(spark, tables_dir, CANDIDATES).select(
        "query_id", "rank", "chunk_id", "ticket_id", "bm25_score")


def lexical_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best passages per question by BM25 alone, with passage text."""
    chunks = passages(spark, tables_dir)
    top = _bm25_top(spark, tables_dir, FINAL, chunks)
    with_text = U.attach_passages(top.select("query_id", "rank", "chunk_id", "ticket_id", "bm25_score"), chunks)
    return with_text.select("query_id", "rank", "chunk_id", "ticket_id", "bm25_score", "text")


def _vectors(spark, tables_dir):
    pv = read_table(spark, tables_dir, "passage_vectors")
    qv = read_table(spark, tables_dir, "question_vectors")
    return pv, qv


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top 10 passages per question by inner product."""
    pv, qv = _vectors(spark, tables_dir)
    return V.vector_search(pv, qv, CANDIDATES).select("query_id", "rank", "chunk_id", "ticket_id", "vector_score")


def _candidate_lists(spark, tables_dir, chunks):
    pv, qv = _vectors(spark, tables_dir)
    vec = V.vector_search(pv, qv, CANDIDATES)
    lex = _bm25_top(spark, tables_dir, CANDIDATES, chunks)
    return vec, lex


def union_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector list (list_idx 0) and BM25 list (list_idx 1) stacked per question."""
    vec, lex = _candidate_lists(spark, tables_dir, passages(spark, tables_dir))
    return U.union_candidates((vec, "vector_score"), (lex, "bm25_score")).select(
        "query_id", "list_idx", "rank", "chunk_id", "score")


def rank_fusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reciprocal rank fusion of the two lists, every fused chunk ranked."""
    vec, lex = _candidate_lists(spark, tables_dir, passages(spark, tables_dir))
    fused = U.rank_fusion(U.union_candidates((vec, "vector_score"), (lex, "bm25_score")))
    return fused.select("query_id", "fused_rank", "chunk_id", "rrf_score", "vector_score", "bm25_score")


def _hybrid(spark, tables_dir, chunks):
    vec, lex = _candidate_lists(spark, tables_dir, chunks)
    fused = U.rank_fusion(U.union_candidates((vec, "vector_score"), (lex, "bm25_score")), top=CANDIDATES)
    return fused.withColumnRenamed("fused_rank", "rank")


def hybrid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 fused passages per question."""
    return _hybrid(spark, tables_dir, passages(spark, tables_dir)).select(
        "query_id", "rank", "chunk_id", "ticket_id", "rrf_score", "vector_score", "bm25_score")


def _attached(spark, tables_dir, chunks):
    hits = _hybrid(spark, tables_dir, chunks).persist(StorageLevel.MEMORY_AND_DISK)
    return U.attach_passages(hits, chunks)


def attach_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid hits with ticket id and passage text."""
    return _attached(spark, tables_dir, passages(spark, tables_dir)).select(
        "query_id", "rank", "chunk_id", "ticket_id", "text")


def _with_questions(df, spark, tables_dir):
    return df.join(questions(spark, tables_dir), "query_id")


def token_overlap(candidates: DataFrame) -> DataFrame:
    """The reranker used without a model: token overlap of question and passage."""
    return candidates.withColumn("rerank_score", U.stand_in_relevance("question", "text"))


def _retrieved(spark, tables_dir, reranker: Reranker = token_overlap):
    cands = _with_questions(_attached(spark, tables_dir, passages(spark, tables_dir)).withColumnRenamed("rank", "fused_rank"),
                            spark, tables_dir)
    return U.rerank(reranker(cands), "rerank_score", FINAL)


def rerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best fused candidates per question by the stand-in relevance."""
    return _retrieved(spark, tables_dir).select("query_id", "rank", "chunk_id", "ticket_id", "rerank_score")


def retrieve_passages(spark: SparkSession, tables_dir: str, reranker: Reranker = token_overlap) -> DataFrame:
    """Hybrid top 10 reranked to the five best passages per question."""
    return _retrieved(spark, tables_dir, reranker).select(
        "query_id", "rank", "chunk_id", "ticket_id", "text", "vector_score", "bm25_score",
        "rrf_score", "rerank_score")


def context_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cited context text per question."""
    return A.context_block(_retrieved(spark, tables_dir), questions(spark, tables_dir))


def answer_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered sources and passages per question."""
    return A.answer_sources(_retrieved(spark, tables_dir), questions(spark, tables_dir))


def render_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer prompt per question."""
    qs = questions(spark, tables_dir)
    return A.render_prompt(A.context_block(_retrieved(spark, tables_dir), qs), qs)


def answer_questions(spark: SparkSession, tables_dir: str, generator_factory=M.ExtractiveGenerator,
                     max_tokens: int = 400, timeout_s: float = 60.0, reranker: Reranker = token_overlap) -> DataFrame:
    """Answer every question from its retrieved passages with a language model."""
    return answer_from(_retrieved(spark, tables_dir, reranker), questions(spark, tables_dir), generator_factory,
                       max_tokens, timeout_s)


def answer_from(retrieved: DataFrame, qs: DataFrame, generator_factory=M.ExtractiveGenerator,
                max_tokens: int = 400, timeout_s: float = 60.0) -> DataFrame:
    """Answer every question from passages that some search has retrieved for it."""
    per_q = A.passages_per_question(retrieved, qs).join(qs, "query_id")
    prepared = per_q.select(
        "query_id", "question", A.context_text(F.col("_ranked")).alias("context"),
        A.sources_of(F.col("_ranked")).alias("sources"),
        A.passages_used_of(F.col("_ranked")).alias("passages_used"))
    prompted = prepared.withColumn("_prompt", A.prompt_text(F.col("context"), F.col("question")))
    answered = M.generate(prompted, "_prompt", generator_factory, max_tokens, timeout_s)
    return answered.select("query_id", "question", "context", "sources", "passages_used", "answer")


def batch_generate(spark: SparkSession, tables_dir: str, generator_factory=M.ExtractiveGenerator,
                   max_tokens: int = 400, timeout_s: float = 60.0) -> DataFrame:
    """One completion per rendered prompt: (query_id, prompt, answer)."""
    prompts = render_prompt(spark, tables_dir)
    return M.generate(prompts, "prompt", generator_factory, max_tokens, timeout_s)


def pair_score(spark: SparkSession, tables_dir: str, scorer_factory=None) -> DataFrame:
    """Relevance score per (question, candidate passage) pair.

    Without a caller's cross-encoder the stand-in token overlap is used.
    """
    cands = _with_questions(_attached(spark, tables_dir, passages(spark, tables_dir)), spark, tables_dir)
    if scorer_factory is None:
        scored = cands.withColumn("score", M.stand_in_pair_score("question", "text"))
    else:
        scored = M.score_pairs_with_model(cands, "question", "text", scorer_factory)
    return scored.select("query_id", "chunk_id", "score")


def llm_judge_score(spark: SparkSession, tables_dir: str, generator_factory=M.OverlapJudge) -> DataFrame:
    """A judging model's 0-10 rating per candidate, used as rerank score."""
    cands = _with_questions(_attached(spark, tables_dir, passages(spark, tables_dir))
                            .withColumnRenamed("rank", "fused_rank"), spark, tables_dir)
    judged = M.judge_scores(cands, generator_factory)
    ranked = U.rerank(judged, "rerank_score", FINAL)
    return ranked.select("query_id", "rank", "chunk_id", "ticket_id", "reply", "rerank_score")


def embed_texts(spark: SparkSession, tables_dir: str, model_factory=None) -> DataFrame:
    """Unit vectors for every passage and non-null question.

    Without a caller's model the hashed bag-of-words stand-in is used.
    """
    chunks = (chunk_documents(spark, tables_dir).groupBy("chunk_id").agg(F.min("text").alias("text"))
              .select(F.lit("chunk").alias("kind"), F.col("chunk_id").alias("id"), "text"))
    qs = questions(spark, tables_dir).where(F.col("question").isNotNull()).select(
        F.lit("question").alias("kind"), F.col("query_id").cast("string").alias("id"), F.col("question").alias("text"))
    texts = chunks.unionByName(qs)
    if model_factory is None:
        return M.hashed_embedding(texts, "text").select("kind", "id", "embedding")
    return M.embed_with_model(texts, "text", model_factory).select("kind", "id", "embedding")


def approx_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top 10 passages per question with an IVF index over passage vectors."""
    from ..operators import ann

    pv, qv = _vectors(spark, tables_dir)
    return ann.approx_vector_search(pv, qv, CANDIDATES).select(
        "query_id", "rank", "chunk_id", "ticket_id", "vector_score")
