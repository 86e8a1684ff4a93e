"""Candidate lists, reciprocal rank fusion, passage text and reranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import jaccard, tokenize
from .ranking import rank_within

RRF_K = 60


def union_candidates(*lists: tuple[DataFrame, str]) -> DataFrame:
    """Bag union of ranked lists, tagged with their list index.

    Each argument is (hits, score column); hits have query_id, rank, chunk_id,
    ticket_id.  Output: query_id, list_idx, rank, chunk_id, ticket_id, score.
    """
    out = None
    for idx, (hits, score_col) in enumerate(lists):
        part = hits.select("query_id", F.lit(idx).alias("list_idx"), F.col("rank").cast("int").alias("rank"),
                           "chunk_id", "ticket_id", F.col(score_col).cast("double").alias("score"))
        out = part if out is None else out.unionByName(part)
    return out


def rank_fusion(candidates: DataFrame, k: int = RRF_K, score_names: tuple = ("vector_score", "bm25_score"),
                top: int | None = None) -> DataFrame:
    """Reciprocal rank fusion: each appearance adds 1 / (k + rank).

    Equal fused scores keep first-seen order (earlier list first, then rank).
    Each list's own score is kept in its named column, null when the list lacks
    the chunk.  Output: query_id, fused_rank, chunk_id, ticket_id, rrf_score, *score_names.
    """
    first_seen = F.min(F.struct("list_idx", "rank"))
    per_list = [F.max(F.when(F.col("list_idx") == i, F.col("score"))).alias(name)
                for i, name in enumerate(score_names)]
    fused = (candidates.groupBy("query_id", "chunk_id")
                       .agg(F.sum(F.lit(1.0) / (F.lit(k) + F.col("rank"))).alias("rrf_score"),
                            first_seen.alias("_first"), F.first("ticket_id", ignorenulls=True).alias("ticket_id"),
                            *per_list))
    order = [F.col("rrf_score").desc(), F.col("_first.list_idx").asc(), F.col("_first.rank").asc()]
    ranked = rank_within(fused, "query_id", order, top, rank_col="fused_rank")
    return ranked.select("query_id", "fused_rank", "chunk_id", "ticket_id", "rrf_score", *score_names)


def attach_passages(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add passage text (and ticket id where the hit lacks it) after the cut.

    Rows of ``hits`` stay as they are, also where several passages share an id:
    the text is then the smallest of theirs.  Passages are first reduced to
    those that were hit, so only these are shuffled if Spark finds the list of
    ids small enough to send to every task.
    """
    wanted = hits.select("chunk_id").distinct()
    found = F.min(F.struct("text", "ticket_id"))
    texts = (chunks.join(wanted, "chunk_id", "left_semi").groupBy("chunk_id").agg(found.alias("_found")))
    joined = hits.join(texts, "chunk_id", "left").withColumn("text", F.col("_found.text"))
    return joined.withColumn("ticket_id", F.coalesce("ticket_id", "_found.ticket_id")).drop("_found")


def stand_in_relevance(question_col: str = "question", text_col: str = "text"):
    """Token-set Jaccard of question and passage, rounded; 0 for a null passage."""
    score = jaccard(tokenize(question_col), tokenize(text_col))
    return F.round(F.when(F.col(text_col).isNull(), F.lit(0.0)).otherwise(score), 6)


def rerank(candidates: DataFrame, score_col: str = "rerank_score", top: int = 5,
           tie_col: str = "fused_rank") -> DataFrame:
    """Re-sort each question's candidates by ``score_col``; ties keep fused order; keep ``top``."""
    order = [F.col(score_col).desc(), F.col(tie_col).asc()]
    return rank_within(candidates, "query_id", order, top)
