"""Exact inner-product top-k search of question vectors against passage vectors.

Questions and passages are dealt into blocks of bounded size, and each block of
questions meets each block of passages in one matrix product.  Such a cell
returns at most k passages per question, and the final per-question ranking
shuffles only those.  Passages of a cell are sorted by (ticket_id, chunk_idx),
so ties resolve in corpus order; the final ranking applies the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import meet_in_blocks, true_places
from .ranking import corpus_order, rank_within

QUESTIONS_PER_BLOCK = 65_536
PASSAGES_PER_BLOCK = 131_072
# Questions and passages whose products are one numpy step.
_QUESTIONS_PER_STEP, _PASSAGES_PER_STEP = 128, 8_192
_GROUPS = 64

HIT_SCHEMA = "query_id bigint, chunk_id string, ticket_id string, chunk_idx int, vector_score double"
_NO_HITS = pa.table({"query_id": pa.array([], pa.int64()), "chunk_id": pa.array([], pa.string()), "ticket_id": pa.array([], pa.string()),
                     "chunk_idx": pa.array([], pa.int32()), "vector_score": pa.array([], pa.float64())})


def _vectors(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row lengths, flat float64 values) of a list<float> Arrow column."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    lengths = arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return lengths, flat


def _merge_top_k(best_s, best_p, scores, first_pos, k):
    """Merge a new score block into running top-k arrays.

    Columns of (best, block) are in ascending corpus position, so taking tied
    scores in column order keeps corpus order among ties.
    """
    q, n = scores.shape
    cand_s = np.concatenate([best_s, scores], axis=1)
    cand_p = np.concatenate([best_p, np.broadcast_to(first_pos + np.arange(n), (q, n))], axis=1)
    m = cand_s.shape[1]
    kth = np.partition(cand_s, m - k, axis=1)[:, m - k]
    above = cand_s > kth[:, None]
    tied = cand_s == kth[:, None]
    need = k - above.sum(axis=1)
    keep = above | (tied & (np.cumsum(tied, axis=1) <= need[:, None]))
    cols = np.nonzero(keep)[1].reshape(q, k)
    return np.take_along_axis(cand_s, cols, 1), np.take_along_axis(cand_p, cols, 1)


def _first_k(asked: np.ndarray, places: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best places of each question, ties by place; sorted by question."""
    order = np.lexsort((places, -scores, asked))
    ranked = asked[order]
    order = order[np.arange(len(ranked)) - np.searchsorted(ranked, ranked) < k]
    return asked[order], places[order], scores[order]


def _search_vectors(questions: np.ndarray, passages: np.ndarray, near_p: np.ndarray, longest: float,
                    k: int) -> tuple[np.ndarray, ...]:
    """(question, passage, score) of the k best passages of each question, ties by place.

    Products with ``near_p``, the passages in single precision, find those that can be among the best; double
    precision ranks them.  ``longest`` is the length of the longest passage vector.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        near_q = questions.astype(np.float32)
        lengths = np.sqrt((questions ** 2).sum(1)) * longest
        slack = np.nan_to_num(2e-6 + 2e-7 * (questions.shape[1] + 2) * lengths, nan=np.inf)
        best = tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, float))
        waiting = [best]
        least = np.full(len(questions), -np.inf)
        for lo in range(0, len(passages), _PASSAGES_PER_STEP):
            scores = near_q @ near_p[lo:lo + _PASSAGES_PER_STEP].T
            width = scores.shape[1]
            if lo == 0 and width // _GROUPS >= k:
                # The k-th best of the groups' best scores is no higher than the k-th best score.
                tops = scores[:, :width // _GROUPS * _GROUPS].reshape(len(questions), _GROUPS, -1).max(1)
                tops[~np.isfinite(tops)] = -np.inf
                least = np.partition(tops, -k, axis=1)[:, -k] - slack
            asked, place = np.divmod(true_places(~(scores < least.astype(np.float32)[:, None])), width)
            if len(asked) * 8 > scores.size:
                exact = (questions @ passages[lo:lo + width].T)[asked, place]
            else:
                exact = np.einsum("ij,ij->i", questions[asked], passages[lo + place])
            real = np.isfinite(exact)
            waiting.append((asked[real], lo + place[real], np.round(exact[real], 6)))
            if sum(len(w[0]) for w in waiting) > 4 * k * len(questions) or lo + width == len(passages):
                best = _first_k(*map(np.concatenate, zip(*waiting)), k)
                waiting = [best]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(questions)) == k)
                last = np.searchsorted(best[0], full, side="right") - 1
                least[full] = np.maximum(least[full], best[2][last] - slack[full])
    return best


def _best_of_cell(k: int):
    """Function of a block of questions and a block of passages: the best k passages of each question."""
    def search(questions: pa.Table, passages: pa.Table) -> pa.Table:
        passages = passages.sort_by([(c, "ascending") for c in ("ticket_id", "chunk_idx", "chunk_id")])
        (q_lengths, q_flat), (p_lengths, p_flat) = _vectors(questions.column("embedding")), _vectors(passages.column("embedding"))
        found = []
        for dim in np.unique(q_lengths[q_lengths > 0]):
            asked, rows = np.flatnonzero(q_lengths == dim), np.flatnonzero(p_lengths == dim)
            mat = q_flat[np.repeat(q_lengths == dim, q_lengths)].reshape(-1, dim)
            stored = p_flat[np.repeat(p_lengths == dim, p_lengths)].reshape(-1, dim)
            with np.errstate(over="ignore"):
                near, longest = stored.astype(np.float32), np.sqrt(np.einsum("ij,ij->i", stored, stored).max(initial=0))
            for lo in range(0, len(asked), _QUESTIONS_PER_STEP):
                q, place, score = _search_vectors(mat[lo:lo + _QUESTIONS_PER_STEP], stored, near, longest, k)
                hits = passages.select(["chunk_id", "ticket_id", "chunk_idx"]).take(pa.array(rows[place]))
                found.append(hits.add_column(0, "query_id", questions.column("query_id").take(pa.array(asked[lo + q])))
                             .append_column("vector_score", pa.array(score + 0.0)))
        return pa.concat_tables(found) if found else _NO_HITS
    return search


def vector_search(passages: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """Exact top-k passages per question by inner product, rounded to 6 places.

    Ties go by (ticket_id, chunk_idx).  Output: query_id, rank, chunk_id,
    ticket_id, chunk_idx, vector_score.
    """
    cands = meet_in_blocks(questions.select("query_id", "embedding"),
                           passages.select("chunk_id", "ticket_id", "chunk_idx", "embedding"), QUESTIONS_PER_BLOCK,
                           PASSAGES_PER_BLOCK, _best_of_cell(k), HIT_SCHEMA)
    return rank_within(cands, "query_id", [F.col("vector_score").desc(), *corpus_order()], k)


def search_quality(judged: DataFrame, questions: DataFrame, passages: DataFrame, k: int = 10) -> DataFrame:
    """How well the order of vector search fits judged relevance (``score``), per question.

    Only judged pairs are scored.  ``dcg`` discounts relevance by rank up to ``k``, ``ideal_dcg`` is that of the best
    order, and ``ndcg`` their ratio, null without any relevant passage.
    """
    asked = questions.select("query_id", F.col("embedding").alias("asked"))
    product = F.aggregate(F.zip_with("asked", "embedding", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x)
    scored = (judged.select("query_id", "chunk_id", F.greatest("score", F.lit(0.0)).alias("relevance"))
              .join(passages, "chunk_id").join(asked, "query_id").where(F.size("asked") == F.size("embedding"))
              .select("query_id", "chunk_id", "ticket_id", "chunk_idx", "relevance", F.round(product, 6).alias("vector_score")))
    gain = F.sum(F.col("relevance") / F.log2(F.col("rank") + 1))
    gains = [rank_within(scored, "query_id", order, k).groupBy("query_id").agg(gain.alias(name)) for name, order in (
        ("dcg", [F.col("vector_score").desc(), *corpus_order()]), ("ideal_dcg", [F.col("relevance").desc()]))]
    counts = scored.groupBy("query_id").agg(F.count("*").alias("judged"))
    return counts.join(gains[0], "query_id").join(gains[1], "query_id").withColumn(
        "ndcg", F.when(F.col("ideal_dcg") > 0, F.col("dcg") / F.col("ideal_dcg")))
