"""Okapi BM25 over passages, for a whole table of questions at once.

Statistics (document frequency, floored IDF, mean length) are computed once
per corpus.  Blocks of questions then meet blocks of passages; a task adds up
what the terms of each question are worth in its passages, and returns every
pair that shares a term, or the best k passages of each question.

Parameters are those of the common BM25Okapi defaults: k1 = 1.5, b = 0.75,
and negative IDFs replaced by epsilon = 0.25 times the mean raw IDF.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokenize
from ..session import shared_root
from ..shipping import ship_package
from ..sources.tables import stored, with_partition_position
from .blocks import meet_in_blocks
from .ranking import corpus_order, rank_within

K1 = 1.5
B = 0.75
EPSILON = 0.25


@dataclass(frozen=True)
class CorpusTotals:
    n_chunks: int
    mean_len: float
    idf_floor: float


def term_statistics(chunks: DataFrame) -> tuple[DataFrame, CorpusTotals]:
    """Per-term df, raw_idf and floored idf, plus corpus totals.

    ``chunks`` needs ``tokens`` and ``n_tokens``.  Only two scalars and the
    mean raw IDF reach the driver.
    """
    totals = chunks.agg(F.count(F.lit(1)).alias("n"), F.avg("n_tokens").alias("mean_len")).first()
    n = int(totals["n"])
    mean_len = float(totals["mean_len"] or 0.0)
    df = (chunks.select(F.explode(F.array_distinct("tokens")).alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("df"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    raw = F.log(F.lit(n) - F.col("df") + F.lit(0.5)) - F.log(F.col("df") + F.lit(0.5))
    with_raw = df.withColumn("raw_idf", raw)
    mean_raw = with_raw.agg(F.avg("raw_idf")).first()[0]
    floor = EPSILON * float(mean_raw) if mean_raw is not None else 0.0
    stats = with_raw.select(
        "term", F.col("df").cast("bigint").alias("df"), "raw_idf",
        F.when(F.col("raw_idf") >= 0, F.col("raw_idf")).otherwise(F.lit(floor)).alias("idf"),
        F.lit(n).cast("bigint").alias("n_chunks"), F.lit(mean_len).alias("mean_len"))
    return stats, CorpusTotals(n, mean_len, floor)


def question_terms(questions: DataFrame, stats: DataFrame, text_col: str = "question") -> DataFrame:
    """(query_id, term, qtf, idf): question tokens known to the corpus, repeats counted."""
    q = (questions.select("query_id", F.explode(tokenize(text_col)).alias("term"))
                  .groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("qtf")))
    return q.join(stats.select("term", "idf"), "term")


def _pad_array(chunks: DataFrame, size: int):
    """The first ``size`` passages in corpus order, as a literal array (bounded by size)."""
    head = (chunks.select("chunk_id", "ticket_id", "chunk_idx")
                  .orderBy(*corpus_order()).limit(size).collect())
    structs = [F.struct(F.lit(r["chunk_id"]).alias("chunk_id"), F.lit(r["ticket_id"]).alias("ticket_id"),
                        F.lit(r["chunk_idx"]).cast("int").alias("chunk_idx")) for r in head]
    return F.array(*structs) if structs else F.array().cast(
        "array<struct<chunk_id:string,ticket_id:string,chunk_idx:int>>"), len(head)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow function: one row for each passage and distinct token, with the token's count ``tf``."""
    for batch in batches:
        tokens = batch.column("tokens")
        lengths = tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        coded = tokens.flatten().dictionary_encode()
        n = max(len(coded.dictionary), 1)
        keys, tf = np.unique(np.repeat(np.arange(len(lengths)), lengths) * n + coded.indices.to_numpy(), return_counts=True)
        row, code = np.divmod(keys, n)
        yield (batch.drop_columns(["tokens"]).take(pa.array(row)).append_column("term", coded.dictionary.take(pa.array(code)))
               .append_column("tf", pa.array(tf.astype(float))))


def postings(passages: DataFrame, terms: DataFrame, totals: CorpusTotals) -> DataFrame:
    """What one mention of a term in a question adds to each passage's score, for every term and passage.

    Terms are counted where their passage lies; only the join with ``terms`` shuffles them.
    """
    ship_package(passages.sparkSession)
    keys = ["passage_no", "chunk_id", "ticket_id", "chunk_idx", "n_tokens"]
    counted = passages.select(*keys, "tokens").mapInArrow(
        _count_terms, "passage_no long, chunk_id string, ticket_id string, chunk_idx int, n_tokens int, term string, tf double")
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("n_tokens") / F.lit(totals.mean_len or 1.0))
    weight = F.col("idf") * F.col("tf") * F.lit(K1 + 1) / (F.col("tf") + norm)
    return counted.join(terms.select("term", "idf"), "term").select("term", *keys[:-1], weight.alias("weight"))


def stored_hits(index: DataFrame, questions: DataFrame, k: int | None = None, n_passages: int = 0) -> DataFrame:
    """BM25 score of every question and passage that share a term, from stored postings of the terms asked.

    With ``k`` only hits that can be among the k best of a question are returned, if no term weighs less than 0:
    blocks of questions meet the postings of blocks of the ``n_passages`` stored passages.
    """
    asked = (questions.select("query_id", F.explode(tokenize("question")).alias("term"))
             .groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("qtf")))
    if k is not None:
        wanted = index.join(asked.select("term").distinct(), "term", "left_semi")
        return meet_in_blocks(_terms_of_questions(asked.withColumn("idf", F.lit(0.0))), wanted, QUESTIONS_PER_BLOCK,
                              PASSAGES_PER_BLOCK, _best_of_postings(k), BM25_HIT_SCHEMA, "passage_no", n_passages)
    keys = ["query_id", "passage_no", "chunk_id", "ticket_id", "chunk_idx"]
    return (index.join(asked, "term").groupBy(*keys).agg(F.round(F.sum(F.col("qtf") * F.col("weight")), 6).alias("bm25_score"))
            .drop("passage_no"))


def fill_to_k(hits: DataFrame, chunks: DataFrame, questions: DataFrame, below_zero: bool, k: int = 10) -> DataFrame:
    """Top-k passages per question, ties by corpus order.

    Every passage is conceptually scored; passages sharing no term score 0, so
    a question with fewer than k positive matches is padded with the first
    passages in corpus order.  Unless scores can lie ``below_zero``, the first k
    passages are enough padding; otherwise the padding prefix grows until
    every question has k zero-score candidates or the corpus is exhausted.

    Output: query_id, rank, chunk_id, ticket_id, chunk_idx, bm25_score.
    """
    order = [F.col("bm25_score").desc(), *corpus_order()]
    top_hits = rank_within(hits, "query_id", order, k).drop("rank")
    qids = questions.select("query_id").distinct()
    size = k
    while True:
        pads, got = _pad_array(chunks, size)
        padded = qids.select("query_id", F.explode(pads).alias("p")).select(
            "query_id", "p.chunk_id", "p.ticket_id", "p.chunk_idx", F.lit(0.0).alias("bm25_score"))
        if not below_zero or got < size:
            break
        # Negative IDF floor: matched passages may score below zero, so padding
        # must skip passages with a non-zero score for that question.
        nonzero = hits.where(F.col("bm25_score") != 0).select("query_id", "chunk_id")
        shortfall = (padded.join(nonzero, ["query_id", "chunk_id"], "left_anti")
                           .groupBy("query_id").count().where(F.col("count") < k).limit(1).count())
        if shortfall == 0:
            break
        size *= 4
    if below_zero:
        nonzero = hits.where(F.col("bm25_score") != 0).select("query_id", "chunk_id")
        padded = padded.join(nonzero, ["query_id", "chunk_id"], "left_anti")
    candidates = top_hits.unionByName(padded)
    best = (candidates.groupBy("query_id", "chunk_id", "ticket_id", "chunk_idx")
                      .agg(F.max("bm25_score").alias("bm25_score")))
    return rank_within(best, "query_id", order, k)


QUESTIONS_PER_BLOCK = 65_536
PASSAGES_PER_BLOCK = 131_072
# Pairs of a question and a passage in a block that returns every pair.
_PAIR_QUESTIONS, _PAIR_PASSAGES = 1_024, 4_096
# A term in more than one of so many passages also gets a row with a weight for every passage, up to so many rows.
_FREQUENT, _DENSE_ROWS = 32, 256
_GROUPS = 64

BM25_HIT_SCHEMA = "query_id bigint, chunk_id string, ticket_id string, chunk_idx int, bm25_score double"
_IDS = ["chunk_id", "ticket_id", "chunk_idx"]


class _TermWeights:
    """What each term asked adds to the score of each passage of a block; passages are numbered in corpus order."""

    def __init__(self, n_passages: int, n_terms: int, terms: np.ndarray, places: np.ndarray, weights: np.ndarray):
        """``terms`` is sorted, and ``places`` are sorted and distinct within each term."""
        self.n, self.places, self.weights = n_passages, places, weights
        self.ends = np.searchsorted(terms, np.arange(n_terms + 1))
        self.peaks = [np.abs(self.of(term)[1]).max(initial=0) for term in range(n_terms)]
        self.rows: dict[int, np.ndarray] = {}
        self.scores = np.zeros(-(-n_passages // _GROUPS) * _GROUPS, np.float32)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        held = slice(self.ends[term], self.ends[term + 1])
        return self.places[held], self.weights[held]

    def _add(self, term: int, times: float) -> None:
        row = self.rows.get(term)
        if row is None:
            places, weights = self.of(term)
            if len(places) * _FREQUENT <= self.n or len(self.rows) >= _DENSE_ROWS:
                self.scores[places] += (weights * times).astype(np.float32)
                return
            row = self.rows[term] = np.zeros_like(self.scores)
            row[places] = weights
        self.scores += row if times == 1 else row * np.float32(times)

    def exact(self, asked: list[tuple[int, float]], places: np.ndarray) -> np.ndarray:
        """Scores of some passages, rounded to 6 places."""
        total = np.zeros(len(places))
        for term, times in asked:
            held, weights = self.of(term)
            if len(held):
                at = np.minimum(held.searchsorted(places), len(held) - 1)
                total += np.where(held[at] == places, weights[at] * times, 0.0)
        return np.round(total, 6) + 0.0

    def best(self, asked: list[tuple[int, float]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best passages and their scores, ties in corpus order; passages without a term asked score 0.

        Single precision finds the passages that can be among the best, double precision ranks them.
        """
        if not asked:
            return np.arange(min(k, self.n)), np.zeros(min(k, self.n))
        self.scores[:] = 0
        for term, times in asked:
            self._add(term, times)
        self.scores[self.n:] = -np.inf
        # The k-th best of the groups' best scores is no higher than the k-th best score; only groups that reach it are read.
        groups = self.scores.reshape(_GROUPS, -1)
        tops = groups.max(0)
        least = np.partition(tops, len(tops) - k)[len(tops) - k] if len(tops) >= k else -np.inf
        size = sum(times * self.peaks[term] for term, times in asked)
        least -= 2e-6 + 2e-7 * (len(asked) + 2) * size
        if least > 0:
            high = np.flatnonzero(tops >= least)
            row, at = np.nonzero(groups[:, high] >= least)
            places = np.sort(row * len(tops) + high[at])
        else:
            scores = self.scores[:self.n]
            places = np.union1d(np.flatnonzero(scores), np.flatnonzero(scores == 0)[:k])
        exact = self.exact(asked, places)
        order = np.lexsort((places, -exact))[:k]
        return places[order], exact[order]

    def all(self, asked: list[tuple[int, float]]) -> tuple[np.ndarray, np.ndarray]:
        """All passages with a term asked, and their scores."""
        found = np.zeros(self.n, bool)
        total = np.zeros(self.n)
        for term, times in asked:
            places, weights = self.of(term)
            found[places] = True
            total[places] += weights * times
        places = np.flatnonzero(found)
        return places, np.round(total[places], 6) + 0.0


def _vocabulary(questions: pa.Table) -> tuple[pa.Array, np.ndarray, list[list[tuple[int, float]]]]:
    """The distinct terms of a block of questions, their idf, and each question's terms by number with their counts."""
    asked = questions.column("asked").combine_chunks()
    ends = np.concatenate([[0], np.cumsum(asked.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    term, times, idf = asked.flatten().flatten()
    coded = term.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    by_term = np.zeros(len(coded.dictionary))
    by_term[codes] = idf.to_numpy(zero_copy_only=False)
    pairs = list(zip(codes.tolist(), times.to_numpy(zero_copy_only=False).astype(float).tolist()))
    return coded.dictionary, by_term, [pairs[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _weigh_tokens(passages: pa.Table, terms: pa.Array, idf: np.ndarray, mean_len: float) -> _TermWeights:
    tokens = passages.column("tokens").combine_chunks()
    lengths = tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    codes = pc.index_in(tokens.flatten(), value_set=terms).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    place, known, n = np.repeat(np.arange(len(lengths)), lengths), codes >= 0, max(passages.num_rows, 1)
    keys, tf = np.unique(codes[known] * n + place[known], return_counts=True)
    codes, place = np.divmod(keys, n)
    norm = K1 * (1 - B + B * passages.column("n_tokens").to_numpy().astype(float) / mean_len)
    return _TermWeights(passages.num_rows, len(terms), codes, place, idf[codes] * tf * (K1 + 1) / (tf + norm[place]))


def _hits(query_ids: pa.ChunkedArray, passages: pa.Table, found: list[tuple[np.ndarray, np.ndarray]],
          ids: list[str] = _IDS) -> pa.Table:
    """query_id, ``ids`` and bm25_score of the passages found for each question."""
    asked = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
    places, scores = (np.concatenate([np.zeros(0, kind), *(f[i] for f in found)]) for i, kind in ((0, np.int64), (1, float)))
    hits = passages.select(ids).take(pa.array(places))
    return (hits.add_column(0, "query_id", query_ids.take(pa.array(asked)))
            .append_column("bm25_score", pa.array(scores)))


def _in_corpus_order(passages: pa.Table) -> pa.Table:
    return passages.sort_by([(c, "ascending") for c in ("ticket_id", "chunk_idx", "chunk_id")])


def _best_of_block(mean_len: float, k: int):
    """Function of a block of questions and a block of passages: the best k passages of each question."""
    def search(questions: pa.Table, passages: pa.Table) -> pa.Table:
        passages = _in_corpus_order(passages)
        terms, idf, asked = _vocabulary(questions)
        weights = _weigh_tokens(passages, terms, idf, mean_len)
        return _hits(questions.column("query_id"), passages, [weights.best(a, k) for a in asked])
    return search


def _pairs_of_block(mean_len: float, columns: list[str]):
    """Function of a block of questions and a block of passages: every pair that shares a term.

    Passages that share an id, the first of ``columns``, count as one, with the best of their scores.
    """
    def search(questions: pa.Table, passages: pa.Table) -> pa.Table:
        terms, idf, asked = _vocabulary(questions)
        weights = _weigh_tokens(passages, terms, idf, mean_len)
        ids = passages.column(columns[0]).combine_chunks().dictionary_encode().indices.to_numpy()
        repeated = len(np.unique(ids)) < len(ids)
        found = []
        for places, scores in map(weights.all, asked):
            if repeated:
                order = np.lexsort((-scores, ids[places]))
                first = np.unique(ids[places][order], return_index=True)[1]
                places, scores = places[order][first], scores[order][first]
            found.append((places, scores))
        return _hits(questions.column("query_id"), passages, found, columns)
    return search


def _best_of_postings(k: int):
    """Function of a block of questions and the stored postings of a block of passages: the best k of each question."""
    def search(questions: pa.Table, postings: pa.Table) -> pa.Table:
        passages = _in_corpus_order(postings.select(["passage_no", *_IDS]).group_by(["passage_no", *_IDS]).aggregate([]))
        terms, _, asked = _vocabulary(questions)
        codes = pc.index_in(postings.column("term"), value_set=terms).fill_null(-1).to_numpy()
        place = pc.index_in(postings.column("passage_no"), value_set=passages.column("passage_no").combine_chunks()).to_numpy()
        order = np.lexsort((place, codes))
        order = order[codes[order] >= 0]
        weights = _TermWeights(passages.num_rows, len(terms), codes[order], place[order],
                               postings.column("weight").to_numpy()[order])
        return _hits(questions.column("query_id"), passages, [weights.best(a, k) for a in asked])
    return search


def _terms_of_questions(terms: DataFrame) -> DataFrame:
    """(query_id, asked) from (query_id, term, qtf, idf): all terms of a question in one array."""
    term = F.struct("term", F.col("qtf").cast("double").alias("times"), "idf")
    return terms.groupBy("query_id").agg(F.sort_array(F.collect_list(term)).alias("asked"))


def _asked(questions: DataFrame, stats: DataFrame) -> DataFrame:
    """(query_id, asked): every question with those of its terms that the corpus knows."""
    known = _terms_of_questions(question_terms(questions, stats))
    none = F.array().cast("array<struct<term:string,times:double,idf:double>>")
    return (questions.select("query_id").distinct().join(known, "query_id", "left")
            .select("query_id", F.coalesce("asked", none).alias("asked")))


def bm25_top_k_blocked(chunks: DataFrame, questions: DataFrame, stats: DataFrame, totals: CorpusTotals,
                       k: int = 10) -> DataFrame:
    """Top-k passages per question by BM25 (ties by corpus order), scoring every passage.

    Blocks of questions meet blocks of passages, and each such cell returns at most k passages per question; only
    those are shuffled for the final per-question ranking.  Output: query_id, rank, chunk_id, ticket_id, chunk_idx,
    bm25_score.
    """
    found = meet_in_blocks(_asked(questions, stats), chunks.select(*_IDS, "tokens", "n_tokens"), QUESTIONS_PER_BLOCK,
                           PASSAGES_PER_BLOCK, _best_of_block(totals.mean_len or 1.0, k), BM25_HIT_SCHEMA)
    return rank_within(found, "query_id", [F.col("bm25_score").desc(), *corpus_order()], k)


def bm25_hits(chunks: DataFrame, questions: DataFrame, stats: DataFrame, totals: CorpusTotals,
              ids: list[str] = _IDS) -> DataFrame:
    """BM25 score of every (question, passage) pair sharing at least one term.

    The pairs come straight from the cells where blocks of questions and passages meet, and are not shuffled.
    Output: query_id, the ``ids`` of the passage (the first tells passages apart), bm25_score (rounded to 6 places).
    """
    passages = chunks.select(*ids, "tokens", "n_tokens")
    schema = ", ".join(["query_id bigint", *(f"{c} {passages.schema[c].dataType.simpleString()}" for c in ids), "bm25_score double"])
    return meet_in_blocks(_asked(questions, stats), passages, _PAIR_QUESTIONS, _PAIR_PASSAGES,
                          _pairs_of_block(totals.mean_len or 1.0, ids), schema, ids[0])


def rank_hits(chunks: DataFrame, questions: DataFrame, stats: DataFrame, totals: CorpusTotals) -> DataFrame:
    """All pairs of :func:`bm25_hits`, ranked per question, ties by corpus order.

    Passages are numbered in corpus order first, so that the many pairs are sorted as three numbers.
    Output: query_id, rank, chunk_id, bm25_score.
    """
    shared_root(chunks.sparkSession)
    ordered = chunks.select(*_IDS).distinct().orderBy(*corpus_order()).checkpoint()
    numbers = stored(with_partition_position(ordered, "place").select("chunk_id", "place"), "corpus-order")
    hits = bm25_hits(chunks.join(numbers, "chunk_id"), questions, stats, totals, ["place"])
    ranked = rank_within(hits, "query_id", [F.col("bm25_score").desc(), F.col("place")])
    return ranked.join(numbers, "place").select("query_id", "rank", "chunk_id", "bm25_score")
