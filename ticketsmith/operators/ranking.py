"""Per-question ranking with distinct ranks for ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, by: str, order: list, k: int | None = None,
                rank_col: str = "rank") -> DataFrame:
    """Number rows from 1 inside each ``by`` group following ``order``; keep ranks <= k.

    With a cut, Spark plans a partial per-group limit before the shuffle, so
    each task ships at most k rows per group.
    """
    w = Window.partitionBy(by).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k) if k is not None else ranked


def corpus_order(ticket_col: str = "ticket_id", idx_col: str = "chunk_idx", id_col: str = "chunk_id") -> list:
    """Corpus order of passages: ticket id by code point, then chunk index."""
    return [F.col(ticket_col).asc(), F.col(idx_col).asc(), F.col(id_col).asc()]
