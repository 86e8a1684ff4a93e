"""Blocks of questions that meet blocks of passages."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..shipping import ship_package


def meet_in_blocks(questions: DataFrame, passages: DataFrame, questions_per_block: int, passages_per_block: int,
                   search: Callable[[pa.Table, pa.Table], pa.Table], schema: str, passage_key: str = "chunk_id",
                   n_passages: int | None = None) -> DataFrame:
    """Results of ``search`` for every block of questions and every block of passages.

    Questions are dealt by ``query_id``, passages by ``passage_key``, so that rows with one key stay together.  Every
    task gets blocks of bounded size, however many questions and passages there are.
    """
    spark = passages.sparkSession
    ship_package(spark)
    across = max(1, -(-questions.count() // questions_per_block))
    # At least two blocks for each core; more would only repeat the work that each block costs for each question.
    down = max(2 * spark.sparkContext.defaultParallelism, -(-(passages.count() if n_passages is None else n_passages) // passages_per_block))
    deal = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = questions.select("*", deal("query_id", across).alias("i"), every(down).alias("j"))
    right = passages.select("*", deal(passage_key, down).alias("j"), every(across).alias("i"))
    cells = [frame.repartition(across * down, "i", "j").groupBy("i", "j") for frame in (left, right)]
    return cells[0].cogroup(cells[1]).applyInArrow(search, schema)


def true_places(flags: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` for a large array in which few flags are set: looks at eight of them at a time."""
    flat = flags.reshape(-1)
    whole = len(flat) // 8 * 8
    eights = np.flatnonzero(flat[:whole].view(np.uint64) != 0)
    near = np.concatenate([(eights[:, None] * 8 + np.arange(8)).reshape(-1), np.arange(whole, len(flat))])
    return near[flat[near]]
