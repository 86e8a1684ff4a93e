"""Hard negatives: for each anchor and close row of its label, the best rows of other labels just below it.

Scores are inner products of integer vectors.  Both searches, for positives and
for negatives, are threshold joins of anchors with all rows:

- Rows are indexed by dimension.  The posting list of a dimension leaves out
  the rows whose remaining dimensions, from it on, are too short to lift any
  anchor to its threshold.
- Partial scores accumulate one group of dimensions after another; a pair is
  dropped once its partial score and the norms of what remains can't reach the
  threshold.  Survivors get their exact score.
- Thresholds start high and are lowered only for anchors whose window isn't
  full yet.

Anchors and rows meet in cells of bounded size; a cell returns no more than
the wanted number of rows for each window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import rank_within
from ..shipping import ship_package
from .batches import write_stage

SCALE = 256
ANCHORS_PER_CELL = 8_192
ROWS_PER_CELL = 16_384
DIMENSIONS_AT_ONCE = 8
_PAIRS_AT_ONCE = 2_000_000
_LONGEST = 2.0 ** 31
_LOWEST = -2 ** 63
_FOUND = "request long, id long, score long"


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int,
                    anchor_col: str) -> DataFrame:
    """``row`` (a number), ``id``, ``label`` (a hash), ``anchor``, ``vector`` (scaled, rounded down) and its squared norm ``square``.

    Rows with a null label or vector, or with a null or non-finite component, are left out.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < _LONGEST / scale))
    known = vectors.where(F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (known.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                         F.xxhash64(F.col(label_col).cast("string")).alias("label"), F.col(anchor_col).alias("anchor"), whole.cast("array<int>").alias("vector"))
            .withColumn("square", square).where(F.col("square") < _LONGEST ** 2))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    sizes, values = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy()
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def _rests(matrix: np.ndarray) -> np.ndarray:
    """Norm of each row from every dimension on; zero past the last one."""
    squares = np.cumsum((matrix.astype(np.float64) ** 2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(matrix), 1))]))


def join_above(anchors: np.ndarray, rows: np.ndarray, lowest: np.ndarray):
    """Yield (anchor, row, score) arrays of all pairs with a score of at least the anchor's ``lowest``."""
    strongest = np.argsort(-np.abs(rows).sum(axis=0), kind="stable")
    anchors, rows = anchors[:, strongest], rows[:, strongest]
    anchor_rest, row_rest = _rests(anchors), _rests(rows)
    # A row is indexed under a dimension while the rest of it could lift some anchor to its threshold.
    length = anchor_rest[:, 0]
    reach = np.where(lowest <= 0, -np.inf, np.where(length > 0, lowest / np.maximum(length, 1e-9), np.inf)).min()
    indexed = (row_rest[:, :-1] * (1 + 1e-9) >= reach).sum(axis=1)
    order = np.argsort(-indexed, kind="stable")
    order = order[indexed[order] > 0]
    # Products of longer vectors are not exact as floating-point numbers.
    if length.max(initial=0) * row_rest[:, 0].max(initial=0) >= 2.0 ** 52:
        anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)
    step = max(_PAIRS_AT_ONCE // max(len(anchors), 1), 1)
    for start in range(0, len(order), step):
        part = order[start:start + step]
        part_rows, part_rest, postings = rows[part], row_rest[part], int(indexed[part[0]])
        scores = np.zeros((len(anchors), len(part)), anchors.dtype)
        for at in range(0, postings, DIMENSIONS_AT_ONCE):
            end = min(at + DIMENSIONS_AT_ONCE, postings)
            scores += anchors[:, at:end] @ part_rows[:, at:end].T
            remaining = np.outer(anchor_rest[:, end] * (1 + 1e-9), part_rest[:, end]) + 0.5
            possible = scores + remaining >= lowest[:, None]
            if possible.mean() < 0.02:
                break
        one, other = np.nonzero(possible)
        for first in range(0, len(one), _PAIRS_AT_ONCE // 8):
            a, r = one[first:first + _PAIRS_AT_ONCE // 8], other[first:first + _PAIRS_AT_ONCE // 8]
            score = (scores[a, r] + np.einsum("ij,ij->i", anchors[a, end:], part_rows[r, end:])).astype(np.int64)
            reached = score >= lowest[a]
            yield a[reached], part[r[reached]], score[reached]


def _best_of_cell(same_label: bool, wanted: int):
    """Function of a cell's windows and rows: the best ``wanted`` rows inside each window."""
    def search(windows: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(windows) or not len(rows):
            return pa.table({"request": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        numbers = lambda table, name: table.column(name).to_numpy()
        width = max(1, *(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (windows, rows)))
        # The windows of one anchor share its vector.
        _, first, anchor = np.unique(numbers(windows, "row"), return_index=True, return_inverse=True)
        lowest, top = numbers(windows, "lowest"), numbers(windows, "top")
        least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(least, anchor, lowest)
        ids, labels, own_ids, own_labels = (numbers(t, c) for t, c in ((rows, "id"), (rows, "label"), (windows, "id"), (windows, "label")))
        by_anchor = np.argsort(anchor, kind="stable")
        place = np.arange(len(anchor)) - np.searchsorted(anchor[by_anchor], anchor[by_anchor])
        best = [np.zeros((0, 3), np.int64)] * (int(place.max()) + 1)
        vectors = windows.column("vector").take(pa.array(first))
        for a, r, score in join_above(_matrix(vectors, width), _matrix(rows.column("vector"), width), least):
            partner = ((labels[r] == own_labels[first[a]]) == same_label) & (ids[r] != own_ids[first[a]])
            a, r, score = a[partner], r[partner], score[partner]
            for turn in range(len(best)):
                window = np.full(len(first), -1)
                window[anchor[by_anchor[place == turn]]] = by_anchor[place == turn]
                w = window[a]
                inside = (w >= 0) & (score <= top[w]) & (score >= lowest[w])
                found = np.vstack([best[turn], np.column_stack([w, score, ids[r]])[inside]])
                found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
                best[turn] = found[np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0]) < wanted]
        found = np.vstack(best)
        return pa.table({"request": numbers(windows, "request")[found[:, 0]], "id": found[:, 2], "score": found[:, 1]})
    return search


def _search(windows: DataFrame, rows: DataFrame, same_label: bool, wanted: int, sizes: tuple[int, int]) -> DataFrame:
    """The best rows of each window over all cells: request, id, score, rank."""
    across, down = sizes
    deal = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.toDF(*rows.columns)  # new columns: windows come from the same table
    left = windows.withColumn("i", deal("row", across)).withColumn("j", every(down)).repartition(across * down, "i", "j")
    right = rows.withColumn("j", deal("row", down)).withColumn("i", every(across)).repartition(across * down, "i", "j")
    found = (left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))
             .applyInArrow(_best_of_cell(same_label, wanted), _FOUND))
    return rank_within(found, "request", [F.col("score").desc(), F.col("id")], wanted)


def fill_windows(windows: DataFrame, rows: DataFrame, *, same_label: bool, wanted: int, levels: Sequence[float]) -> DataFrame:
    """The best ``wanted`` rows with a score from ``bottom`` to ``top`` for every window.

    ``windows`` has ``request``, ``row``, ``id``, ``label``, ``vector``, ``bottom``, ``top`` and
    ``measure``, a score that thresholds are shares (``levels``) of; the last threshold is the bottom itself.
    """
    spark = windows.sparkSession
    ship_package(spark)
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    down = max(-(-rows.count() // ROWS_PER_CELL), min(parallel, 64))
    complete, waiting = None, windows
    for level in [*levels, None]:
        count = waiting.count()
        if not count:
            break
        lowest = F.col("bottom") if level is None else F.greatest("bottom", F.ceil(F.col("measure") * level).cast("long"))
        found = write_stage(_search(waiting.withColumn("lowest", lowest), rows, same_label, wanted,
                                    (-(-count // ANCHORS_PER_CELL), down)), "window-rows")
        full = found.where(F.col("rank") == wanted).select("request")
        done = found if level is None else found.join(full, "request", "left_semi")
        complete = done if complete is None else complete.unionByName(done)
        waiting = waiting.join(full, "request", "left_anti")
    return spark.createDataFrame([], f"{_FOUND}, rank int") if complete is None else complete


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the best rows of other labels in the window.

    Components are multiplied by ``scale`` and rounded down; the score is the
    inner product, and ties go to the smaller id.  A positive is one of the
    best ``positives`` rows of the anchor's label.  Its window holds the scores from ``percent[0]`` to ``percent[1]``
    percent of its own, so a positive with a negative score has none.

    Rows with a null label or vector, a null or non-finite component, or so
    long a vector that scores wouldn't fit 64 bits take no part.  Shorter vectors count as
    filled up with zeros.  Where an id repeats, each row counts, but rows never
    pair with their own id.  Further columns are ignored.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    flagged = vectors.withColumn("__anchor", F.coalesce(is_anchor, F.lit(False)))
    everything = write_stage(integer_vectors(flagged, id_col, vector_col, label_col, scale, "__anchor"), "integer-vectors")
    rows, anchors = everything.drop("square", "anchor"), everything.where("anchor").drop("anchor")
    whole = F.lit(_LOWEST).cast("long")
    closest = write_stage(fill_windows(
        anchors.select("*", F.col("row").alias("request"), whole.alias("bottom"), (-1 - whole).alias("top"),
                       F.col("square").alias("measure")),
        rows, same_label=True, wanted=positives, levels=(0.6, 0.3)), "positives")
    pairs = (closest.select(F.col("request").alias("row"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                            (F.col("request") * positives + F.col("rank") - 1).alias("request")))
    low, high = percent
    windows = (pairs.where("positive_score >= 0").join(anchors, "row")
               .withColumn("bottom", F.expr(f"({low} * positive_score + 99) div 100"))
               .withColumn("top", F.expr(f"{high} * positive_score div 100"))
               .withColumn("measure", F.col("positive_score").cast("double")))
    found = fill_windows(windows.select("request", "row", "id", "label", "vector", "bottom", "top", "measure"), rows,
                         same_label=False, wanted=negatives, levels=(0.9, 0.7))
    return (found.select("request", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(windows.select("request", F.col("id").alias("anchor_id"), "positive_id", "positive_score"), "request")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
