"""Hard-negative mining against the scores of all pairs, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketsmith.llm import hard_negatives
from ticketsmith.llm.hard_negatives import join_above, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, score string"


def mined_plainly(rows, positives=5, negatives=3):
    known = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor, label, vector in known:
        if anchor % 5:
            continue
        scored = sorted((-product(vector, v), i, own) for i, own, v in known if i != anchor)
        for best, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(i, -s) for s, i, own in scored if own != label and -50 * best <= -100 * s <= -95 * best][:negatives]
            found += [(anchor, positive, rank, i, -best, s) for rank, (i, s) in enumerate(inside, 1)]
    return sorted(found)


def vectors(seed, n, width=12):
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(size=(4, width))
    rows = []
    for i in range(n):
        vector = centres[rnd.integers(4)] + rnd.normal(size=width) * 0.6
        rows.append((i, int(rnd.integers(3)), [float(x) for x in vector / np.linalg.norm(vector)]))
    odd = [(n, None, rows[0][2]), (n + 1, 1, None), (n + 2, 1, [None, *rows[0][2][1:]]), (n + 3, 1, [float("nan")] * width),
           (n + 4, 1, [float("inf")] * width), (n + 5, 2, [0.0] * width), (n + 6, 0, rows[0][2]), (n + 7, 1, rows[0][2]),
           (n + 8, 1, rows[0][2][:3]), (n + 9, 2, [])]
    return rows + odd


@pytest.mark.parametrize("cell", [16_384, 40])
def test_negatives_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", cell)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_CELL", cell)
    rows = vectors(3, 211)
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = mine_hard_negatives(frame, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == mined_plainly(rows)


def test_few_or_no_rows(spark):
    anchors = F.col("vec_id") % 5 == 0
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, anchors).count() == 0
    few = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.1]), (2, 2, [0.7, 0.2]), (3, 2, [0.0, 1.0])]
    for rows in (few, [(i, i % 2, []) for i in range(4)]):
        frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
        assert sorted(map(tuple, mine_hard_negatives(frame, anchors).collect())) == mined_plainly(rows)


def test_threshold_join_loses_no_pair():
    rnd = np.random.default_rng(8)
    anchors, rows = rnd.integers(-40, 40, (30, 24)).astype(float), rnd.integers(-40, 40, (400, 24)).astype(float)
    anchors[:, 6:] = anchors[:, 6:] // 20
    exact = anchors @ rows.T
    for share in (0.0, 0.3, 0.6, 0.9):
        lowest = np.floor(share * exact.max(axis=1)).astype(np.int64)
        found = {(int(a), int(r), int(s)) for part in join_above(anchors, rows, lowest) for a, r, s in zip(*part)}
        assert found == {(a, r, int(exact[a, r])) for a, r in zip(*map(np.ndarray.tolist, np.nonzero(exact >= lowest[:, None])))}
