import numpy as np
import pyarrow as pa

from ticketsmith.operators import blocks
from ticketsmith.operators import vectors as V


def test_ties_and_small_corpus_and_many_partitions(spark):
    # Two identical passages tie; corpus order (ticket id, then chunk index) decides.
    rows = [("b-c0", "b", 0, [1.0, 0.0]), ("a-c1", "a", 1, [1.0, 0.0]), ("a-c0", "a", 0, [0.0, 1.0]),
            ("odd", "z", 0, [1.0, 0.0, 0.0])]
    pv = spark.createDataFrame(rows, "chunk_id string, ticket_id string, chunk_idx int, embedding array<float>")
    qv = spark.createDataFrame([(7, [1.0, 0.0])], "query_id long, embedding array<float>")
    for parts in (1, 3):
        got = V.vector_search(pv.repartition(parts), qv, 10).orderBy("rank").collect()
        assert [(r.chunk_id, r.vector_score) for r in got] == [("a-c1", 1.0), ("b-c0", 1.0), ("a-c0", 0.0)]


def test_search_of_many_copies_and_several_steps():
    # Copies tie with the tenth best; a vector beyond the range of single precision has no product.
    rng = np.random.default_rng(1)
    stored = rng.normal(size=(2 * V._PASSAGES_PER_STEP + 100, 4))
    stored[::3] = stored[0]
    stored[5] = np.inf
    asked = np.concatenate([stored[:1], rng.normal(size=(3, 4))])
    near = stored.astype(np.float32)
    row, place, score = V._search_vectors(asked, stored, near, float(np.linalg.norm(np.delete(stored, 5, 0), axis=1).max()), 10)
    for i, vector in enumerate(asked):
        exact = np.round(np.nan_to_num(stored, posinf=0) @ vector, 6)
        exact[5] = -np.inf
        want = np.lexsort((np.arange(len(stored)), -exact))[:10]
        assert place[row == i].tolist() == want.tolist() and score[row == i].tolist() == exact[want].tolist()


def test_every_question_meets_every_passage_once(spark):
    # However many questions there are, a task holds a bounded number of them.
    cells = blocks.meet_in_blocks(
        spark.range(50).withColumnRenamed("id", "query_id"), spark.range(70).withColumnRenamed("id", "chunk_id"), 10, 5,
        lambda q, p: pa.table({"pairs": pa.array([q.num_rows * p.num_rows], pa.int64())}), "pairs long").collect()
    assert len(cells) > 20 and sum(r.pairs for r in cells) == 50 * 70


def test_rarely_set_flags_are_found_at_any_place():
    for shape in ((3, 7), (4, 16), (1, 5)):
        flags = np.zeros(shape, bool)
        assert blocks.true_places(flags).tolist() == []
        flags[0, 4] = flags[-1, 0] = flags[-1, -1] = True
        assert blocks.true_places(flags).tolist() == np.flatnonzero(flags).tolist()
