"""Near-duplicates by MinHash bands and odd sketches against a comparison of all pairs, on made-up texts."""

import random

import numpy as np

from ticketsmith.llm import near_duplicates as nd
from ticketsmith.llm.batches import only_rows

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne", "ra") for b in ("dor", "fin", "gal", "tes", "von", "xu", "zil")]


def word_sets(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(docs, percent=85):
    sets = [word_sets(text) for _, text in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(docs[i][0] for i in range(len(docs)) if group[i] == g) for g in set(group)}
    return sorted((docs[i][0], len(sets[i]), smallest[group[i]], docs[i][0] == smallest[group[i]]) for i in range(len(docs)))


def edited(rnd, text, n):
    words = text.split()
    for _ in range(n):
        words[rnd.randrange(len(words))] = rnd.choice(WORDS) + "x"
    return " ".join(words)


def test_groups_match_plain_comparison(spark):
    rnd = random.Random(5)
    texts = [None, "", " \n", "one two", "One  TWO", "a b c d e", "x " * 300, "É b c d e", "é b c d e"]
    for size in (7, 30, 60, 200, 600):
        for _ in range(3):
            base = " ".join(rnd.choice(WORDS) for _ in range(size))
            texts += [base, base, base.upper()] + [edited(rnd, base, rnd.randint(0, max(1, size // 30))) for _ in range(8)]
            chain = base  # each copy is close to the one before it, but not to the first
            texts += [chain := edited(rnd, chain, max(1, size // 80)) for _ in range(6)]
    docs = list(enumerate(texts)) + [(9, texts[9]), (9, "another text under a used id")]
    rnd.shuffle(docs)
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], "doc_id long, text string, kept string, band string")
    found = nd.group_near_duplicates(frame)
    assert found.columns == ["doc_id", "text", "band", "n_shingles", "component_id", "kept"]
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found.collect()) == plain_groups(docs)
    assert nd.group_near_duplicates(frame.limit(0)).count() == 0


def test_large_family_in_cells(spark, monkeypatch):
    """Copies of one text of which many are too unlike the leading one."""
    monkeypatch.setattr(nd, "CELL_ROWS", 7)
    rnd = random.Random(6)
    base = " ".join(rnd.choice(WORDS) for _ in range(80))
    docs = [(i, edited(rnd, base, rnd.randint(1, 3))) for i in range(120)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in nd.group_near_duplicates(frame).collect())
    assert found == plain_groups(docs)


def test_sketch_keeps_every_pair_that_is_similar_enough():
    rnd, bounds = np.random.default_rng(7), nd.widest_differences()
    near, far = [], []
    for size in (20, 200, 2000, 20_000):
        values = rnd.integers(0, 2 ** 63, 3 * size, np.uint64) * np.uint64(2)
        one = np.sort(values[:size])
        for different, found in ((int(size * 0.08), near), (int(size * 0.4), far)):
            other = np.sort(np.concatenate([values[different:size], values[size:size + different]]))
            bits = int(np.bitwise_count(nd.odd_sketch(one) ^ nd.odd_sketch(other)).sum())
            found.append(bits <= bounds[min(nd.RANGES, -(-100 * size // nd.PERCENT))])
    assert all(near) and not any(far[1:])


def test_wanted_rows_are_found_without_a_shuffle(spark, capsys):
    numbers = [0, 1, 63, 64, 130, 2 ** 33, 2 ** 33 + 63, 2 ** 40 + 5]
    rows = spark.createDataFrame([(n, f"text {n}") for n in numbers + [130]], "row long, text string")
    wanted = spark.createDataFrame([(n,) for n in (63, 63, 130, 2 ** 33 + 63, 7)], "row long")
    found = only_rows(rows, wanted)
    assert sorted(found.collect()) == [(n, f"text {n}") for n in (63, 130, 130, 2 ** 33 + 63)]
    found.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
