"""Benchmark passages against a plain scan of every window at every place."""

import random
import re

import pytest

from ticketsmith.llm import decontamination as dec


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        n = min(window, len(own))
        for s in range(len(own) - n + 1 if own else 0):
            for at in range(len(doc) - n + 1):
                if doc[at:at + n] == own[s:s + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.fixture(scope="module")
def made_up():
    """Made-up items and documents over few words, so that windows overlap and repeat."""
    rnd = random.Random(3)
    text = lambda n: " ".join(rnd.choice(["ab", "Cd,", "é1", "x"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([20, 13, 14, 5, 3, 30, 13])]
    items += [(7, None), (8, ""), (9, "?!"), (10, items[0][1])]
    docs = [(i, text(rnd.choice([0, 2, 12, 40]))) for i in range(30)]
    docs += [(30, None), (31, "... !"), (32, "q " * 500 + items[0][1] + " q" * 500),
             (33, items[5][1].upper()), (33, items[5][1].upper())]
    return docs, items


@pytest.mark.parametrize("at_once", [500_000, 30])
def test_matches_plain_scan(spark, made_up, monkeypatch, at_once):
    monkeypatch.setattr(dec, "ITEM_WORDS_AT_ONCE", at_once)
    docs, items = made_up
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = dec.find_benchmark_passages(frame, bench).withColumn("n_hit", dec.hit_words()).collect()
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.found_items) for r in found)
    assert got == sorted((i, *expected(t, items)) for i, t in docs)


def test_empty_tables(spark, made_up):
    docs, items = made_up
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert dec.find_benchmark_passages(frame.limit(0), bench).count() == 0
    clean = dec.find_benchmark_passages(frame, bench.limit(0)).collect()
    assert len(clean) == len(docs) and not any(r.hit_spans or r.found_items for r in clean)


def test_one_word_in_twenty_contaminates(spark):
    rows = spark.createDataFrame([(1, 20), (1, 21), (0, 0), (0, 5)], "hit long, n long")
    assert [r[0] for r in rows.select(dec.is_contaminated(rows.hit, rows.n)).collect()] == [True, False, False, False]
