"""The filter audit against every order played out document by document.

All texts are made up for the tests.
"""

import re
from collections import defaultdict
from itertools import combinations, permutations
from math import factorial

from ticketsmith.llm.filter_audit import audit_filters, share_weights, text_failures

LONG = " ".join(f"w{i}" for i in range(250))
DOCS = [
    (1, "web", LONG), (2, "web", LONG), (3, None, LONG), (4, "", "short text"), (5, "web", None), (6, "web", ""),
    (7, "book", "A B C " * 100), (8, "book", LONG + " 5 % & more"), (9, "book", "same word " * 150), (10, "book", LONG.upper()),
    (11, "web", "tab\tand\x0bline\nends | "), (12, "web", " é " * 210), (12, "book", LONG + " other"), (None, "web", "short text"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (6, None, None), (7, 1, 1), (7, 0, 0), (99, 1, 1)]


def failed_filters(docs):
    """For each row, the letters of the filters it fails, by their plain definitions."""
    smallest = {}
    for doc_id, _, text in docs:
        if doc_id is not None:
            smallest[text or ""] = min(smallest.get(text or "", doc_id), doc_id)
    rows = []
    for doc_id, _, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rows.append({letter for letter, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": doc_id is not None and smallest[text] < doc_id}.items() if fails})
    return rows


def played_out(docs, labels):
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, t in labels if t == 1}
    parts = defaultdict(list)
    for (doc_id, part, _), failed in zip(docs, failed_filters(docs)):
        parts[part or ""].append((doc_id, failed))
    steps, shares = {}, defaultdict(int)
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for number, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                shares[part, letter] += len(gone)
                steps[part, "".join(order), number] = (
                    len(left), len(gone), sum(letter in f for _, f in rows) - len(gone), sum(f == {letter} for _, f in rows),
                    sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone))
    return {(p, o, n): (*counts, shares[p, o[n - 1]]) for (p, o, n), counts in steps.items()}


def test_audit_matches_every_order_played_out(spark):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, source string, text string, failed string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, labels).collect()}
    assert found == played_out(DOCS, LABELS)
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert audit_filters(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def test_shares_equal_the_marginal_average():
    players = range(5)
    for i, weights in enumerate(share_weights()):
        for size in range(5):
            for others in combinations([p for p in players if p != i], size):
                coalition = sum(1 << p for p in others)
                weight = factorial(size) * factorial(4 - size)
                assert weights[coalition | 1 << i] * factorial(5) == weight
                assert weights[coalition] * factorial(5) == -weight or not coalition


def test_very_long_text():
    assert text_failures("word " * 2_000_000) == 2
    assert text_failures(None) == text_failures(" ") == 1
