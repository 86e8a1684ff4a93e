"""Ticket histories, index updates, citations and search quality on made-up tickets, against plain versions."""

import json
import math
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from ticketsmith.operators.answers import answer_grounding
from ticketsmith.operators.history import ticket_history
from ticketsmith.operators.vectors import search_quality
from ticketsmith.plans.ingest import LandingSchemaError, check_landing
from ticketsmith.schemas import BRONZE_SCHEMA
from ticketsmith.session import new_work_dir


@pytest.mark.parametrize("stretches", [1, 7])
def test_history_matches_a_walk_through_each_ticket(spark, stretches):
    rnd = random.Random(1)
    rows = [(rnd.randrange(3), n, rnd.randrange(200), "T-1" if rnd.random() < 0.6 else f"T-{rnd.randrange(20)}", rnd.choice("ab"))
            for n in range(400)]
    frame = spark.createDataFrame(rows, "partition int, offset long, s long, ticket_id string, body string")
    frame = frame.select("partition", "offset", F.timestamp_seconds("s").alias("timestamp"), "ticket_id", F.lit("c").alias("customer"),
                         F.lit("s").alias("subject"), "body", F.lit("other").alias("category"), F.lit("").alias("created_at"))
    expected = []
    for ticket, messages in groupby(sorted(rows, key=lambda r: (r[3], r[2], r[0], r[1])), key=lambda r: r[3]):
        last_of_each_time = {s: body for _, _, s, _, body in messages}
        versions = [(s, body) for (s, body), before in zip(last_of_each_time.items(), [None, *last_of_each_time.values()]) if body != before]
        expected += [(ticket, n, s, end, body) for n, ((s, body), end) in
                     enumerate(zip(versions, [s for s, _ in versions[1:]] + [None]), 1)]
    found = ticket_history(frame, stretches).select("ticket_id", "version_no", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "body")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert ticket_history(spark.createDataFrame([], BRONZE_SCHEMA)).count() == 0


def test_citations(spark):
    cases = {"[T-12, T-7] and [see T-12 and T-7]": ["T-12", "T-7"], "[T-12-c0]": ["T-12"], "T-12 (T-12) [t-12] [RefT-12] [T-12": [],
             None: [], "": [], "[a\nT-3] [T-é] [T-1] T-9]": ["T-3", "T-1"]}
    rows = [(n, answer, ["T-7", None, "T-7", "T-1"]) for n, answer in enumerate(cases)] + [(99, "[T-1]", [])]
    found = answer_grounding(spark.createDataFrame(rows, "query_id long, answer string, sources array<string>")).collect()
    for row, ids in zip(sorted(found), [*cases.values(), ["T-1"]]):
        wrong = [i for i in ids if i not in ("T-7", "T-1") or row.query_id == 99]
        share = (len(ids) - len(wrong)) / len(ids) if ids else None
        assert tuple(row)[1:] == (len(ids), len(ids) - len(wrong), share, wrong)


def test_search_quality(spark):
    rnd = np.random.default_rng(4)
    passages = [(f"T-{i}-c0", f"T-{i}", 0, [float(x) for x in rnd.normal(size=3)]) for i in range(15)] + [("odd", "T-x", 0, [1.0])]
    judged = [(1, p[0], float(rnd.integers(-2, 9))) for p in passages] + [(2, "T-3-c0", 4.0), (3, "T-3-c0", -1.0), (4, "odd", 3.0), (5, "none", 3.0)]
    questions = [(q, [1.0, 0.5, -0.5]) for q in range(1, 6)]
    found = {r.query_id: r for r in search_quality(
        spark.createDataFrame(judged, "query_id long, chunk_id string, score double"),
        spark.createDataFrame(questions, "query_id long, embedding array<float>"),
        spark.createDataFrame(passages, "chunk_id string, ticket_id string, chunk_idx int, embedding array<float>")).collect()}
    assert set(found) == {1, 2, 3} and (found[2].ndcg, found[3].ndcg, found[3].judged) == (1.0, None, 1)
    relevance = {c: max(s, 0.0) for q, c, s in judged if q == 1}
    order = sorted(passages[:15], key=lambda p: -float(np.dot(p[3], questions[0][1])))
    gain = lambda values: sum(v / math.log2(n + 1) for n, v in enumerate(values[:10], 1))
    assert found[1].judged == 15
    assert found[1].dcg == pytest.approx(gain([relevance[p[0]] for p in order]))
    assert found[1].ideal_dcg == pytest.approx(gain(sorted((relevance[p[0]] for p in order), reverse=True)))


def test_landing_lines_that_do_not_fit(spark):
    good = {"partition": 0, "offset": 5, "ticket_id": "T-1", "customer": "a", "subject": "b", "body": "c", "category": "other",
            "created_at": "", "message_time": None}
    missing = {k: v for k, v in good.items() if k != "body"}
    bad = [json.dumps(x) for x in (missing, good | {"more": 1}, good | {"partition": 3_000_000_000}, good | {"ticket_id": None},
                                   good | {"body": 7}, [1])] + [json.dumps(good) + " {}", '{"partition"']
    for line in [json.dumps(good), *bad]:
        folder = f"{new_work_dir(spark, 'test-landing')}/lines"
        spark.createDataFrame([(line,)], "value string").write.text(folder)
        if line in bad:
            with pytest.raises(LandingSchemaError):
                check_landing(spark, folder)
        else:
            check_landing(spark, folder)
