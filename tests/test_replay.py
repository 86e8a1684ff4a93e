"""Replayed dead letters and traced export lines; all tickets are made up for the tests."""

import json

from ticketsmith.operators.messages import validate
from ticketsmith.operators.replay import replay_dead_letters, replayed_messages
from ticketsmith.schemas import MESSAGE_SCHEMA, TICKET_FIELDS

GOOD = {"ticket_id": "T-1", "customer": "Ann", "subject": "s", "body": "b \"é\"\n", "category": "billing", "created_at": "then"}


def test_dead_letters_are_repaired_once(spark):
    without = lambda *names, **changes: json.dumps({k: v for k, v in GOOD.items() if k not in names} | changes)
    dates = "2026-01-01T00:00:00+00:00"
    cases = [  # value, outcome, error, fields that differ from GOOD
        (without("customer", "subject", "created_at", ticket_id="T-2"), "replayed", None,
         {"ticket_id": "T-2", "customer": "Unknown", "subject": "Support Ticket", "created_at": dates}),
        (without(ticket_id="T-3", customer=None, subject="", created_at=None, category=" Refund "), "replayed", None,
         {"ticket_id": "T-3", "customer": "Unknown", "subject": "Support Ticket", "created_at": dates}),
        (without(ticket_id="T-4", more=[1], category=None), "replayed", None, {"ticket_id": "T-4", "category": "other"}),
        (without(more=1), "superseded", None, {}),
        (without("category", ticket_id="T-5")[:-1] + ', "customer": 7, "customer": " "}', "replayed", None,
         {"ticket_id": "T-5", "customer": " ", "category": "other"}),
        (without(category=7), "rejected", "type", None), (without(customer=7), "rejected", "type", None),
        (without("body"), "rejected", "required", None), (without(body=None), "rejected", "type", None),
        (without(body=""), "rejected", "min_length", None), (without(ticket_id="1"), "rejected", "pattern", None),
        ("[1]", "rejected", "not_object", None), ("{} x", "rejected", "malformed", None), (None, "rejected", "malformed", None),
        ("{}", "rejected", "required", None), ("null", "rejected", "not_object", None)]
    rows = [(None, value, 0, n) for n, (value, *_) in enumerate(cases)]
    rows += [("T-1", json.dumps(GOOD), 0, 50), ("T-4", json.dumps(GOOD | {"ticket_id": "T-4"}), 1, 60)]
    topic = spark.createDataFrame([(*r, None) for r in rows], MESSAGE_SCHEMA)
    outcomes = replay_dead_letters(topic)
    found = {r.offset: r for r in outcomes.collect()}
    assert sorted(found) == list(range(len(cases)))
    for n, (value, outcome, error, changes) in enumerate(cases):
        fields = [None] * 6 if changes is None else [(GOOD | changes)[f] for f in TICKET_FIELDS]
        assert (found[n].payload, found[n].outcome, found[n].error, [found[n][f] for f in TICKET_FIELDS]) == (value, outcome, error, fields)
    sent = replayed_messages(outcomes, topic)
    assert [(r.key, r.offset, r.valid) for r in validate(sent).orderBy("offset").collect()] == [
        ("T-2", 51, True), ("T-3", 52, True), ("T-4", 53, True), ("T-5", 55, True)]
    assert replay_dead_letters(topic.limit(0)).count() == 0
