"""Jobs that carry rows along unchanged or nearly so, compared with their input row by row."""

import json
import os

import pandas as pd
import pytest

from ticketsmith.functions.text import NULL_TOKENS
from ticketsmith.plans import ingest, prepare, tables
from ticketsmith.schemas import EXPORT_COLUMNS, TICKET_FIELDS


def rows_of(frame, columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def export(small_tables):
    path = os.path.join(small_tables, "ticket_export.parquet")
    return pd.read_parquet(path).astype(object).where(lambda t: t.notna(), None)


def test_csv_keeps_every_cell(spark, small_tables, export):
    found = prepare.csv_scan(spark, small_tables).orderBy("record_no").collect()
    assert len(found) == len(export)
    for row, line in zip(found, export.to_dict("records")):
        assert [row[c] or "" for c in EXPORT_COLUMNS] == [line[c] or "" for c in EXPORT_COLUMNS]


def test_columns_are_renamed_and_lines_without_body_dropped(spark, small_tables, export):
    renamed = ["line_no", "ticket_id", "customer", "body", "created_at"]
    source = ["ticket_id", "customer_name", "issue_description", "ticket_created_date"]
    lines = [(n, *line) for n, line in enumerate(export[source].itertuples(index=False, name=None))]
    assert rows_of(prepare.map_columns(spark, small_tables), renamed) == sorted(lines, key=repr)
    kept = [(n, body) for n, _, _, body, _ in lines if body is not None and body not in NULL_TOKENS]
    assert rows_of(prepare.drop_null_body(spark, small_tables), ["line_no", "body"]) == sorted(kept, key=repr)


def test_published_values_hold_the_prepared_tickets(spark, small_tables):
    tickets = {r.line_no: r for r in prepare.prepared(spark, small_tables).collect()}
    messages = prepare.publish_tickets(spark, small_tables).collect()
    assert sorted(m.line_no for m in messages) == sorted(tickets)
    for m in messages:
        ticket = tickets[m.line_no]
        assert m.key == ticket.ticket_id
        assert json.loads(m.value) == {f: ticket[f] for f in TICKET_FIELDS if ticket[f] is not None}


def test_topic_is_received_whole(spark, small_tables):
    columns = ["key", "value", "partition", "offset", "timestamp"]
    assert rows_of(ingest.message_source(spark, small_tables), columns) == rows_of(ingest.messages(spark, small_tables), columns)


def test_cleansing_trims_spaces_only(spark, small_tables):
    place = ["partition", "offset"]
    raw = {(r.partition, r.offset): r for r in tables.valid_batch(spark, small_tables).collect()}
    found = tables.silver_cleanse(spark, small_tables).collect()
    assert len(found) == len(raw)
    for row in found:
        before = raw[tuple(row[c] for c in place)]
        assert (row.subject, row.body, row.category) == (before.subject.strip(" "), before.body.strip(" "), before.category.lower())
        assert (row.ticket_id, row.customer, row.created_at) == (before.ticket_id, before.customer, before.created_at)


def test_summaries_count_each_message_once(spark, small_tables):
    checked = ingest.validated(spark, small_tables).select("partition", "key", "error", "timestamp").collect()
    by_error, by_outcome = {}, {}
    for m in checked:
        by_outcome.setdefault((m.partition, m.error or "valid"), []).append(m)
        if m.error:
            by_error.setdefault(m.error, []).append(m)
    assert {tuple(r) for r in ingest.dead_letter_summary(spark, small_tables).collect()} == {
        (error, len(ms), len({m.key for m in ms} - {None}), min(m.timestamp for m in ms), max(m.timestamp for m in ms))
        for error, ms in by_error.items()}
    assert {tuple(r) for r in ingest.stream_route_counts(spark, small_tables).collect()} == {
        (*outcome, len(ms)) for outcome, ms in by_outcome.items()}
