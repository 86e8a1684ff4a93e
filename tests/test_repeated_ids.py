"""Tickets and passages that share an id keep their keys and row counts."""

from pyspark.sql import functions as F

from ticketsmith.functions.dates import normalize_timestamp
from ticketsmith.operators import fusion, tables
from ticketsmith.operators.prepare import derive_subject
from ticketsmith.schemas import GOLD_FIELDS, TICKET_FIELDS


def test_attached_text_adds_no_rows(spark):
    hits = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "z")], "query_id int, chunk_id string")
    hits = hits.withColumn("ticket_id", F.lit(None).cast("string"))
    chunks = spark.createDataFrame([("a", "T-1", "y"), ("a", "T-1", "x"), ("b", "T-2", "w"), ("c", "T-3", "v")],
                                   "chunk_id string, ticket_id string, text string")
    rows = fusion.attach_passages(hits, chunks).orderBy("query_id").collect()
    assert [(r.query_id, r.ticket_id, r.text) for r in rows] == [
        (1, "T-1", "x"), (2, "T-1", "x"), (3, "T-2", "w"), (4, None, None)]


def test_second_gold_merge_adds_only_rows_without_id(spark):
    ticket = lambda i, body: dict.fromkeys(TICKET_FIELDS, "x") | {"ticket_id": i, "body": body}
    silver = spark.createDataFrame([ticket("T-1", "a"), ticket("T-1", "b"), ticket("T-2", "c"), ticket(None, "d")],
                                   ", ".join(f"{c} string" for c in TICKET_FIELDS))
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in GOLD_FIELDS))
    ids = lambda df: sorted(str(r.ticket_id) for r in df.collect())
    once = tables.gold_upsert(empty, silver)
    assert ids(once) == ["None", "T-1", "T-2"]
    assert ids(tables.gold_upsert(once, silver)) == ["None", "None", "T-1", "T-2"]


def test_subject_keeps_a_final_line_feed(spark):
    row = spark.createDataFrame([("Router", "\n")], "p string, c string").select(
        derive_subject(F.col("p"), F.col("c")).alias("s")).first()
    assert row.s == "Router - \n"


def test_dates_do_not_depend_on_the_session_zone(spark):
    dates = ["2026-05-01T10:00+03:00", "2026-05-01 10:00", "2026-05-01", "05/02/2026", "03 May 2026 08:09",
             "2026-05-01T10:00:01.25Z", "2026-02-30", None]
    want = ["2026-05-01T07:00:00+00:00", "2026-05-01T10:00:00+00:00", "2026-05-01T00:00:00+00:00",
            "2026-05-02T00:00:00+00:00", "2026-05-03T08:09:00+00:00", "2026-05-01T10:00:01.250000+00:00", "none", "none"]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, d string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.orderBy("i").select(normalize_timestamp("d", "none")).collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
