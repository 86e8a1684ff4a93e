import json

from pyspark import TaskContext
from pyspark.sql import functions as F

from ticketsmith.functions.dates import normalize_timestamp
from ticketsmith.operators import prepare as P
from ticketsmith.session import new_work_dir
from ticketsmith.sources.files import write_json_array


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_normalize_category(spark):
    cases = {" Billing Inquiry ": "billing", "BUG": "technical", "refund request": "other", None: "other",
             "Password": "account", "　payment\t": "billing", "NA": "other", "": "other"}
    for raw, want in cases.items():
        assert _one(spark, P.normalize_category, raw) == want


def test_derive_subject(spark):
    df = spark.createDataFrame([("Router", "Bug"), (None, "Bug"), (None, "-"), ("NA", None), (" Hub ", "\tX")],
                               "p string, c string")
    got = [r.s for r in df.select(P.derive_subject("p", "c").alias("s")).collect()]
    assert got == ["Router - Bug", "Bug", "Support Ticket", "other", "Hub - \tX"]


def test_derive_ticket_id_and_defaults(spark):
    df = spark.createDataFrame([(0, "123.0", None, "  body "), (1, None, "  ", "　x\n"), (2, "NA", " Zoë ", None)],
                               "line_no long, id string, cust string, body string")
    rows = df.select(P.derive_ticket_id("id", "line_no").alias("t"),
                     *[c.alias(n) for c, n in zip(P.default_and_strip("cust", "body"), ("c", "b"))]).collect()
    assert rows[0].t == "T-123.0"
    assert rows[1].t.startswith("T-") and len(rows[1].t) == 18 and rows[1].t[2:] == rows[1].t[2:].upper()
    assert rows[1].t != rows[2].t
    assert [r.c for r in rows] == ["Unknown", "", "Zoë"]
    assert [r.b for r in rows] == ["body", "x", None]


def test_normalize_timestamp(spark):
    cases = {
        "2024-03-05": "2024-03-05T00:00:00+00:00",
        "soon": "2026-01-01T00:00:00+00:00",
        None: "2026-01-01T00:00:00+00:00",
        "2024-03-05T10:00:00+03:00": "2024-03-05T07:00:00+00:00",
        "2026-04-20 23:38:46": "2026-04-20T23:38:46+00:00",
        "05/17/2026": "2026-05-17T00:00:00+00:00",
        "16 Jun 2026 06:55": "2026-06-16T06:55:00+00:00",
        "2026-02-30": "2026-01-01T00:00:00+00:00",
        " 2026-03-05T10:00:00.5Z ": "2026-03-05T10:00:00.500000+00:00",
        "": "2026-01-01T00:00:00+00:00",
    }
    for raw, want in cases.items():
        assert _one(spark, normalize_timestamp, raw) == want, raw


def test_head_sample_keeps_first_rows(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "line_no").repartition(5)
    assert [r.line_no for r in P.head_sample(df, 7).collect()] == list(range(7))


def test_json_array_is_prepared_by_many_tasks(spark):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    rows = spark.range(0, 40, 1, 4).select("id", (-F.col("id")).alias("line"), task("id").alias("task"))
    for order_col, want in ((None, list(range(40))), ("line", list(range(39, -1, -1)))):
        path = f"{new_work_dir(spark, 'test-json')}/rows"
        write_json_array(rows, path, order_col)
        (text,) = spark.read.text(path, wholetext=True).collect()
        written = json.loads(text.value)
        assert [r["id"] for r in written] == want
        assert len({r["task"] for r in written}) == 4
