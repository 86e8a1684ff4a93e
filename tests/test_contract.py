import json

from ticketsmith.functions.contract import accept_repeated_keys, parsed_value
from ticketsmith.functions.contract import contract_error as error_column
from ticketsmith.operators import messages as MS

# A made-up ticket used only by these tests.
VALID = {"ticket_id": "T-1", "customer": "Ann", "subject": "Router - Bug", "body": "It broke.",
         "category": "billing", "created_at": "2026-03-05T00:00:00+00:00"}


def _with(**changes):
    t = dict(VALID)
    for k, v in changes.items():
        if v is _DROP:
            t.pop(k)
        else:
            t[k] = v
    return json.dumps(t)


_DROP = object()


def _errors(spark, values, check_date_time=False):
    accept_repeated_keys(spark)
    rows = spark.createDataFrame(list(enumerate(values)), "i int, value string")
    found = rows.select("i", error_column(parsed_value("value"), check_date_time).alias("error")).collect()
    return [r.error for r in sorted(found)]


def test_error_codes_in_order(spark):
    cases = [
        (json.dumps(VALID), None),
        (None, "malformed"),
        (json.dumps(VALID)[:-1], "malformed"),
        (json.dumps(VALID) + " x", "malformed"),
        (json.dumps(VALID) + " \n", None),
        ("{'ticket_id': 'T-1'}", "malformed"),
        ('{"ticket_id": NaN}', "malformed"),
        ("[1]", "not_object"),
        ("42", "not_object"),
        ("null", "not_object"),
        (_with(customer=_DROP), "required"),
        (_with(priority="high"), "additional"),
        (_with(subject=5), "type"),
        (_with(customer=None), "type"),
        (_with(ticket_id="X-1"), "pattern"),
        (_with(ticket_id="T-"), "pattern"),
        (_with(ticket_id="T-1.0"), "pattern"),
        (_with(ticket_id="T-1\r"), "pattern"),
        (_with(ticket_id="T-1\n"), None),
        (_with(body=""), "min_length"),
        (_with(body=" "), None),
        (_with(category="Billing"), "enum"),
        (_with(category="billing "), "enum"),
        (_with(created_at="yesterday"), None),
        ("", "malformed"),
        (json.dumps(VALID) + "," + json.dumps(VALID), "malformed"),
        (json.dumps(VALID) + "], [1", "malformed"),
        (json.dumps(VALID) + '}, {"v": 1', "malformed"),
        (json.dumps(VALID).replace("Ann", "A\tn"), "malformed"),
        ("{}", "required"),
        (_with(customer={"name": "Ann"}), "type"),
        (_with(customer="Änn \U0001f600"), None),
    ]
    assert _errors(spark, [value for value, _ in cases]) == [code for _, code in cases]
    assert _errors(spark, [_with(created_at="yesterday"), json.dumps(VALID)], check_date_time=True) == ["format", None]


def test_checking_needs_no_python(spark):
    df = spark.createDataFrame([], "partition int, offset long, key string, value string, timestamp timestamp")
    plan = MS.valid_tickets(MS.validate(df))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "from_json" in plan.lower() and plan.lower().count("from_json") == 1


def test_repeated_key_judged_on_last_value(spark):
    last_wrong = json.dumps(VALID)[:-1] + ', "category": "misc"}'
    text = json.dumps(dict(VALID, category="misc"))[:-1] + ', "category": "other"}'
    assert _errors(spark, [last_wrong, text]) == ["enum", None]
    df = spark.createDataFrame([(0, 1, "k", text, None)],
                               "partition int, offset long, key string, value string, timestamp timestamp")
    row = MS.valid_tickets(MS.validate(df)).first()
    assert row.category == "other"


def test_route_every_record_once(spark):
    rows = [(0, i, "k", v, None) for i, v in enumerate([json.dumps(VALID), "[1]", None, _with(body="")])]
    df = spark.createDataFrame(rows, "partition int, offset long, key string, value string, timestamp timestamp")
    routed = MS.route(MS.validate(df)).orderBy("offset").collect()
    assert [r.route for r in routed] == ["landing", "dead_letter", "dead_letter", "dead_letter"]
    assert [r.error for r in routed] == [None, "not_object", "malformed", "min_length"]
    letters = MS.dead_letters(MS.validate(df)).orderBy("offset").collect()
    assert [r.payload for r in letters] == ["[1]", None, _with(body="")]
