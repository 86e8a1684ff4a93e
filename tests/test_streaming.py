import json

from ticketsmith.plans.ingest import check_landing, LandingSchemaError
from ticketsmith.session import new_work_dir


def _msg(i, valid=True):
    # Made-up tickets for the stream tests.
    ticket = {"ticket_id": f"T-{i}", "customer": "Ann", "subject": "S", "body": "B",
              "category": "other" if valid else "Other", "created_at": "2026-01-01"}
    return (f"T-{i}", json.dumps(ticket), i % 2, i, None)


def test_landing_drift_is_refused(spark):
    work = new_work_dir(spark, "test-drift")
    good = {"partition": 0, "offset": 1, "ticket_id": "T-1", "customer": "a", "subject": "s", "body": "b",
            "category": "other", "created_at": "c"}
    for bad in (dict(good, extra="x"), dict(good, offset="one"), dict(good, ticket_id=None)):
        path = f"{work}/case-{len(bad)}-{bad.get('ticket_id')}-{bad['offset']}"
        spark.createDataFrame([(json.dumps(good),), (json.dumps(bad),)], "value string").write.text(path)
        try:
            check_landing(spark, path)
            raised = False
        except LandingSchemaError:
            raised = True
        assert raised, bad
    path = f"{work}/broken"
    spark.createDataFrame([(json.dumps(good)[:-2],)], "value string").write.text(path)
    try:
        check_landing(spark, path)
        raise AssertionError("unreadable line accepted")
    except LandingSchemaError:
        pass
