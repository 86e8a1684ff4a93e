"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from ticketsmith.plans import audit, ingest, retrieval, tables
from ticketsmith.plans.reference_sql import oracle_queries

JOBS = {
    "gold_document": retrieval.gold_document,
    "quality_gate": tables.quality_gate,
    "expect_not_null": tables.expect_not_null,
    "expect_unique": tables.expect_unique,
    "expect_in_set": tables.expect_in_set,
    "run_audit": audit.run_audit,
    "stage_summary": audit.stage_summary,
    "duplicate_deliveries": ingest.duplicate_deliveries,
    "vector_search": retrieval.vector_search,
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row if not isinstance(x, float))


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    tables_dir = os.path.join(data_dir, scale)
    sql = oracle_queries()[name]
    cols, want = _duck(tables_dir, sql)
    got_df = JOBS[name](spark, tables_dir)
    got = [tuple(r[c] for c in cols) for r in got_df.collect()]
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)
