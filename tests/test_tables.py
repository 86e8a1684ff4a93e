import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ticketsmith.operators import tables as TB
from ticketsmith.schemas import BRONZE_SCHEMA, TICKET_SCHEMA
from ticketsmith.session import new_work_dir

SIX = "ticket_id string, customer string, subject string, body string, category string, created_at string"


def _t(i, v):
    return (i, v, "s", "b", "other", "c")


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([_t("T-1", "a"), _t("T-2", "b"), _t(None, "n")], SIX)
    batch = spark.createDataFrame(
        [(0, 1, None, *_t("T-2", "c")), (0, 2, None, *_t("T-3", "d")), (0, 3, None, *_t("T-2", "e"))],
        "partition int, offset long, timestamp timestamp, " + SIX)
    source = TB.dedupe_by_key(batch).select(*TICKET_SCHEMA.fieldNames())
    merged = TB.merge_by_key(target, source)
    got = sorted((r.ticket_id or "", r.customer) for r in merged.collect())
    assert got == [("", "n"), ("T-1", "a"), ("T-2", "e"), ("T-3", "d")]
    again = sorted((r.ticket_id or "", r.customer) for r in TB.merge_by_key(merged, source).collect())
    assert again == got


def test_duplicate_target_ids_are_each_replaced(spark):
    target = spark.createDataFrame([_t("T-1", "a"), _t("T-1", "b")], SIX)
    source = spark.createDataFrame([_t("T-1", "z")], SIX)
    assert sorted(r.customer for r in TB.merge_by_key(target, source).collect()) == ["z", "z"]


def test_dedupe_across_partitions_uses_time(spark):
    rows = [(0, 9, "2026-01-01 00:00:00", *_t("T-1", "old")), (1, 2, "2026-02-01 00:00:00", *_t("T-1", "new")),
            (0, 1, "2026-03-01 00:00:00", *_t("T-2", "x")), (0, 5, "2026-01-01 00:00:00", *_t("T-2", "y"))]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp string, " + SIX) \
        .withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    got = {r.ticket_id: r.customer for r in TB.dedupe_by_key(df).collect()}
    assert got == {"T-1": "new", "T-2": "y"}


def test_bronze_appends_once_and_refuses_drift(spark):
    bronze = TB.AppendOnceTable(spark, f"{new_work_dir(spark, 'test-bronze')}/bronze", BRONZE_SCHEMA)
    batch = spark.createDataFrame([(0, 1, None, *_t("T-1", "a"))], BRONZE_SCHEMA)
    assert bronze.append(batch, "1")
    assert not bronze.append(batch, "1")
    with pytest.raises(TB.SchemaMismatchError):
        bronze.append(batch.withColumn("extra", F.lit(1)), "2")
    with pytest.raises(TB.SchemaMismatchError):
        bronze.append(batch.withColumn("offset", F.col("offset").cast("string")), "3")
    assert bronze.read().count() == 1


def test_versioned_table_create_then_merge(spark):
    table = TB.VersionedTable(spark, f"{new_work_dir(spark, 'test-silver')}/silver", TICKET_SCHEMA)
    assert not table.exists()
    table.upsert(spark.createDataFrame([_t("T-1", "a")], SIX))
    table.upsert(spark.createDataFrame([_t("T-1", "b"), _t("T-2", "c")], SIX))
    assert sorted((r.ticket_id, r.customer) for r in table.read().collect()) == [("T-1", "b"), ("T-2", "c")]
    assert table.versions() == [1, 2]


def test_tables_are_stored_with_zstd(spark):
    path = f"{new_work_dir(spark, 'compressed')}/rows"
    assert TB.write_counted(spark.createDataFrame([_t("T-1", "a"), _t("T-2", "b")], SIX), path) == 2
    parts = [pq.ParquetFile(f).metadata for f in glob.glob(f"{path}/*.parquet")]
    assert {m.row_group(i).column(0).compression for m in parts for i in range(m.num_row_groups)} == {"ZSTD"}
