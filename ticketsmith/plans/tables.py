"""Table refresh jobs: Bronze append, Silver merge behind a quality gate, Gold and exports.

The batch is the valid messages of the ticket topic.  Intermediate tables are
written under a fresh folder of the shared work root; Silver and Gold are
versioned tables, so a failed gate leaves the published versions untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import documents as D
from ..operators import quality as Q
from ..operators import tables as TB
from ..operators.messages import valid_tickets, validate
from ..schemas import BRONZE_SCHEMA, GOLD_FIELDS, GOLD_SCHEMA, LANDING_SCHEMA, STAGES, TICKET_FIELDS, TICKET_SCHEMA
from ..session import new_work_dir
from ..sources.files import read_json_lines, write_json_lines
from ..sources.tables import read_table
from .index import build_index
from .store import TicketStore

# Batches split by message time for the two-batch jobs.
BATCH_SPLIT = "2026-06-01 00:00:00"


def valid_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages with partition, offset, timestamp and the six ticket fields."""
    return valid_tickets(validate(read_table(spark, tables_dir, "ticket_messages")))


def silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_silver").select(*TICKET_FIELDS)


def silver_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed batch rows: subject/body space-trimmed, category lower-cased."""
    return TB.silver_cleanse(valid_batch(spark, tables_dir)).select("partition", "offset", *TICKET_FIELDS)


def deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.dedupe_by_key(TB.silver_cleanse(valid_batch(spark, tables_dir)))


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-arrived cleansed version of each ticket in the batch."""
    return deduped(spark, tables_dir).select("ticket_id", "partition", "offset", *TICKET_FIELDS[1:])


def merged_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.merge_by_key(silver_table(spark, tables_dir), deduped(spark, tables_dir).select(*TICKET_FIELDS))


def silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after merging the deduplicated batch, written as a new table version."""
    table = TB.VersionedTable(spark, f"{new_work_dir(spark, 'silver')}/silver", TICKET_SCHEMA)
    table.write(silver_table(spark, tables_dir))
    table.upsert(deduped(spark, tables_dir).select(*TICKET_FIELDS))
    return table.read()


def gold_document_of(silver: DataFrame) -> DataFrame:
    return D.gold_document(silver).select(*GOLD_FIELDS)


def gold_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold of current Silver merged with documents of the refreshed Silver."""
    gold = gold_document_of(silver_table(spark, tables_dir))
    return TB.gold_upsert(gold, merged_silver(spark, tables_dir)).select(*GOLD_FIELDS)


def json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold exported as JSON lines into one folder (replaced on every export) and read back."""
    path = f"{new_work_dir(spark, 'gold-export')}/gold"
    gold = gold_upsert(spark, tables_dir)
    write_json_lines(gold, path, mode="overwrite")
    return read_json_lines(spark, path, GOLD_SCHEMA)


def table_init_and_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create Silver from the first batch (none exists yet), then read it back by path."""
    batch = valid_batch(spark, tables_dir).where(F.col("timestamp") < F.lit(BATCH_SPLIT).cast("timestamp"))
    first = TB.dedupe_by_key(TB.silver_cleanse(batch)).select(*TICKET_FIELDS)
    table = TB.VersionedTable(spark, f"{new_work_dir(spark, 'silver-init')}/silver", TICKET_SCHEMA)
    table.upsert(first)
    return table.read()


def bronze_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the two time batches to an empty Bronze once each (a repeat adds nothing)."""
    batch = valid_batch(spark, tables_dir)
    split = F.lit(BATCH_SPLIT).cast("timestamp")
    bronze = TB.AppendOnceTable(spark, f"{new_work_dir(spark, 'bronze')}/bronze", BRONZE_SCHEMA)
    first = batch.where(F.col("timestamp") < split).select(*BRONZE_SCHEMA.fieldNames())
    second = batch.where(F.col("timestamp") >= split).select(*BRONZE_SCHEMA.fieldNames())
    bronze.append(first, "1")
    bronze.append(second, "2")
    bronze.append(first, "1")
    return bronze.read().select(*LANDING_SCHEMA.fieldNames())


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quality_report(silver_table(spark, tables_dir))


def expect_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.expect_not_null(silver_table(spark, tables_dir))


def expect_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.expect_unique(silver_table(spark, tables_dir))


def expect_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.expect_in_set(silver_table(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four checks on Silver as candidate; the report is written before the gate decides.

    A failing gate raises inside the job; this entry point returns the written
    report either way.
    """
    path = f"{new_work_dir(spark, 'quality')}/report"
    try:
        Q.quality_gate(silver_table(spark, tables_dir), path)
    except Q.QualityGateError:
        pass
    return spark.read.parquet(path)


def _store_with_batch(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[TicketStore, int]:
    """A store that starts from the given Silver, with the topic's valid messages in Bronze, and their number."""
    store = TicketStore(spark, new_work_dir(spark, purpose))
    store.start_from(silver_table(spark, tables_dir))
    return store, store.bronze.append(valid_batch(spark, tables_dir).select(*BRONZE_SCHEMA.fieldNames()), "1")


def refresh_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh from the topic's valid messages; returns the quality report of the candidate.

    If the gate fails, the merge raises and Silver and Gold stay as they were;
    this entry point returns the written report either way.
    """
    store, _ = _store_with_batch(spark, tables_dir, "refresh")
    try:
        store.merge_silver()
        store.merge_gold()
    except Q.QualityGateError:
        pass
    return spark.read.parquet(store.report)


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written by each refresh stage (gate ignored) and passages indexed, counted while writing."""
    store, appended = _store_with_batch(spark, tables_dir, "stage-counts")
    counts = {STAGES[1]: appended, STAGES[2]: store.merge_silver(gate=False), STAGES[3]: store.merge_gold(),
              STAGES[4]: build_index(spark, store.gold.read(), store.index)}
    return spark.createDataFrame(list(counts.items()), "stage string, row_count bigint")
