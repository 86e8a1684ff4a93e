"""Where each line of the raw export ends: row-level lineage through all stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import null_if_token
from ..operators.prepare import prepare_tickets
from ..operators.tables import dedupe_by_key
from ..schemas import BRONZE_SCHEMA, TICKET_SCHEMA
from ..session import new_work_dir
from ..sources.topic import publish_messages, write_topic
from ..streaming import ingest as S
from .prepare import export_lines
from .store import TicketStore


def publish_export(export: DataFrame, store: TicketStore) -> None:
    """Take all lines of an export through the topic into the empty tables of a store."""
    topic = f"{store.path}/topic"
    write_topic(publish_messages(prepare_tickets(export)), topic)
    S.drain_topic(store.spark, topic, store.landing, store.dead_letters, store.checkpoint)
    store.bronze.append(S.read_landing(store.spark, store.landing).select(*BRONZE_SCHEMA.fieldNames()), "0")
    store.merge_silver()
    store.merge_gold()


def line_fates(export: DataFrame, store: TicketStore) -> DataFrame:
    """One row per export line: its ticket id, fate, error and the line whose text is published.

    A message's offset is its line number, so the sinks and Bronze tell what
    became of each line.  Only valid lines are joined, with one row per ticket.
    """
    text = lambda value: F.lit(value).cast("string")
    dropped = export.where(null_if_token("issue_description").isNull()).select(
        "line_no", text(None).alias("ticket_id"), text("dropped").alias("fate"), text(None).alias("error"),
        F.lit(None).cast("bigint").alias("published_line"))
    invalid = S.read_dead_letters(store.spark, store.dead_letters).select(
        F.col("offset").alias("line_no"), F.from_json("payload", TICKET_SCHEMA)["ticket_id"].alias("ticket_id"),
        text("invalid").alias("fate"), "error", F.lit(None).cast("bigint").alias("published_line"))
    bronze = store.bronze.read()
    published = dedupe_by_key(bronze.select("ticket_id", "partition", "offset", "timestamp")).select(
        "ticket_id", F.col("offset").alias("published_line"))
    valid = bronze.select(F.col("offset").alias("line_no"), "ticket_id").join(published, "ticket_id").select(
        "line_no", "ticket_id",
        F.when(F.col("line_no") == F.col("published_line"), "published").otherwise("superseded").alias("fate"),
        text(None).alias("error"), "published_line")
    return dropped.unionByName(invalid).unionByName(valid)


def trace_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fate of every line of the export after a run that starts without tables."""
    export, store = export_lines(spark, tables_dir), TicketStore(spark, new_work_dir(spark, "trace"))
    publish_export(export, store)
    return line_fates(export, store)
