"""Export preparation jobs: raw support-ticket export lines to ticket records and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import normalize_timestamp as normalize_timestamp_expr
from ..functions.text import null_if_token
from ..operators import prepare as P
from ..schemas import EXPORT_COLUMNS, TICKET_FIELDS, TICKET_SCHEMA
from ..session import new_work_dir
from ..sources import files
from ..sources.tables import read_parquet_with_position, table_path
from ..sources.topic import publish_messages, write_topic

SAMPLE_ROWS = 2000


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export with ``line_no``, its 0-based row position."""
    return read_parquet_with_position(spark, table_path(tables_dir, "ticket_export"), "line_no")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the export as one headed, quoted CSV file and read it back as text."""
    export = export_lines(spark, tables_dir)
    path = f"{new_work_dir(spark, 'export-csv')}/export"
    files.write_csv(export.orderBy("line_no").select(*EXPORT_COLUMNS), path)
    return files.read_csv_as_text(spark, path, "record_no")


def map_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export columns renamed to ticket field names."""
    mapped = P.map_columns(export_lines(spark, tables_dir))
    return mapped.select("line_no", "ticket_id", "customer", "customer_email", "product", "category", "body",
                         "resolution_notes", "priority", "status", "channel", "region", "created_at",
                         "ticket_resolved_date")


def drop_null_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that have a body, body text unchanged."""
    kept = P.drop_null_body(export_lines(spark, tables_dir))
    return kept.select("line_no", F.col("issue_description").alias("body"))


def derive_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_lines(spark, tables_dir).select("line_no", P.derive_subject("product", "category").alias("subject"))


def derive_ticket_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_lines(spark, tables_dir).select("line_no", P.derive_ticket_id("ticket_id", "line_no").alias("ticket_id"))


def default_and_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = P.drop_null_body(export_lines(spark, tables_dir))
    customer, body = P.default_and_strip("customer_name", "issue_description")
    return kept.select("line_no", customer.alias("customer"), body.alias("body"))


def normalize_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_lines(spark, tables_dir).select(
        "line_no", F.col("category").alias("raw"), P.normalize_category(F.col("category")).alias("category"))


def normalize_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_lines(spark, tables_dir).select(
        "line_no", F.col("ticket_created_date").alias("raw"),
        normalize_timestamp_expr(null_if_token("ticket_created_date")).alias("created_at"))


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prepare_tickets(export_lines(spark, tables_dir), "line_no")


def prepare_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare every export line with a body and write the tickets as one JSON array file."""
    tickets = prepared(spark, tables_dir)
    path = f"{new_work_dir(spark, 'prepared')}/tickets"
    files.write_json_array(tickets, path, order_col="line_no")
    return tickets


def head_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """The first n prepared tickets in export order."""
    return P.head_sample(prepared(spark, tables_dir), n, "line_no")


def json_array_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared tickets written as one JSON array and read back with the ticket schema."""
    tickets = prepared(spark, tables_dir)
    path = f"{new_work_dir(spark, 'prepared')}/tickets"
    files.write_json_array(tickets, path, order_col="line_no")
    return files.read_json_array(spark, path, TICKET_SCHEMA).select(*TICKET_FIELDS)


def publish_tickets(spark: SparkSession, tables_dir: str, num_partitions: int = 6) -> DataFrame:
    """Publish prepared tickets to a file-backed topic keyed by ticket id."""
    messages = publish_messages(prepared(spark, tables_dir), "ticket_id", num_partitions, "line_no")
    topic = f"{new_work_dir(spark, 'topic')}/tickets"
    write_topic(messages.drop("line_no"), topic)
    return messages.select("line_no", "key", "value")
