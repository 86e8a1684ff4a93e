"""Topic ingest jobs: contract checks, routing, sinks and message profiles.

The ``ticket_messages`` table is the topic as delivered.  Streaming jobs
first write it into a file-backed topic (bounded segments) in the shared
work folder, then consume it with Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.contract import accept_repeated_keys, parsed_value
from ..operators import messages as MS
from ..operators import replay as RP
from ..operators.history import ticket_history as history
from ..operators.tables import silver_cleanse
from ..schemas import LANDING_FILE_SCHEMA, TICKET_FIELDS
from ..session import new_work_dir
from ..sources.files import write_json_lines
from ..sources.tables import read_table
from ..sources.topic import read_topic, write_topic
from ..streaming import ingest as S


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_messages")


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.validate(messages(spark, tables_dir))


def validate_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract error code per message."""
    return validated(spark, tables_dir).select("partition", "offset", "valid", "error")


def route_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message routed to landing or dead letters."""
    return MS.route(validated(spark, tables_dir)).select("partition", "offset", "route", "error")


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.dead_letter_summary(validated(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.duplicate_deliveries(messages(spark, tables_dir))


def ticket_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.ticket_versions(validated(spark, tables_dir))


def ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every ticket, cleansed, with the period in which it held."""
    return history(silver_cleanse(MS.valid_tickets(validated(spark, tables_dir))))


def stage_topic(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Write the delivered messages into a file-backed topic under ``work``."""
    topic = f"{work}/topic"
    write_topic(messages(spark, tables_dir), topic)
    return topic


def message_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the topic from the earliest offset as a stream; keys and values as text."""
    work = new_work_dir(spark, "message-source")
    topic = stage_topic(spark, tables_dir, work)
    stream = read_topic(spark, topic, streaming=True)
    query = (stream.writeStream.format("parquet").option("path", f"{work}/received")
                   .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{work}/received").select("key", "value", "partition", "offset", "timestamp")


def _ingest(spark: SparkSession, tables_dir: str, purpose: str) -> dict:
    work = new_work_dir(spark, purpose)
    topic = stage_topic(spark, tables_dir, work)
    paths = {"work": work, "topic": topic, "landing": f"{work}/landing",
             "dead_letters": f"{work}/dead_letters", "checkpoint": f"{work}/checkpoint"}
    S.drain_topic(spark, topic, paths["landing"], paths["dead_letters"], paths["checkpoint"])
    return paths


def ingest_result(spark: SparkSession, landing_dir: str, dead_letter_dir: str) -> DataFrame:
    """Per-message outcome rebuilt from the two sinks."""
    landing = S.read_landing(spark, landing_dir).select(
        "partition", "offset", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("error"),
        F.lit(None).cast("string").alias("payload"), *TICKET_FIELDS)
    letters = S.read_dead_letters(spark, dead_letter_dir).select(
        "partition", "offset", F.lit(False).alias("valid"), "error", "payload",
        *[F.lit(None).cast("string").alias(c) for c in TICKET_FIELDS])
    return landing.unionByName(letters)


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the topic as a stream into landing and dead letters; the routed result."""
    paths = _ingest(spark, tables_dir, "stream-ingest")
    return ingest_result(spark, paths["landing"], paths["dead_letters"])


def landing_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows written by the ingest stream, read back."""
    paths = _ingest(spark, tables_dir, "landing")
    return S.read_landing(spark, paths["landing"]).select("partition", "offset", *TICKET_FIELDS)


def dead_letter_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters written by the ingest stream, read back."""
    paths = _ingest(spark, tables_dir, "dead-letters")
    return S.read_dead_letters(spark, paths["dead_letters"]).select("partition", "offset", "payload", "error")


def replay_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the topic's dead letters, send those that pass back to it and keep the rest as dead letters."""
    work = new_work_dir(spark, "replay")
    topic = stage_topic(spark, tables_dir, work)
    delivered = read_topic(spark, topic)
    RP.replay_dead_letters(delivered).write.parquet(f"{work}/outcomes")
    outcomes = spark.read.parquet(f"{work}/outcomes")
    write_topic(RP.replayed_messages(outcomes, delivered).sort("partition", "offset"), topic)
    rejected = outcomes.where(F.col("outcome") == RP.REJECTED)
    write_json_lines(rejected.select("payload", "error", "partition", "offset"), f"{work}/dead_letters")
    return outcomes.select("partition", "offset", "outcome", "error", *TICKET_FIELDS)


class LandingSchemaError(ValueError):
    """A landing line does not fit the fixed ticket layout."""


def check_landing(spark: SparkSession, landing_dir: str) -> None:
    """Refuse landing lines with missing or extra fields, wrong types, unreadable JSON or null ids.

    One distributed pass over the raw lines; only one example reaches the driver.
    """
    accept_repeated_keys(spark)
    lines = spark.read.text(landing_dir).where(F.length(F.trim("value")) > 0)
    parsed = lines.select("value", F.inline(F.array(F.struct(parsed_value("value").alias("line")))))
    fields = F.try_variant_get("line", "$", "map<string,variant>")
    names = [f.name for f in LANDING_FILE_SCHEMA.fields]
    fits = (F.size(fields) == len(names)) & F.col("line").isNotNull()
    for field in LANDING_FILE_SCHEMA.fields:
        value, wanted = F.element_at(fields, field.name), field.dataType.simpleString()
        kind = F.schema_of_variant(value)
        typed = (kind == "STRING") if wanted == "string" else (kind == "BIGINT") & F.try_variant_get(value, "$", wanted).isNotNull()
        may_be_null = field.name not in ("ticket_id", "partition", "offset")
        fits = fits & F.map_contains_key(fields, field.name) & (typed | ((kind == "VOID") & F.lit(may_be_null)))
    example = parsed.where(~F.coalesce(fits, F.lit(False))).limit(1).collect()
    if example:
        raise LandingSchemaError(f"landing line does not fit the ticket layout: {example[0]['value'][:200]!r}")


def landing_scan(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Landing lines read with the fixed layout after the drift check."""
    if landing_dir is None:
        landing_dir = _ingest(spark, tables_dir, "landing-scan")["landing"]
    check_landing(spark, landing_dir)
    return S.read_landing(spark, landing_dir).select("partition", "offset", *TICKET_FIELDS)


def stream_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running valid and dead-letter counts per partition and outcome over the stream."""
    work = new_work_dir(spark, "route-counts")
    topic = stage_topic(spark, tables_dir, work)
    S.route_counts_stream(spark, topic, f"{work}/counts", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/counts").select(
        "partition", "outcome", F.col("messages").cast("bigint"))
