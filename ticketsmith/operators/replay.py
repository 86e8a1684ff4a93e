"""Repair of dead-lettered tickets, so that they can go back to the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.contract import accept_repeated_keys, parsed_value
from ..schemas import TICKET_FIELDS
from .messages import valid_tickets, validate
from .prepare import SUBJECT_FALLBACK, UNKNOWN_CUSTOMER, normalize_category

REPLAYED, SUPERSEDED, REJECTED = "replayed", "superseded", "rejected"

#: What a missing, null or empty field of a ticket becomes.
FIELD_DEFAULTS = {"customer": UNKNOWN_CUSTOMER, "subject": SUBJECT_FALLBACK, "created_at": "2026-01-01T00:00:00+00:00"}


def repaired_value(parsed) -> Column:
    """JSON text of a parsed ticket object after repair; null for any other value.

    Keys outside the ticket contract go, missing texts get their defaults and
    the category becomes one of the known classes.  Values of a wrong type stay.
    """
    fields = F.try_variant_get(parsed, "$", "map<string,variant>")

    def repaired(name: str) -> Column:
        value = F.try_element_at(fields, F.lit(name))
        kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
        text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        if name == "category":
            return F.when(kind.isin("STRING", "VOID"), normalize_category(text).cast("variant")).otherwise(value)
        if name in FIELD_DEFAULTS:
            missing = (kind == "VOID") | F.coalesce(text == "", F.lit(False))
            return F.when(missing, F.lit(FIELD_DEFAULTS[name]).cast("variant")).otherwise(value)
        return value

    entries = F.array(*[F.struct(F.lit(name).alias("key"), repaired(name).alias("value")) for name in TICKET_FIELDS])
    present = F.filter(entries, lambda entry: entry["value"].isNotNull())
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT<"), F.to_json(F.map_from_entries(present)))


def replay_dead_letters(messages: DataFrame) -> DataFrame:
    """What becomes of each invalid message of a topic after repair.

    One row per invalid message: ``partition``, ``offset``, ``timestamp``, the
    raw ``payload``, ``outcome``, the remaining ``error``, the repaired JSON
    ``value`` and its ticket fields, which are null if it is rejected.  A
    repaired ticket is superseded if its partition holds a later valid message
    of the same ticket, as old text must not overwrite newer text.
    """
    accept_repeated_keys(messages.sparkSession)
    checked = validate(messages)
    place = ["partition", "offset", "timestamp"]
    parsed = checked.where(~F.col("valid")).select(
        *place, F.col("value").alias("payload"), F.inline(F.array(F.struct(parsed_value("value").alias("parsed")))))
    # A value that can't be repaired is judged as it came.
    repaired = validate(parsed.select(*place, "payload", F.coalesce(repaired_value(F.col("parsed")), "payload").alias("value")))
    tickets = valid_tickets(repaired, keep=(*place, "payload", "value", "error"))
    newest = valid_tickets(checked, keep=("partition", "offset")).groupBy("partition", "ticket_id").agg(F.max("offset").alias("newest"))
    outcome = F.when(F.col("newest") > F.col("offset"), SUPERSEDED).otherwise(REPLAYED)
    kept = tickets.join(newest, ["partition", "ticket_id"], "left").withColumn("outcome", outcome)
    rejected = repaired.where(~F.col("valid")).withColumn("outcome", F.lit(REJECTED))
    columns = [*place, "payload", "outcome", "error", "value", *TICKET_FIELDS]
    return kept.select(columns).unionByName(rejected.select(columns[:7]), allowMissingColumns=True)


def replayed_messages(outcomes: DataFrame, topic: DataFrame) -> DataFrame:
    """Replayed tickets as new messages of their partition, keyed by ticket id.

    Their offsets follow the partition's last one in the order of the old
    offsets; as in any compacted topic, there can be gaps.
    """
    ends = topic.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    return (outcomes.where(F.col("outcome") == REPLAYED).join(ends, "partition")
            .select(F.col("ticket_id").alias("key"), "value", "partition", (F.col("end") + F.col("offset")).alias("offset"),
                    F.current_timestamp().alias("timestamp")))
