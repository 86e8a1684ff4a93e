"""Validation, routing and profiles of ticket-topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.contract import accept_repeated_keys, contract_error, parsed_value, ticket_fields

LANDING = "landing"
DEAD_LETTER = "dead_letter"


def validate(messages: DataFrame, check_date_time: bool = False) -> DataFrame:
    """Add ``error`` (first contract error code, null when valid) and ``valid``."""
    accept_repeated_keys(messages.sparkSession)
    # An inlined array keeps the optimizer from copying the parser into every use of its result.
    parsed = messages.select("*", F.inline(F.array(F.struct(parsed_value("value").alias("_parsed")))))
    checked = parsed.select(*messages.columns,
                            F.inline(F.array(F.struct(contract_error("_parsed", check_date_time).alias("error")))))
    return checked.withColumn("valid", F.col("error").isNull())


def route(validated: DataFrame) -> DataFrame:
    """Add ``route``: landing for valid records, dead_letter otherwise (never null)."""
    return validated.withColumn(
        "route", F.when(F.col("valid"), F.lit(LANDING)).otherwise(F.lit(DEAD_LETTER)))


def valid_tickets(validated: DataFrame, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Valid messages as ticket rows: coordinates plus the six fields of the JSON value."""
    return validated.where(F.col("valid")).select(*keep, ticket_fields("value"))


def dead_letters(validated: DataFrame) -> DataFrame:
    """Invalid messages as (partition, offset, payload, error); payload is the raw value."""
    return validated.where(~F.col("valid")).select(
        "partition", "offset", F.col("value").alias("payload"), "error")


def dead_letter_summary(validated: DataFrame) -> DataFrame:
    """Per error code: messages, distinct non-null keys, first and last timestamp."""
    bad = validated.where(~F.col("valid"))
    per_key = (bad.groupBy("error", "key")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"),
                       F.max("timestamp").alias("t1")))
    return per_key.groupBy("error").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.count("key").cast("bigint").alias("tickets"),
        F.min("t0").alias("first_time"), F.max("t1").alias("last_time"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages of one partition with equal key and value (null = null)."""
    grouped = (messages.groupBy("partition", "key", "value")
                       .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
                            F.max("offset").alias("last_offset")))
    return grouped.where(F.col("copies") >= 2).select(
        "partition", "first_offset", "key", F.col("copies").cast("bigint"), "last_offset",
        F.length("value").cast("int").alias("value_chars"))


def late_flags(messages: DataFrame, key: str = "key", order=("offset", "partition"),
               ts: str = "timestamp", segment: int = 4096) -> DataFrame:
    """Flag messages whose timestamp is earlier than the latest earlier timestamp of their key.

    A per-key running maximum computed as a segmented scan: rows are cut into
    segments of ``segment`` consecutive order values of the first order
    column, each segment computes its own running maximum, and segment
    maxima are prefix-maximised per key on a table of one row per segment.
    A hot key is thus spread over many tasks instead of one.
    """
    o0 = order[0]
    seg = F.floor(F.col(o0) / F.lit(segment)).cast("bigint")
    df = messages.withColumn("_seg", seg)
    in_seg = Window.partitionBy(key, "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_prev_in_seg", F.max(ts).over(in_seg))
    seg_max = df.groupBy(key, "_seg").agg(F.max(ts).alias("_seg_max"))
    before = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    prefix = seg_max.withColumn("_prev_segs", F.max("_seg_max").over(before)).drop("_seg_max")
    joined = df.join(prefix, [key, "_seg"], "left")
    prev = F.greatest(F.col("_prev_in_seg"), F.col("_prev_segs"))
    return joined.withColumn("late", F.coalesce(F.col(ts) < prev, F.lit(False))) \
                 .drop("_seg", "_prev_in_seg", "_prev_segs")


def ticket_versions(validated: DataFrame) -> DataFrame:
    """Per non-null key: messages, valid versions, offset range, time span and late arrivals."""
    keyed = validated.where(F.col("key").isNotNull())
    flagged = late_flags(keyed.select("key", "partition", "offset", "timestamp", "valid"))
    return flagged.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("valid")).cast("bigint").alias("valid_versions"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.count_if(F.col("late")).cast("bigint").alias("late"))
