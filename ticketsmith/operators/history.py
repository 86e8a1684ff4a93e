"""Every version of every ticket, with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import TICKET_FIELDS
from ..sources.tables import stored

CONTENT = TICKET_FIELDS[1:]


def ticket_history(tickets: DataFrame, stretches: int | None = None) -> DataFrame:
    """One row per version: ticket_id, version_no, valid_from, valid_to (null while it holds) and its fields.

    ``tickets`` has ``partition``, ``offset``, ``timestamp`` and the ticket fields.
    Messages take their place by time; of several at one time the last by
    partition and offset counts, and one that changes nothing opens no version.

    The messages are sorted by ticket and time and cut into stretches, each with
    its own windows, so a ticket with a long history is spread over many tasks.
    What a stretch needs of its neighbours is one row per ticket and stretch.
    """
    parts = stretches or int(tickets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moments = (tickets.groupBy("ticket_id", "timestamp")
               .agg(F.max_by(F.struct(*CONTENT), F.struct("partition", "offset")).alias("content")))
    placed = stored(moments.repartitionByRange(parts, "ticket_id", "timestamp")
                    .withColumn("stretch", F.spark_partition_id()), "ticket-moments")
    ticket = Window.partitionBy("ticket_id").orderBy("stretch")
    within = Window.partitionBy("ticket_id", "stretch").orderBy("timestamp")

    # Few tickets lie across a cut; only for them is the end of the stretch before looked up.
    cut = placed.groupBy("ticket_id").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b")).where("a != b")
    ends = (placed.join(cut.select("ticket_id"), "ticket_id", "left_semi").groupBy("ticket_id", "stretch")
            .agg(F.max_by("content", "timestamp").alias("end"))
            .select("ticket_id", "stretch", F.lag("end").over(ticket).alias("earlier")))
    before = F.coalesce(F.lag("content").over(within), "earlier")
    opened = stored(placed.join(ends, ["ticket_id", "stretch"], "left").withColumn("before", before)
                    .where(~F.col("content").eqNullSafe(F.col("before")))
                    .select("ticket_id", "stretch", "timestamp", "content"), "ticket-versions")

    sums = opened.groupBy("ticket_id", "stretch").agg(F.count("*").alias("versions"), F.min("timestamp").alias("first"))
    around = sums.select("ticket_id", "stretch", F.lead("first").over(ticket).alias("next"),
                         (F.sum("versions").over(ticket) - F.col("versions")).alias("earlier"))
    return opened.join(around, ["ticket_id", "stretch"]).select(
        "ticket_id", (F.col("earlier") + F.row_number().over(within)).cast("long").alias("version_no"),
        F.col("timestamp").alias("valid_from"), F.coalesce(F.lead("timestamp").over(within), "next").alias("valid_to"), "content.*")
