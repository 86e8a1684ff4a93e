"""Run-event audits and relevance-judgment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.relevance import parse_relevance as parse_relevance_expr
from ..operators import audit as AU
from ..operators import answers as A
from ..operators import vectors as V
from ..sources.tables import read_table


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stage run's START paired with its closing event."""
    return AU.run_audit(read_table(spark, tables_dir, "run_events"))


def stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-job run counts by final state and durations of completed runs."""
    return AU.stage_summary(run_audit(spark, tables_dir))


def judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    replies = read_table(spark, tables_dir, "judge_replies")
    return replies.withColumn("score", parse_relevance_expr(F.col("reply")))


def parse_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric score per judging-model reply; 0 when unusable."""
    return judged(spark, tables_dir).select("reply_id", "query_id", "chunk_id", "score")


def latest_judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest score per (question, passage) and the number of judgments."""
    latest = F.max_by(F.struct("score", "replied_at"), F.struct("replied_at", "reply_id"))
    agg = judged(spark, tables_dir).groupBy("query_id", "chunk_id").agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("judgments"))
    return agg.select("query_id", "chunk_id", F.col("_l.score").alias("score"),
                      F.col("_l.replied_at").alias("replied_at"), F.col("judgments").cast("bigint"))


def search_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well vector search orders the passages that a judging model has rated, per question."""
    return V.search_quality(latest_judgments(spark, tables_dir), read_table(spark, tables_dir, "question_vectors"),
                            read_table(spark, tables_dir, "passage_vectors"))


def answer_grounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the ticket ids cited in each stored answer that are among its sources."""
    return A.answer_grounding(read_table(spark, tables_dir, "question_answers"))
