"""Context blocks, source lists and prompts per question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_INSTRUCTIONS = "Answer from the passages and cite ticket ids in brackets."

PASSAGE_TYPE = "array<struct<chunk_id:string,ticket_id:string,text:string,rerank_score:double>>"


def passages_per_question(passages: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per question with its passages in rank order (empty when none).

    Output: query_id, _ranked array of (rank, chunk_id, ticket_id, text, rerank_score).
    """
    grouped = (passages.groupBy("query_id")
                       .agg(F.array_sort(F.collect_list(F.struct(
                           "rank", "chunk_id", "ticket_id", "text",
                           F.col("rerank_score").cast("double").alias("rerank_score")))).alias("_ranked")))
    return questions.select("query_id").join(grouped, "query_id", "left")


def context_text(ranked):
    """'[ticket_id] text' per passage in rank order, joined by a blank line."""
    lines = F.transform(ranked, lambda p: F.concat(F.lit("["), F.coalesce(p["ticket_id"], F.lit("")),
                                                  F.lit("] "), F.coalesce(p["text"], F.lit(""))))
    return F.coalesce(F.array_join(lines, "\n\n"), F.lit(""))


def sources_of(ranked):
    return F.coalesce(F.transform(ranked, lambda p: p["ticket_id"]), F.array().cast("array<string>"))


def passages_used_of(ranked):
    used = F.transform(ranked, lambda p: F.struct(p["chunk_id"].alias("chunk_id"), p["ticket_id"].alias("ticket_id"),
                                                  p["text"].alias("text"), p["rerank_score"].alias("rerank_score")))
    return F.coalesce(used, F.array().cast(PASSAGE_TYPE))


def context_block(passages: DataFrame, questions: DataFrame) -> DataFrame:
    """(query_id, context) for every question."""
    per_q = passages_per_question(passages, questions)
    return per_q.select("query_id", context_text(F.col("_ranked")).alias("context"))


def answer_sources(passages: DataFrame, questions: DataFrame) -> DataFrame:
    """(query_id, sources, passages_used) for every question; empty arrays when none."""
    per_q = passages_per_question(passages, questions)
    return per_q.select("query_id", sources_of(F.col("_ranked")).alias("sources"),
                        passages_used_of(F.col("_ranked")).alias("passages_used"))


def prompt_text(context, question, instructions: str = DEFAULT_INSTRUCTIONS):
    """instructions, context and question in the answer prompt layout."""
    return F.concat(F.lit(instructions), F.lit("\n\nContext:\n"), F.coalesce(context, F.lit("")),
                    F.lit("\n\nQuestion: "), F.coalesce(question, F.lit("")), F.lit("\nAnswer:"))


def render_prompt(contexts: DataFrame, questions: DataFrame,
                  instructions: str = DEFAULT_INSTRUCTIONS) -> DataFrame:
    """(query_id, prompt) for every question."""
    joined = questions.select("query_id", "question").join(contexts, "query_id", "left")
    return joined.select("query_id", prompt_text(F.col("context"), F.col("question"), instructions).alias("prompt"))


def answer_grounding(answers: DataFrame) -> DataFrame:
    """How many of the ticket ids that an answer cites in square brackets are among its sources.

    Repeated citations count once.  ``unsupported`` lists the other ids in order of first citation.
    """
    in_brackets = F.array_join(F.regexp_extract_all("answer", F.lit(r"\[([^\]]*)\]"), F.lit(1)), " ")
    ids = F.regexp_extract_all(in_brackets, F.lit("(?<![A-Za-z0-9])T-[A-Za-z0-9]+"), F.lit(0))
    nothing = F.array().cast("array<string>")
    cited = answers.select("query_id", "sources", F.coalesce(F.array_distinct(ids), nothing).alias("ids"))
    found = cited.withColumn("unsupported", F.array_except("ids", F.coalesce("sources", nothing)))
    count, grounded = F.size("ids").cast("long"), (F.size("ids") - F.size("unsupported")).cast("long")
    return found.select("query_id", count.alias("cited"), grounded.alias("grounded"),
                        F.when(count > 0, grounded / count).alias("share"), "unsupported")
