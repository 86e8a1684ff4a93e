"""Gold documents, sentences and overlapping chunks.

Chunking is a left fold over each document's sentences, written with Spark's
``aggregate`` higher-order function so it runs inside the JVM.  The fold keeps
only chunk spans (first and one-past-last sentence index); chunk texts are
joined from the sentence array afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_sentences, tokenize


def gold_document(silver: DataFrame) -> DataFrame:
    """One Gold row per Silver row: document_text is subject, '. ', body (nulls skipped)."""
    return silver.select(
        "ticket_id", "customer", "category",
        F.concat_ws(". ", "subject", "body").alias("document_text"),
        "created_at",
    )


def corpus_documents(silver: DataFrame, partitions: int | None = None) -> DataFrame:
    """Gold documents that can be indexed: rows with a ticket id, hash-partitioned by it.

    An explicit partition count keeps CPU-heavy chunking spread over the
    cluster (adaptive execution would merge a small but costly input into
    one task), and partitioning by ticket id keeps each document's passages
    together for the per-passage aggregations downstream.
    """
    return spread_documents(gold_document(silver).where(F.col("ticket_id").isNotNull()), partitions)


def spread_documents(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition documents by ticket id into a fixed number of partitions."""
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartition(n, "ticket_id")


def sentences(docs: DataFrame, text_col: str = "document_text", id_col: str = "ticket_id") -> DataFrame:
    """One row per sentence: (id, sentence_idx, sentence)."""
    return docs.select(
        id_col, F.posexplode(split_sentences(text_col)).alias("sentence_idx", "sentence"))


def chunk_spans(sents: Column, lens: Column, max_chars: int, overlap: int) -> Column:
    """Spans [s, e) of the greedy overlapping chunks of a sentence array.

    Walk the sentences with a buffer.  If the buffer is non-empty and its
    summed sentence lengths plus the next sentence's length exceed max_chars,
    close a chunk and keep only the buffer's last ``overlap`` sentences.  Then
    add the sentence.  Joining spaces do not count, and long sentences are
    never cut, so a chunk may exceed max_chars.
    """
    if overlap < 0:
        raise ValueError("overlap must be >= 0")
    n = F.size(sents)
    span_type = "array<struct<s:int,e:int>>"
    init = F.struct(F.lit(0).alias("start"), F.lit(0).cast("long").alias("len"),
                    F.array().cast(span_type).alias("spans"))

    def step(acc, i):
        size_i = F.element_at(lens, i + 1).cast("long")
        flush = (i > acc["start"]) & (acc["len"] + size_i > F.lit(max_chars))
        new_start = i if overlap == 0 else F.greatest(acc["start"], i - F.lit(overlap))
        kept = F.aggregate(F.slice(lens, new_start + 1, i - new_start), F.lit(0).cast("long"),
                           lambda a, x: a + x)
        closed = F.concat(acc["spans"], F.array(F.struct(acc["start"].alias("s"), i.alias("e"))))
        return F.when(
            flush,
            F.struct(new_start.alias("start"), (kept + size_i).alias("len"), closed.alias("spans")),
        ).otherwise(
            F.struct(acc["start"].alias("start"), (acc["len"] + size_i).alias("len"),
                     acc["spans"].alias("spans")))

    def finish(acc):
        last = F.array(F.struct(acc["start"].alias("s"), n.alias("e")))
        return F.when(n > 0, F.concat(acc["spans"], last)).otherwise(F.array().cast(span_type))

    indices = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(indices, init, step, finish)


def chunk_texts(sents: Column, lens: Column, max_chars: int, overlap: int) -> Column:
    """Chunk texts (sentences joined by single spaces) of a sentence array.

    ``sents`` and ``lens`` (sentence lengths) should be column references, so
    the fold reads them instead of recomputing them at every step.
    """
    spans = chunk_spans(sents, lens, max_chars, overlap)
    return F.transform(spans, lambda sp: F.array_join(F.slice(sents, sp["s"] + 1, sp["e"] - sp["s"]), " "))


def chunk_text(docs: DataFrame, max_chars: int = 300, overlap: int = 1,
               text_col: str = "document_text", id_col: str = "ticket_id") -> DataFrame:
    """One row per chunk: (id, chunk_idx, text)."""
    with_sents = docs.select(id_col, split_sentences(text_col).alias("_sents"))
    with_lens = with_sents.select(id_col, "_sents", F.transform("_sents", lambda x: F.length(x)).alias("_lens"))
    return with_lens.select(
        id_col, F.posexplode(chunk_texts(F.col("_sents"), F.col("_lens"), max_chars, overlap))
        .alias("chunk_idx", "text"))


def chunk_documents(docs: DataFrame, max_chars: int = 300, overlap: int = 1) -> DataFrame:
    """Passage rows (chunk_id, ticket_id, chunk_idx, text); chunk_id is '<ticket_id>-c<idx>'."""
    chunks = chunk_text(docs, max_chars, overlap)
    return chunks.select(
        F.concat(F.col("ticket_id"), F.lit("-c"), F.col("chunk_idx").cast("string")).alias("chunk_id"),
        "ticket_id", F.col("chunk_idx").cast("int").alias("chunk_idx"), "text")


def with_tokens(chunks: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens`` (lower-cased, white-space split) and ``n_tokens``."""
    return (chunks.withColumn("tokens", tokenize(text_col))
                  .withColumn("n_tokens", F.size("tokens").cast("int")))


def passage_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``add``, ``replace``, ``remove`` or ``keep`` for every chunk_id of two states of an index.

    A chunk_id that a state holds several times is compared by its distinct texts.
    """
    sides = [df.select("chunk_id", "text", F.lit(new).alias("new")) for df, new in ((before, False), (after, True))]
    texts = (sides[0].union(sides[1]).groupBy("chunk_id", "text")
             .agg(F.bool_or(~F.col("new")).alias("old"), F.bool_or("new").alias("new")))
    found = texts.groupBy("chunk_id").agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"),
                                          F.bool_and(F.col("old") & F.col("new")).alias("same"))
    action = (F.when(~F.col("old"), "add").when(~F.col("new"), "remove").when(F.col("same"), "keep").otherwise("replace"))
    return found.select("chunk_id", action.alias("action"))
