"""From raw documents to training sequences, in five stages.

Each stage gets the documents that its predecessor kept and returns those it
keeps, with the same columns; the last returns where each piece of them lies
in the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsmith.llm.batches import write_stage
from ticketsmith.llm.decontamination import find_benchmark_passages, hit_words, is_contaminated
from ticketsmith.llm.ngram_join import one_of_each
from ticketsmith.llm.packing import pack_documents
from ticketsmith.llm.personal_data import find_personal_data, fit_span_model
from ticketsmith.llm.quality_rules import fit_quality_rules, judge_quality


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rule or a learned quality rule rejects."""
    rules = fit_quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, rules).where("kept").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, that with the smallest id."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~is_contaminated(hit_words(), F.col("n_words"))).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kind; no document is dropped."""
    masked = find_personal_data(docs, fit_span_model(docs), masked_col="text")
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", keep_one_copy),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to shared storage and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, sf_dir), name)
    return docs
