"""Passages that repeat across a corpus, found by content-defined chunks.

A gear hash rolls over each text, and texts are cut where it is smallest among
neighbouring word starts.  So cuts depend on nearby content alone: equal
passages are cut into equal chunks wherever they stand, and an insertion
changes only the chunks around it.  Chunks have variable length and are
compared by digest over the whole corpus; each one's first place is its
original and all others are repeats.  Repeated chunks that touch form a
passage, which then grows at both ends as far as its text equals that around
the original.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import annotate, write_stage

PASSAGE_WORDS = 51
"""Every repeated passage of this many words is found."""
GEAR_BYTES = 32
"""Bytes that the rolling hash covers: each step shifts 32 bits by one, so older bytes drop out."""
GROWTH_STEPS = (128, 64, 32, 16, 8, 4, 2, 1)
"""Halving steps of the search for the end of equal text, which reaches as many bytes as they add up to."""

_GEAR = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=4, key=b"gear").digest() for b in range(256)),
                      np.uint32)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte from the 32nd on: ``hash = 2 * hash + gear[byte]``, in 32 bits."""
    value = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        value = value[step:] + (value[:-step] << np.uint32(step))
    return value


def text_cuts(data: bytes, window: int) -> np.ndarray:
    """Where a text is cut: at the smallest hash of every ``window`` neighbouring word starts.

    The hash at a word start covers the 32 bytes before it.  Characters of
    three or more bytes count as words, as their scripts often have no spaces.
    """
    if len(data) <= GEAR_BYTES:
        return np.empty(0, np.int64)
    codes = np.frombuffer(data, np.uint8)
    here, before = codes[GEAR_BYTES:], codes[GEAR_BYTES - 1:-1]
    starts = np.flatnonzero((_SPACE[before] & ~_SPACE[here]) | (here >= 0xE0))
    if len(starts) < window:
        return np.empty(0, np.int64)
    least = (gear_hashes(codes)[starts].astype(np.uint64) << np.uint64(32)) | np.arange(len(starts), dtype=np.uint64)
    span = 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < window:
        least = np.minimum(least[:span - window], least[window - span:])
    return starts[np.unique(least & np.uint64(2**32 - 1)).astype(np.int64)] + GEAR_BYTES


def text_chunks(data: bytes, window: int) -> list[tuple[int, int, int]]:
    """Start, end and 64-bit digest of each chunk.

    A chunk runs from one cut to the next and takes in the bytes that decided
    its first cut, so that chunks of one short word still tell texts apart.
    Text of one repeated pattern gives equal chunks in a row: all but the first
    are joined into one with the same digest, as they repeat what stands before.
    """
    from xxhash import xxh3_64_intdigest

    cuts = text_cuts(data, window).tolist()
    chunks: list[tuple[int, int, int]] = []
    for cut, end in zip(cuts, cuts[1:]):
        start = cut - GEAR_BYTES
        digest = xxh3_64_intdigest(data[start:end]) - 2**63
        if len(chunks) > 1 and digest == chunks[-1][2] == chunks[-2][2]:
            start = chunks.pop()[0]
        chunks.append((start, end, digest))
    return chunks


_CHUNKS = [T.StructField("starts", T.ArrayType(T.IntegerType())), T.StructField("ends", T.ArrayType(T.IntegerType())),
           T.StructField("digests", T.ArrayType(T.LongType()))]


def chunk_texts(docs: DataFrame, window: int, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Add ``starts`` and ``ends`` (in UTF-8 bytes) and ``digests`` of the chunks; short texts have none."""
    def make():
        def compute(texts: list) -> dict:
            chunks = [text_chunks((text or "").encode("utf-8", "surrogatepass"), window) for text in texts]
            return {f.name: [[chunk[i] for chunk in own] for own in chunks] for i, f in enumerate(_CHUNKS)}
        return compute
    return annotate(docs, text_col, make, _CHUNKS, keep)


def _grown(edges: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``more``: by how many bytes the text beyond each edge equals that beyond the original's.

    An edge is the left or right end ``at`` of a run of repeated chunks, and
    ``first_at`` that of the same chunk in its first place.
    """
    reach = sum(GROWTH_STEPS)
    place = ["id", "row", "at", "right"]
    original = F.struct(F.col("first.id").alias("id"), F.col("first.row").alias("row"), F.col("first_at").alias("at"), "right")
    wanted = edges.select(place).union(edges.select(original.alias("o")).select("o.*")).distinct()
    data, at = F.col("text").cast("binary"), F.col("at")
    beyond = F.when(F.col("right"), F.substring(data, at + 1, F.lit(reach))).otherwise(
        F.substring(data, F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach))))
    beyond = write_stage(wanted.join(texts, ["id", "row"]).select(F.struct(place).alias("place"), beyond.alias("beyond"))
                         .distinct(), "surroundings")
    own = beyond.select(F.col("place").alias("own_place"), F.col("beyond").alias("own"))
    part = lambda c, n: F.when(F.col("right"), F.substring(c, F.lit(1), n)).otherwise(
        F.substring(c, F.length(c) - n + 1, n))
    longest = F.least(F.length("own"), F.length("beyond"))
    equal = lambda n: (n <= longest) & (part(F.col("own"), n) == part(F.col("beyond"), n))
    more = F.aggregate(F.array(*map(F.lit, GROWTH_STEPS)), F.lit(0),
                       lambda n, step: F.when(equal(n + step), n + step).otherwise(n))
    return (edges.join(own, F.struct(place) == F.col("own_place")).join(beyond, original == F.col("place"))
            .withColumn("more", more))


def repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages that occur earlier in the corpus, by id and place.

    One row per passage: the id column, ``start`` and ``end`` in UTF-8 bytes,
    ``n_chunks``, and ``original_id``, the document with the first occurrence
    of the passage's first chunk.  The first occurrence itself is not a repeat,
    so dropping all these passages leaves one copy of everything.  Rows with a
    null id are left out; rows that share an id count as one text after another
    only if their texts differ.

    Each passage of ``passage_words`` words holds a whole chunk.  Shorter ones
    are found if they do, and are reported from the size of that many words of
    one letter.  Ends are exact if the chunk there first occurs in the same
    surroundings; otherwise some of the ``passage_words / 3`` words next to an
    end can be missing.
    """
    # Up to 16 word starts lie in the first 32 bytes of a passage; the others must fill two windows, for two cuts.
    window = (passage_words - GEAR_BYTES // 2) // 2
    if window < 2:
        raise ValueError(f"passages must have at least {GEAR_BYTES // 2 + 4} words")
    texts = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
             .withColumn("row", F.xxhash64("text")))
    chunked = write_stage(chunk_texts(texts, window, ["id", "row"]).where(F.size("starts") > 0), "chunks")
    chunks = (chunked.select("id", "row", F.explode(F.arrays_zip("starts", "ends", "digests")).alias("c"))
              .select("id", "row", F.col("c.starts").alias("at"), F.col("c.ends").alias("until"),
                      F.col("c.digests").alias("digest")))
    # The first place of each chunk that occurs more than once; tasks compare their own chunks first.
    place = F.struct("id", "row", "at", "until")
    firsts = (chunks.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # Written, so that both sides of the join are shuffled by it and Spark can split a very common chunk over tasks.
    firsts = write_stage(firsts, "first-places")
    repeats = (chunks.join(firsts, "digest").where(place != F.col("first"))
               .select("id", "row", "at", "until", "first").distinct())
    in_text = Window.partitionBy("id", "row").orderBy("at")
    apart = F.coalesce(F.col("at") > F.lag("until").over(in_text), F.lit(True))
    runs = (repeats.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_text))
            .groupBy("id", "row", "run")
            .agg(F.count("*").alias("n_chunks"), F.min(F.struct("at", "first")).alias("a"),
                 F.max(F.struct("until", "first")).alias("b")))
    runs = write_stage(runs, "runs")
    edge = lambda at, first, first_at, right: F.struct(
        F.col(at).alias("at"), F.col(first).alias("first"), F.col(first_at).alias("first_at"), F.lit(right).alias("right"))
    edges = runs.select("id", "row", "run", "n_chunks", F.inline(F.array(
        edge("a.at", "a.first", "a.first.at", False), edge("b.until", "b.first", "b.first.until", True))))
    passages = (_grown(edges, texts).groupBy("id", "row", "run")
                .agg(F.min(F.when(~F.col("right"), F.col("at") - F.col("more"))).alias("start"),
                     F.max(F.when(F.col("right"), F.col("at") + F.col("more"))).alias("end"),
                     F.first("n_chunks").alias("n_chunks"),
                     F.min(F.when(~F.col("right"), F.col("first.id"))).alias("original_id")))
    # Passages that have grown into each other are one.
    by_start = Window.partitionBy("id", "row").orderBy("start", "run")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (passages.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("new").over(by_start))
            .groupBy("id", "row", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_chunks").cast("int").alias("n_chunks"),
                 F.min_by("original_id", F.struct("start", "run")).alias("original_id"))
            .where(F.col("end") - F.col("start") >= 2 * passage_words - 1)
            .select(F.col("id").alias(id_col), "start", "end", "n_chunks", "original_id"))


def corpus_repeats(spark, tables_dir: str) -> DataFrame:
    """All passages of documents that repeat an earlier place of the corpus."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
