"""Near-duplicate documents by MinHash bands, checked with odd sketches.

A document is the set of its distinct word n-grams.  ``SAMPLES`` MinHash values
are cut into bands; documents that agree on a band become a candidate pair.
More MinHash values, one for each range of hashes, are folded into a bitmap
that holds the parity of how many values fell on each bit.  Equal values of two
documents cancel out when their bitmaps are combined by exclusive or, so the
bits that are left count the values that differ.  At high similarities this
is a close estimate from 256 bytes, and pairs that can't be similar enough are
dropped before their texts are read.  All others are compared by their whole sets.

Documents in a band are first compared with one leading document, not with each
other: the one that shares its bands with most others, which lies in the middle
of its family.  Only documents left in different components are compared across
them, in cells of bounded size, and a cell returns no more links than connect its components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..shipping import ship_package
from .batches import annotate, only_rows, write_stage
from .components import connected_components
from .ngram_join import WORDS, Incidence, linked_pairs, links_of_cells

PERCENT = 85
BANDS, BAND_VALUES = 32, 4
"""At a similarity of 0.85 documents agree on no band with a chance of 6 in 100 billion."""
RANGES, BITS = 512, 2048
"""MinHash values that are folded into a bitmap, and its size."""
CHANCE = 1e-9
"""Chance at most that the bitmap drops a pair at the lowest similarity."""
CELL_ROWS = 1_000
"""Rows on each side of a cell."""
_COLUMNS_AT_ONCE = 2_048
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_SAMPLE = np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)[:, None]
_MASKS, _FACTORS = _mixed(_SAMPLE * _ODD), _mixed(_SAMPLE * _ODD + np.uint64(7)) | np.uint64(1)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key for each band of MinHash values; ``hashes`` are those of a set that isn't empty."""
    lowest = np.full(len(_SAMPLE), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), _COLUMNS_AT_ONCE):
        part = (hashes[start:start + _COLUMNS_AT_ONCE] ^ _MASKS) * _FACTORS
        lowest = np.minimum(lowest, part.min(axis=1))
    bands = _mixed(lowest * _FACTORS[:, 0]).reshape(BANDS, BAND_VALUES).sum(axis=1, dtype=np.uint64)
    return _mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(hashes: np.ndarray) -> np.ndarray:
    """Parity bitmap, as 64-bit numbers, of the smallest hash in each range; ``hashes`` are sorted."""
    span = hashes >> np.uint64(64 - (RANGES - 1).bit_length())
    lowest = hashes[np.flatnonzero(np.diff(span, prepend=np.uint64(RANGES)))]
    bits = (_mixed(lowest * _ODD) % np.uint64(BITS)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=BITS) & 1).astype(np.uint8)).view(np.int64)


def widest_differences(percent: int = PERCENT, chance: float = CHANCE) -> list[int]:
    """For 0 to ``RANGES`` values: how many bits may differ before a pair is too unlike.

    Each value differs with a chance of one less the similarity and then
    flips up to two bits; the bound is exceeded with no more than ``chance``.
    """
    odd = np.zeros((RANGES + 1, BITS + 1))
    state, filled = np.eye(1, BITS + 1)[0], np.arange(BITS + 1) / BITS
    for differing in range(RANGES + 1):
        odd[differing] = state
        for _ in range(2):
            state = np.append(0, (state * (1 - filled))[:-1]) + np.append((state * filled)[1:], 0)
    beyond = np.cumsum(odd[:, ::-1], axis=1)[:, ::-1]
    differ, likely = 1 - percent / 100, np.eye(RANGES + 1)
    for values in range(1, RANGES + 1):
        before = likely[values - 1]
        likely[values] = before * (1 - differ) + np.append(0, before[:-1]) * differ
    return ((likely @ beyond > chance).sum(axis=1) - 1).tolist()


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Add the size of the set, its digest, band keys and bitmap; empty sets have no bands."""
    def make():
        incidence = Incidence(words)
        nothing = np.zeros(0, np.int64)

        def compute(texts: list) -> dict:
            sets = [incidence(t) for t in texts]
            return {"n_shingles": [len(s) for s in sets],
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "bands": [band_keys(s) if len(s) else nothing for s in sets],
                    "sketch": [odd_sketch(s) if len(s) else nothing for s in sets]}
        return compute
    numbers = T.ArrayType(T.LongType())
    return annotate(docs, "text", make, [T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
                                         T.StructField("bands", numbers), T.StructField("sketch", numbers)])


def _alike(percent: int) -> Column:
    """Whether sets a and b can be similar enough, by their sizes and bitmaps."""
    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    bits = F.expr(" + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(BITS // 64)))
    bounds = F.expr(f"array({', '.join(map(str, widest_differences(percent)))})")
    values = F.least(F.lit(RANGES), F.ceil(100 * smaller / percent).cast("int"))
    return (100 * smaller >= percent * larger) & (bits <= bounds[values])


def _side(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(F.col("row").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))


def possible_partners(sketches: np.ndarray, sizes: np.ndarray, components: np.ndarray, bounds: np.ndarray,
                      percent: int = PERCENT) -> np.ndarray:
    """Which rows have a row of another component that sizes and bitmaps (see :func:`widest_differences`) allow to be similar enough."""
    signs = 1 - 2 * np.unpackbits(sketches.view(np.uint8), axis=1).astype(np.float32)
    values = np.minimum(RANGES, -(-100 * sizes // percent))
    found = np.zeros(len(sizes), bool)
    for start in range(0, len(sizes), 256):
        part = slice(start, start + 256)
        differing = (BITS - signs[part] @ signs.T) / 2
        smaller = np.minimum(sizes[part, None], sizes)
        near = ((100 * smaller >= percent * np.maximum(sizes[part, None], sizes)) & (components[part, None] != components)
                & (differing <= bounds[np.minimum(values[part, None], values)]))
        found[part] = near.any(axis=1)
    return found


def _links_across(shared: DataFrame, state: DataFrame, signs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between components among documents that agree on a band.

    The bands of one leading document are one family.  Its largest component
    is not compared with itself: all other rows meet all rows, in cells.
    """
    named = (shared.join(state, shared["row"] == state["node"], "left")
             .select("band", F.col("leader").alias("family"), "row", F.coalesce("component", "row").alias("component")))
    mixed = named.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    members = write_stage(named.join(mixed.select("band"), "band").select("family", "row", "component").distinct(), "open-bands")
    sizes = members.groupBy("family", "component").agg(F.count("*").alias("n"))
    families = (sizes.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                            F.sum("n").alias("rows"), F.max("n").alias("most"))
                .select("family", "main", F.ceil(F.col("rows") / CELL_ROWS).cast("int").alias("down"),
                        F.ceil((F.col("rows") - F.col("most")) / CELL_ROWS).cast("int").alias("across")))
    inside = members.join(families, "family")
    deal = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cell = ["family", "i", "j"]
    minor = inside.where("component != main").withColumn("i", deal("across")).withColumn("j", every("down"))
    whole = inside.withColumn("j", deal("down")).withColumn("i", every("across"))
    placed = minor.select(*cell, "row", "component").union(whole.select(*cell, "row", "component")).distinct()
    ship_package(shared.sparkSession)
    bounds = np.array(widest_differences(percent))

    def with_partners(table):
        sketches = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        numbers = lambda name: table.column(name).to_numpy()
        keep = possible_partners(sketches, numbers("n"), numbers("component"), bounds, percent)
        return table.select([*cell, "row", "component"]).filter(pa.array(keep))

    likely = (placed.join(signs, "row").groupBy(*cell)
              .applyInArrow(with_partners, "family long, i int, j int, row long, component long"))
    return links_of_cells(likely, texts, cell, words, percent)


def group_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
                          words: int = WORDS, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every document.

    Documents are linked if the Jaccard similarity of their sets of distinct
    word n-grams is at least ``percent``; a text of fewer words than an n-gram
    is one n-gram.  The component is the smallest id that links reach, and the
    document with that id is kept.  Null, empty and blank texts are linked with nothing
    and kept.  Where an id repeats, each row is a document, so copies of a
    kept row are kept too.  Input columns with one of the new names are replaced.
    """
    new = ("n_shingles", "component_id", "kept")
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    others = [c for c in kept if c != text_col] or [id_col]
    source = docs.select(F.struct(*others).alias("others"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = write_stage(_signatures(source, words).withColumn("row", F.monotonically_increasing_id()), "signatures")
    # Equal sets are one from here on.
    sets = write_stage(rows.where("n_shingles > 0").groupBy("digest")
                       .agg(F.min("row").alias("row"), F.min("id").alias("least_id")), "distinct-sets")
    texts = rows.select("row", F.col("n_shingles").alias("n"), "text")
    postings = only_rows(rows.select("row", "bands"), sets).select(F.explode("bands").alias("band"), "row")
    held = postings.groupBy("band").agg(F.count("*").alias("rows")).where("rows > 1")
    shared = write_stage(postings.join(held, "band"), "bands")
    central = shared.groupBy("row").agg(F.sum("rows").alias("central"))
    leaders = (shared.select("band", "row").join(central, "row").groupBy("band")
               .agg(F.max_by("row", F.struct("central", "row")).alias("leader")))
    shared = write_stage(shared.select("band", "row").join(leaders, "band"), "led-bands")
    signs = only_rows(rows.select("row", F.col("n_shingles").alias("n"), "sketch"), shared)
    near = (shared.where("row != leader").select(F.col("row").alias("a"), F.col("leader").alias("b")).distinct()
            .join(_side(signs, "a"), "a").join(_side(signs, "b"), "b").where(_alike(percent)).select("a", "b"))
    first = write_stage(linked_pairs(near, texts, words, percent), "links")
    more = write_stage(_links_across(shared, connected_components(first), signs, texts, words, percent), "links")
    state = connected_components(first.union(more))
    named = (sets.join(state, sets["row"] == state["node"], "left")
             .select("digest", "least_id", F.coalesce("component", "row").alias("component")))
    found = named.join(named.groupBy("component").agg(F.min("least_id").alias("smallest")), "component").select("digest", "smallest")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("smallest"))
    back = [F.col("text").alias(c) if c == text_col else F.col("others").getField(c).alias(c) for c in kept]
    return (rows.select("others", "id", *(["text"] if text_col in kept else []), "digest", "n_shingles")
            .join(found, "digest", "left")
            .select(*back, "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))


def near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Per document of the documents table: set size, component of its near-copies, and whether it is kept."""
    return group_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep=["doc_id"])
