"""Join of documents whose word n-grams overlap: connected near-copies.

Documents are rows and n-grams columns of a sparse 0/1 matrix; the product of
two rows is the number of n-grams they share.  The product is only taken
within blocks of rows that can reach the wanted similarity:

- The sizes of two sets bound how many n-grams can differ.  The columns are cut
  into more ranges than that, so linked rows agree entirely on some range, and
  rows that agree on a range form a block.  Small sets, of which a range can be
  empty, are blocked by as many of their smallest columns as can differ, plus
  one.
- In each block every row is multiplied with one leading row, not with all
  others, and links make components.  Only rows that agree on enough ranges
  with other components can link these: they are multiplied with each other,
  in tiles of bounded size, and each tile returns no more links than it needs
  to connect its components.

Large sets use the first ``RANGES`` ranges.  At the lowest similarity linked
rows agree on each with a chance of over a third, so that all of them differ
in about one of a hundred million pairs; for closer copies it is far rarer.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..shipping import ship_package
from .batches import annotate, only_rows, write_stage
from .components import connected_components

WORDS = 5
RANGES = 40
AGREEING = 3
"""Ranges that linked large sets agree on, at least; fourteen are usual at the lowest similarity."""
TILE, TILE_ROWS = 200_000, 1_500
"""N-grams and rows on one side of a tile, at most."""
COMMON = 32
"""Columns with more rows than this in a tile are multiplied as dense ones."""
SMALL = 40
"""Sets up to this size are blocked by single columns."""
_GROWTH = 1.5
_REMEMBERED = 60_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53],
                np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _ODD[0]


class Incidence:
    """Columns of a text's row: sorted 64-bit hashes of its distinct n-grams."""

    def __init__(self, words: int = WORDS) -> None:
        self.words, self.known = words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        from xxhash import xxh3_64_intdigest

        words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
        known = self.known
        if len(known) > _REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxh3_64_intdigest(word)
        codes = np.array([known[w] for w in words], np.uint64)
        size = min(self.words, len(codes))
        if not size:
            return codes
        total = np.full(len(codes) - size + 1, np.uint64(size))
        for i in range(size):
            total = _mixed(total + codes[i:len(codes) - size + 1 + i] * _ODD[i % 5])
        return np.unique(total)


def block_keys(columns: np.ndarray) -> np.ndarray:
    """Keys of the blocks that a row belongs to, for a similarity of at least 0.8."""
    n, keys = len(columns), []
    if not n:
        return np.zeros(0, np.int64)
    if n <= SMALL * 5 // 4:
        keys.append(_mixed(columns[:n - -(-4 * n // 5) + 1]))
    if n > SMALL:
        level = int(np.log(n / SMALL) / np.log(_GROWTH))
        # A larger partner can belong to the next level of sizes.
        levels = [level] + [level + 1] * (n >= 0.8 * SMALL * _GROWTH ** (level + 1))
        for level in levels:
            ranges = int(2 * SMALL * _GROWTH ** (level + 1) / 9) + 1
            for turn in range(-(-RANGES // ranges)):
                own = columns if not turn else np.sort(columns * _ODD[turn % 5] + np.uint64(turn))
                wanted = min(ranges, RANGES - turn * ranges)
                edges = (np.arange(wanted + 1, dtype=np.float64) / ranges * 2.0 ** 64)
                at = np.searchsorted(own, np.minimum(edges, 2.0 ** 64 - 2048).astype(np.uint64))
                if wanted == ranges:
                    at[-1] = n
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(own[:at[-1]]), dtype=np.uint64)])
                content = sums[at[1:]] - sums[at[:-1]]
                place = np.arange(wanted, dtype=np.uint64) + np.uint64(1000 * turn + 100_000 * (level + 1))
                keys.append(_mixed(content + place * _ODD[1])[at[1:] > at[:-1]])
    return np.unique(np.concatenate(keys)).view(np.int64)


def _rows_of(docs: DataFrame, text_col: str, words: int) -> DataFrame:
    """Every document with its number of n-grams, a digest of the set, and its block keys."""
    def make():
        row = Incidence(words)

        def compute(texts: list) -> dict:
            rows = [row(t) for t in texts]
            return {"n_shingles": [len(r) for r in rows], "blocks": [block_keys(r) for r in rows],
                    "digest": [hashlib.blake2b(r.tobytes(), digest_size=16).digest() for r in rows]}
        return compute
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
              T.StructField("blocks", T.ArrayType(T.LongType()))]
    return annotate(docs, text_col, make, fields)


def _postings(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Block, row and size for every block of one row of each set."""
    return (only_rows(rows.select("row", "n_shingles", "blocks"), sets)
            .select(F.explode("blocks").alias("block"), "row", F.col("n_shingles").alias("n")))


def linked_pairs(pairs: DataFrame, texts: DataFrame, words: int = WORDS, percent: int = 80) -> DataFrame:
    """Those pairs (a, b) whose sets have a similarity of at least ``percent``, by the exact product.

    ``texts`` has ``row``, ``n`` (size of the set) and ``text``.  Each text b is
    multiplied with the incidence rows of all texts a beside it in one step.
    """
    ship_package(pairs.sparkSession)
    pairs = write_stage(pairs, "pairs")
    texts = only_rows(texts, pairs.select(F.explode(F.array("a", "b")).alias("row")))
    side = lambda s: texts.select(F.col("row").alias(s), F.col("n").alias(f"n_{s}"), F.col("text").alias(f"text_{s}"))
    near = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    beside = pairs.join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b", "text_a", "text_b")

    def multiply(batches):
        import pyarrow as pa

        incidence, leading, columns = Incidence(words), None, None
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                leaders = batch.column(1).to_numpy()
                starts = [0, *(np.flatnonzero(np.diff(leaders)) + 1).tolist(), len(leaders)]
                linked = []
                for first, end in zip(starts, starts[1:]):
                    if leading != leaders[first]:
                        leading, columns = leaders[first], incidence(batch.column(3)[first].as_py())
                    rows = [incidence(t.as_py()) for t in batch.column(2).slice(first, end - first)]
                    sizes = np.array([len(r) for r in rows])
                    entries = np.concatenate(rows)
                    place = np.minimum(np.searchsorted(columns, entries), len(columns) - 1)
                    shared = np.add.reduceat((columns[place] == entries).astype(np.int64), np.cumsum(sizes) - sizes)
                    linked.append((100 + percent) * shared >= percent * (sizes + len(columns)))
                yield batch.select([0, 1]).filter(pa.array(np.concatenate(linked)))
        pa.default_memory_pool().release_unused()

    return beside.mapInArrow(multiply, "a long, b long")


def _overlaps(rows: list[np.ndarray]) -> np.ndarray:
    """The product of the rows with each other: how many columns each two share."""
    sizes = np.array([len(r) for r in rows])
    _, column, held = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rows)), sizes)
    total = np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = held[column] > COMMON
    which = np.unique(column[common])
    for start in range(0, len(which), 1024):
        part = which[start:start + 1024]
        dense = np.zeros((len(rows), len(part)), np.float32)
        own = common & (column >= part[0]) & (column <= part[-1])
        dense[row[own], np.searchsorted(part, column[own])] = 1
        total += dense @ dense.T
    # Entries of a rarer column stand side by side, at most COMMON of them.
    column, row = column[~common], row[~common]
    for apart in range(1, COMMON):
        same = np.flatnonzero(column[apart:] == column[:-apart])
        if not len(same):
            break
        np.add.at(total, (row[same], row[same + apart]), 1)
    return np.maximum(total, total.T)


def connecting_links(rows: list[np.ndarray], names: np.ndarray, components: np.ndarray,
                     percent: int = 80) -> list[tuple[int, int]]:
    """Links between rows of different components, as few as connect what is linked."""
    if not rows:
        return []
    sizes, shared = np.array([len(r) for r in rows], np.float32), _overlaps(rows)
    leader: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := leader.get(x, x)) != x:
            leader[x] = leader.get(up, up)
            x = up
        return x
    links = []
    for i in range(len(rows)):
        linked = (100 + percent) * shared[i, i + 1:] >= percent * (sizes[i] + sizes[i + 1:])
        others = i + 1 + np.flatnonzero(linked & (components[i + 1:] != components[i]))
        # One row of each other component is enough.
        for j in others[np.unique(components[others], return_index=True)[1]].tolist():
            one, other = top(int(components[i])), top(int(components[j]))
            if one != other:
                leader[one] = other
                links.append((int(names[i]), int(names[j])))
    return links


def links_of_cells(placed: DataFrame, texts: DataFrame, cell: list[str], words: int, percent: int = 80) -> DataFrame:
    """Connecting links among the rows of each cell, from their whole texts.

    ``placed`` has the columns ``cell``, ``row`` and ``component``, ``texts`` has ``row`` and ``text``.
    """
    ship_package(placed.sparkSession)
    placed = write_stage(placed, "cells")
    texts = only_rows(texts.select("row", "text"), placed)

    def multiply(table):
        import pyarrow as pa

        incidence = Incidence(words)
        rows = [incidence(t.as_py()) for t in table.column("text")]
        links = connecting_links(rows, table.column("row").to_numpy(), table.column("component").to_numpy(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return placed.join(texts, "row").groupBy(*cell).applyInArrow(multiply, "a long, b long")


def _links_between(shared: DataFrame, state: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Links between components among rows that have a leading row and enough blocks in common."""
    named = (shared.join(state, shared["row"] == state["node"], "left")
             .select("block", "row", "n", F.col("b").alias("family"), F.coalesce("component", "row").alias("component")))
    least = F.when(F.col("n") > 5 * SMALL // 4, AGREEING).otherwise(1)
    for _ in range(2):
        mixed = (named.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low != high").select("block"))
        inside = named.join(mixed, "block")
        enough = inside.groupBy("row").agg(F.count("*").alias("blocks"), F.max("n").alias("n")).where(F.col("blocks") >= least)
        named = write_stage(inside.join(enough.select("row"), "row", "left_semi"), "open-blocks")
    members = named.select("family", "row", "n", "component").distinct()
    tiles = (members.groupBy("family").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.ceil(F.greatest(F.sum("n") / TILE, F.count("*") / TILE_ROWS)).cast("int").alias("tiles"))
             .where("low != high").select("family", "tiles"))
    own = F.pmod(F.xxhash64("row"), F.col("tiles")).cast("int")
    placed = (members.join(tiles, "family").withColumn("own", own)
              .select("family", "row", "component", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
              .select("family", "row", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    return links_of_cells(placed, texts, ["family", "i", "j"], words)


def join_similar(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component`` to every document.

    Two documents are linked if their sets of distinct word n-grams have a
    Jaccard similarity of at least 0.8.  The component is the smallest id
    reachable by links (null only if all ids are), and ``component`` a number that
    no other component has, even if ids repeat.  Documents without words are
    linked with nothing.  A text of fewer words than an n-gram is one n-gram.
    Input columns with one of the new names are replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_shingles", "component_id", "component")]
    # The text is written once, whether or not it is also a kept column.
    others = [c for c in kept if c != text_col] or [id_col]
    source = docs.select(F.struct(*others).alias("kept"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = write_stage(_rows_of(source, "text", words).withColumn("row", F.monotonically_increasing_id()), "incidence")
    # Equal sets are one row of the matrix from here on.
    sets = write_stage(rows.where("n_shingles > 0").groupBy("digest")
                       .agg(F.min("row").alias("row"), F.min("id").alias("least_id")), "distinct-sets")
    postings = _postings(rows, sets)
    leaders = (postings.groupBy("block").agg(F.min("row").alias("b"), F.max("row").alias("last"))
               .where("b != last").select("block", "b"))
    shared = write_stage(postings.join(leaders, "block"), "blocks")
    texts = rows.select("row", F.col("n_shingles").alias("n"), "text")
    first = write_stage(linked_pairs(shared.where("row != b").select(F.col("row").alias("a"), "b").distinct(),
                                     texts, words), "links")
    more = write_stage(_links_between(shared, connected_components(first), texts, words), "links")
    state = connected_components(first.union(more))
    named = (sets.join(state, sets["row"] == state["node"], "left")
             .select("digest", "least_id", F.coalesce("component", "row").alias("component")))
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = named.join(smallest, "component")
    alone = F.col("n_shingles") == 0
    back = [F.col("text").alias(c) if c == text_col else F.col("kept").getField(c).alias(c) for c in kept]
    return (rows.select("kept", "id", "text", "row", "digest", "n_shingles").join(found, "digest", "left")
            .select(*back, "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
                    F.coalesce("component", "row").alias("component")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each component, with the columns of the input."""
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return join_similar(docs).where(first).dropDuplicates(["component"]).select(*docs.columns)


def similar_documents(spark, tables_dir: str) -> DataFrame:
    """Per document: number of distinct 5-word shingles and the component of its near-copies."""
    return join_similar(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep=["doc_id"])
