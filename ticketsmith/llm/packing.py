"""Pack token sequences into as few fixed-size training sequences as possible.

Pieces above a third of the capacity are matched greedily, at most two to a
sequence; smaller ones then go where they fit best.  Only lengths matter for
that, and there are no more lengths than the capacity, so the plan is made on
the number of pieces of each length.  Every piece finds its place from its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

import bisect
import os
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..shipping import ship_package
from .batches import write_stage
from .vocabulary import TokenIds

CAPACITY = 2048
SEPARATOR = 0


@dataclass(frozen=True)
class Placement:
    """Where pieces of one length go, from rank ``first_rank`` on.

    ``per_sequence`` of them follow each other in each sequence from
    ``sequence`` on, starting at ``offset``.
    """

    length: int
    first_rank: int
    sequence: int
    per_sequence: int
    offset: int


class _Gaps:
    """Runs of equal sequences by the room they have left."""

    def __init__(self) -> None:
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if room not in self.runs:
                bisect.insort(self.rooms, room)
                self.runs[room] = []
            self.runs[room].append((sequence, count))

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Take out (room, sequence, count) with the least room that is enough."""
        i = bisect.bisect_left(self.rooms, length)
        if i == len(self.rooms):
            return None
        room = self.rooms[i]
        sequence, count = self.runs[room].pop()
        if not self.runs[room]:
            del self.runs[room], self.rooms[i]
        return room, sequence, count


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Placement], int]:
    """Placements for ``counts`` pieces of each length, and the number of sequences."""
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    plan: list[Placement] = []
    gaps, used = _Gaps(), 0

    def place(length: int, count: int, sequence: int, per_sequence: int, offset: int) -> None:
        plan.append(Placement(length, placed[length], sequence, per_sequence, offset))
        placed[length] += count
        left[length] -= count

    # Large pieces, longest first: each takes the longest other large piece that fits beside it.
    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            i = bisect.bisect_right(large, min(capacity - length, length)) - 1
            while i >= 0 and not left[large[i]]:
                i -= 1
            mate = large[i] if i >= 0 else None
            if mate == length and left[length] == 1:
                i -= 1
                while i >= 0 and not left[large[i]]:
                    i -= 1
                mate = large[i] if i >= 0 else None
            if mate is None:
                count, room = left[length], capacity - length
                place(length, count, used, 1, 0)
            elif mate == length:
                count, room = left[length] // 2, capacity - 2 * length
                place(length, 2 * count, used, 2, 0)
            else:
                count, room = min(left[length], left[mate]), capacity - length - mate
                place(length, count, used, 1, 0)
                place(mate, count, used, 1, length)
            gaps.add(room, used, count)
            used += count

    # Small pieces, longest first, into the tightest gap, or else into new sequences.
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            found = gaps.tightest(length)
            if found is None:
                found = capacity, used, -(-left[length] // (capacity // length))
                used += found[2]
            room, sequence, count = found
            each = room // length
            full = min(count, left[length] // each)
            if full:
                place(length, full * each, sequence, each, capacity - room)
                gaps.add(room - each * length, sequence, full)
            if full < count:
                rest = left[length]
                if rest:
                    place(length, rest, sequence + full, each, capacity - room)
                    gaps.add(room - rest * length, sequence + full, 1)
                    full += 1
                gaps.add(room, sequence + full, count - full)
    return plan, used


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                    capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """Token ids of every document, cut only where a document exceeds the capacity.

    One row per piece: the id column, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit numbers).  A document ends with the separator id; a null or empty
    text is the separator alone.  The first piece of a long document takes
    what the full ones leave.  Other input columns are dropped.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as fh:
        shared = docs.sparkSession.sparkContext.broadcast(fh.read())
    schema = T.StructType([docs.schema[id_col], T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    end = int(separator).to_bytes(4, "little")

    def run(batches):
        import pyarrow as pa

        encode = TokenIds(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows, piece, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    tokens = encode(text or "") + end
                    total = len(tokens) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        piece.append(k)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(tokens[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    names=schema.names)
        pa.default_memory_pool().release_unused()

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame, *, length_col: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, in as few sequences as best-fit finds.

    Lengths must lie between 1 and the capacity.  Pieces of a sequence follow
    each other without gaps from offset 0.  The pieces are written to shared
    storage once and keep all their columns, but for earlier ones of the two
    names.  What reaches the driver is one count for each length.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    added = [T.StructField("__task", T.LongType()), T.StructField("__rank", T.LongType())]
    schema = T.StructType([*pieces.schema.fields, *added])
    at = pieces.columns.index(length_col)

    def number(batches):
        """Rank of each piece among those of its length in this task."""
        import pyarrow as pa

        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column(at).to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            first = np.searchsorted(ordered, ordered)
            rank = np.empty(len(lengths), np.int64)
            rank[order] = np.arange(len(lengths)) - first + seen[ordered]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), task)), pa.array(rank)], names=schema.names)

    numbered = write_stage(pieces.mapInArrow(number, schema), "packing")
    held = numbered.groupBy("__task", F.col(length_col).alias("__length")).agg(F.count("*").alias("__n"))
    before = (Window.partitionBy("__length").orderBy("__task")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = held.withColumn("__earlier", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    counts = {r[0]: r[1] for r in numbered.groupBy(length_col).count().collect()}
    plan, _ = plan_packing(counts, capacity)
    plan.sort(key=lambda p: (p.length, p.first_rank))
    places = np.array([(p.length, p.first_rank, p.sequence, p.per_sequence, p.offset) for p in plan],
                      np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(places)
    out = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                        T.StructField("offset", T.LongType())])
    far = 1 << 44

    def locate(batches):
        """Sequence and offset from length and rank."""
        import pyarrow as pa

        length, first, sequence, each, offset = shared.value.T
        keys = length * far + first
        for batch in batches:
            own = batch.column(at).to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            i = np.searchsorted(keys, own * far + rank, side="right") - 1
            within = rank - first[i]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[i] + within // each[i]),
                 pa.array(offset[i] + within % each[i] * own)], names=out.names)

    ranked = (numbered.withColumn("__length", F.col(length_col).cast("long"))
              .join(earlier.withColumn("__length", F.col("__length").cast("long")), ["__task", "__length"])
              .select(*pieces.columns, (F.col("__rank") + F.col("__earlier")).alias("__rank")))
    return ranked.mapInArrow(locate, out)


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pieces of all documents with a checksum of their ids and their place in a sequence.

    The pieces are written before they are packed, so that no task needs a
    second Python worker beside the one that holds the vocabulary.
    """
    pieces = (tokenize_pieces(docs, tokenizer_path)
              .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack_pieces(write_stage(pieces, "pieces"))


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
