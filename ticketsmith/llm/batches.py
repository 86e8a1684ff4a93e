"""Column-at-a-time Python over documents, in Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..shipping import ship_package

ROWS_AT_ONCE = 256
"""Rows whose texts a task holds as Python objects at one time."""

#: Text columns in, result columns out: one list (or array) per declared field.
Annotator = Callable[[list], dict]


def annotate(df: DataFrame, text_col: str, make: Callable[[], Annotator],
             fields: Sequence[T.StructField], keep: Sequence[str] | None = None) -> DataFrame:
    """Append columns that Python computes from a text column.

    ``make`` runs once per task and returns a function from a list of texts
    (None for null) to a dict of columns.  ``keep`` names the input columns to
    carry along, all by default; a kept column with the name of a new one is
    replaced by it.  No shuffle; only kept columns and the text reach Python.
    """
    ship_package(df.sparkSession)
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in kept] + list(fields))
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                columns = compute(part.column(len(kept)).to_pylist())
                arrays = [part.column(i) for i in range(len(kept))]
                arrays += [pa.array(columns[f.name], type=t) for f, t in zip(fields, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)
        # Workers are used again: what this task took would stay with them.
        pa.default_memory_pool().release_unused()

    source = df.select(*[F.col(f"`{c}`") for c in kept],
                       F.col(f"`{text_col}`").cast("string").alias("__text"))
    return source.mapInArrow(run, schema)


def write_stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to a new folder in shared storage and read it back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    from ..session import new_work_dir

    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those ``rows`` whose number ``row`` is also in ``wanted``, where it may repeat.

    Numbers close to each other are packed as bits of one value.  That keeps the list small, so Spark can send it to
    every task and needn't shuffle all rows, with their texts, to find the few that are wanted.
    """
    span, bit = F.shiftright("row", 6), F.expr("shiftleft(1L, cast(row & 63 as int))")
    packed = write_stage(wanted.groupBy(span.alias("span")).agg(F.bit_or(bit).alias("bits")), "wanted-rows")
    return rows.join(packed, span == packed["span"]).where(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns)
