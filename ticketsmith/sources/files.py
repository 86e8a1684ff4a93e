"""File formats the ticket flow exchanges: headed CSV, JSON arrays and JSON lines."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..shipping import ship_package
from .tables import with_partition_position

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a headed, fully quoted CSV (quotes doubled), keeping outer spaces."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "true").csv(path)


def read_csv_as_text(spark: SparkSession, path: str, position_col: str | None = "record_no") -> DataFrame:
    """Read a headed CSV with every column as text (no type inference).

    Multi-line records make each file one split, so records keep file order;
    ``position_col`` numbers them from 0.
    """
    df = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    if position_col is None:
        return df
    positioned = with_partition_position(df, position_col)
    return positioned.select(position_col, *[F.col(f"`{c}`") for c in df.columns])


def write_json_array(df: DataFrame, path: str, order_col: str | None = None) -> None:
    """Write rows as one indented UTF-8 JSON array file (non-ASCII kept).

    A single array file is an interchange format for small extracts; one task
    sorts and writes it, after all tasks have prepared its rows.  Without
    ``order_col`` rows keep their order.  Use JSON lines for large outputs.
    """
    ship_package(df.sparkSession)
    cols = [c for c in df.columns if c != order_col]
    order = F.col(order_col) if order_col else F.monotonically_increasing_id()
    lines = df.select(order.alias("_order"), F.to_json(F.struct(*cols)).alias("j"))
    one = lines.repartition(1).sortWithinPartitions("_order").select("j")

    def frame(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One line per element; the last element is held back so it gets no comma.
        pending = None
        yield pd.DataFrame({"value": ["["]})
        for pdf in batches:
            items = pdf["j"].tolist()
            if not items:
                continue
            if pending is not None:
                items = [pending] + items
            pending = items[-1]
            yield pd.DataFrame({"value": ["  " + x + "," for x in items[:-1]]})
        tail = ([] if pending is None else ["  " + pending]) + ["]"]
        yield pd.DataFrame({"value": tail})

    framed = one.mapInPandas(frame, "value string")
    framed.write.mode("overwrite").text(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files each holding one JSON array, with a fixed schema."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines, nulls written as JSON null so they read back as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
