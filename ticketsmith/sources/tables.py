"""Parquet tables and stable row positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files or folders."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to a new folder of the shared storage and read it back, so that later steps don't repeat it."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet_with_position(spark: SparkSession, path: str, name: str = "line_no") -> DataFrame:
    """Read Parquet and add the 0-based row position across its files.

    Files are ordered by path and rows by their index inside the file, so the
    position is stable across reruns and task retries.  With several files a
    one-row-per-file count table (bounded by the file count) is broadcast.
    """
    raw = spark.read.parquet(path)
    cols = [F.col(f"`{c}`") for c in raw.columns]
    df = raw.select(*cols, F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.row_index").alias("_row"))
    if len(raw.inputFiles()) <= 1:
        return df.select(*cols, F.col("_row").cast("bigint").alias(name))
    counts = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (df.join(F.broadcast(offsets), "_file")
              .select(*cols, (F.col("_base") + F.col("_row")).cast("bigint").alias(name)))


def with_partition_position(df: DataFrame, name: str) -> DataFrame:
    """Add a 0-based position following partition order, then row order in a partition.

    Use on a DataFrame whose partitions are in a meaningful order (a sorted
    result, or a scan of one file).  Only one row per partition reaches the
    broadcast offset table.  The input should be deterministic (checkpoint it
    after a sort with ties).
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, (F.col("_base") + local).cast("bigint"))
                  .drop("_mid", "_pid", "_base"))
