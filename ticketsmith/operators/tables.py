"""Bronze, Silver and Gold table operations.

Without a transactional table format, tables are immutable folders: every
write creates a new one and readers pick the newest published one, so a path
being read is never overwritten.  On a table
format with MERGE support the same upsert can run as ``mergeInto``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import space_trim
from ..schemas import GOLD_FIELDS, TICKET_FIELDS
from ..sources import storage
from .documents import gold_document


class SchemaMismatchError(ValueError):
    """A batch's column names or types differ from the table's."""


def silver_cleanse(df: DataFrame) -> DataFrame:
    """Trim U+0020 spaces from subject and body and lower-case category."""
    return df.withColumns({
        "subject": space_trim("subject"),
        "body": space_trim("body"),
        "category": F.lower("category"),
    })


def dedupe_by_key(df: DataFrame, key: str = "ticket_id") -> DataFrame:
    """The last-arrived row per key.

    Within one partition the largest offset wins; when a key spans partitions
    the latest timestamp, then the larger partition (then offset) wins.  A
    grouped aggregate with map-side partial aggregation, so a hot key does not
    gather its rows into one task.
    """
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    by_offset = F.max_by(row, F.struct("offset", "timestamp", "partition"))
    by_time = F.max_by(row, F.struct("timestamp", "partition", "offset"))
    agg = df.groupBy(key).agg(
        by_offset.alias("_o"), by_time.alias("_t"),
        (F.min("partition") != F.max("partition")).alias("_multi"))
    pick = F.when(F.col("_multi"), F.col("_t")).otherwise(F.col("_o"))
    return agg.select(key, *[pick.getField(c).alias(c) for c in others])


def merge_by_key(target: DataFrame, source: DataFrame, key: str = "ticket_id", columns=TICKET_FIELDS) -> DataFrame:
    """Upsert: replace every target row whose key equals a source key, insert the rest.

    Matches replace all columns with no recency test; null keys never match;
    nothing is deleted.  ``source`` must hold one row per key.  Rows with a null
    key bypass the join, which would otherwise gather them in one task.
    """
    cols = list(columns)
    tgt, src = target.select(*cols), source.select(*cols)
    has_key = F.col(key).isNotNull()
    new = src.where(has_key).select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    joined = tgt.where(has_key).join(new, F.col(key) == F.col(f"_s_{key}"), "full_outer")
    matched = F.col(f"_s_{key}").isNotNull()
    merged = joined.select(*[F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in cols])
    return merged.unionByName(tgt.where(~has_key)).unionByName(src.where(~has_key))


def gold_upsert(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Merge documents built from all of Silver into Gold on ticket_id.

    A ticket that Silver holds several times merges as one document, the
    smallest; rows without an id match nothing and are added each time.
    """
    docs = gold_document(silver)
    rest = [c for c in GOLD_FIELDS if c != "ticket_id"]
    single = (docs.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id")
              .agg(F.min(F.struct(*rest)).alias("_row")).select("ticket_id", "_row.*").select(*GOLD_FIELDS))
    merged = merge_by_key(gold, single, "ticket_id", GOLD_FIELDS)
    return merged.unionByName(docs.where(F.col("ticket_id").isNull()).select(*GOLD_FIELDS))


def _committed(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/_SUCCESS")


def write_counted(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write a Parquet folder and return its number of rows, counted while writing.

    Every refresh writes whole tables again, so they are compressed with zstd, which takes less space than the default.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("compression", "zstd").parquet(path)
    return seen.get.get("rows", 0)


class VersionedTable:
    """A table of immutable folders; a small file for each published version names its folder.

    ``stage`` writes a candidate that no reader sees, ``publish`` makes it the
    next version.  The same small file lists the batches that the version
    holds, so data and list can't disagree.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        return sorted(int(n) for n in storage.list_names(self.spark, f"{self.path}/published") if n.isdigit())

    def exists(self) -> bool:
        return bool(self.versions())

    def _published(self, version: int | None) -> dict:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no published version under {self.path}")
        number = versions[-1] if version is None else version
        return json.loads(storage.read_small_text(self.spark, f"{self.path}/published/{number}"))

    def batches(self) -> list[str]:
        """The batches merged into the newest version."""
        return self._published(None)["batches"] if self.exists() else []

    def read(self, version: int | None = None) -> DataFrame:
        """The newest version (or a given one), read by path."""
        return self.read_staged(self._published(version)["folder"])

    def read_staged(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")

    def stage(self, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` to a new folder; returns its name and number of rows."""
        _check_schema(df, self.schema)
        folder = f"data-{uuid.uuid4().hex[:12]}"
        return folder, write_counted(df.select(*self.schema.fieldNames()), f"{self.path}/{folder}")

    def publish(self, folder: str, batches: list[str] | None = None) -> int:
        """Make a staged folder the next version; without ``batches`` it holds those of the last one."""
        record = {"folder": folder, "batches": self.batches() if batches is None else batches}
        number = (self.versions() or [0])[-1] + 1
        storage.write_small_text(self.spark, f"{self.path}/published/{number}", json.dumps(record))
        return number

    def write(self, df: DataFrame) -> int:
        """Publish ``df`` as the next version; returns its number."""
        return self.publish(self.stage(df)[0])

    def upsert(self, source: DataFrame, key: str = "ticket_id") -> int:
        """Create the table from ``source`` when absent, else merge it in as a new version."""
        if not self.exists():
            return self.write(source)
        return self.write(merge_by_key(self.read(), source, key, self.schema.fieldNames()))


def _check_schema(df: DataFrame, schema: T.StructType) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if sorted(got) != sorted(want):
        raise SchemaMismatchError(f"batch columns {got} differ from table columns {want}")


class AppendOnceTable:
    """An append-only table (Bronze) fed by identified batches, each appended once.

    Batches live in ``batch_id=<id>`` folders; appending an id that is already
    committed adds nothing, and a batch whose names or types differ is refused
    before anything is written.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def batch_ids(self) -> list[str]:
        return sorted(n.split("=", 1)[1] for n in storage.list_names(self.spark, self.path)
                      if n.startswith("batch_id=") and _committed(self.spark, f"{self.path}/{n}"))

    def append(self, batch: DataFrame, batch_id: str) -> int:
        """Append a batch once; returns the rows appended, none when the id was already there."""
        _check_schema(batch, self.schema)
        if batch_id in self.batch_ids():
            return 0
        # An earlier run may have left an unfinished folder.
        return write_counted(batch.select(*self.schema.fieldNames()), f"{self.path}/batch_id={batch_id}", "overwrite")

    def read(self, batch_ids: list[str] | None = None) -> DataFrame:
        ids = self.batch_ids() if batch_ids is None else batch_ids
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/batch_id={i}" for i in ids]
        return self.spark.read.schema(self.schema).parquet(*paths)
