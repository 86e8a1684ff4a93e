"""Web archives: write pages as WARC records, and give every record its own gzip member.

A crawler that compresses an archive as one gzip stream makes it useless for
random access.  The normaliser inflates such a stream once, record by record,
writes each record as its own gzip member, and an index beside the archives
says where each member lies.

Archives are binary files that tasks write through Spark's text writer, so
they reach any file system Spark knows and lost tasks are committed once.  The
writer ends each row with a fixed byte.  A record ends in a line feed and a
gzip member of under 16 MB in a zero byte, which are left out of the row and
written as its end; a larger member gets an empty one behind it, which inflates
to nothing.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_work_dir
from ..shipping import ship_package
from .batches import write_stage

DEDUPLICATED_FROM = 100
"""Bytes from which an equal payload is stored once and revisited."""
RECORDS_PER_FILE = 5_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 20


# --- records ---------------------------------------------------------------------------------

def page_records(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC/1.1 record per page as a string column ``record``.

    Of pages with equal payloads of at least ``DEDUPLICATED_FROM`` bytes, the
    one with the smallest id is a response and the others revisit it without
    the payload; repeated rows of that smallest id are all responses.  A null
    html is an empty payload, a null url gives a record without a target.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    hashed = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                          F.sha2(html.cast("binary"), 256).alias("digest"), F.octet_length(html).alias("bytes"))
    repeated = (hashed.where(F.col("bytes") >= DEDUPLICATED_FROM).groupBy("digest")
                .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Written first: its true size then decides whether the pages have to be shuffled.
    joined = hashed.join(write_stage(repeated, "repeated-pages"), "digest", "left")
    revisits = ~F.col("first_id").eqNullSafe(F.col("id")) & F.col("first_id").isNotNull()
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("unknown")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisits, "").otherwise(F.col("html")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", uri("id")), line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisits, F.concat(line("WARC-Refers-To", uri("first_id")),
                                  line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    return joined.select(F.concat(head, block, F.lit("\r\n\r\n")).alias("record"))


def write_single_stream(records: DataFrame, path: str) -> None:
    """Write records to new archives, each compressed as one gzip stream."""
    (records.select(F.expr("left(record, length(record) - 1)"))
     .write.option("lineSep", "\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


# --- reading ---------------------------------------------------------------------------------

def inflate(data: bytes) -> Iterator[tuple[bytes, int]]:
    """Inflated parts of a gzip file, with the position where the member of each part ends (-1: not yet)."""
    at, view = 0, memoryview(data)
    while at < len(data):
        member = zlib.decompressobj(31)
        while not member.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a gzip member")
            part = member.decompress(view[at:at + _CHUNK])
            at = min(at + _CHUNK, len(data)) - len(member.unused_data)
            yield part, at if member.eof else -1


def header_fields(head: bytes) -> dict[str, str]:
    """Named fields of a WARC or HTTP header, by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def split_records(parts: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, with their final blank lines, from the inflated parts of an archive."""
    held = bytearray()
    needed = None
    for part in parts:
        held += part
        while True:
            if needed is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                needed = end + 4 + int(header_fields(bytes(held[:end]))["content-length"]) + 4
            if len(held) < needed:
                break
            yield bytes(held[:needed])
            del held[:needed]
            needed = None
    if held:
        raise ValueError("the archive ends within a record")


def as_member(record: bytes) -> bytes:
    """The record as a gzip member whose last byte is zero."""
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = pack.compress(record) + pack.flush()
    if member[-1]:
        empty = zlib.compressobj(6, zlib.DEFLATED, 31)
        member += empty.flush()
    return member


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite archives with one gzip member per record and index them.

    New archives go to ``target``/archives and the index to ``target``/index,
    which is returned: archive file, ``offset`` and ``length`` of the member,
    and what :func:`record_summary` says of the record.  A task holds one
    compressed source archive and one record.  An archive that is cut off or
    malformed fails the job.
    """
    ship_package(spark)

    def rewrite(batches):
        import pyarrow as pa

        def members():
            for batch in batches:
                for content in batch.column(0):
                    for record in split_records(part for part, _ in inflate(content.as_buffer().to_pybytes())):
                        yield as_member(record)[:-1]
        rows, size = [], 0
        for member in members():
            rows.append(member)
            size += len(member)
            if size > _CHUNK:
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["member"])
                rows, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["member"])

    (_archives(spark, source).select("content").mapInArrow(rewrite, "member binary")
     .select(F.col("member").cast("string")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(f"{target}/archives"))
    index = index_archives(spark, f"{target}/archives")
    index.write.parquet(f"{target}/index")
    return spark.read.schema(index.schema).parquet(f"{target}/index")


_INDEX = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("offset", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("record_type", T.StringType()),
    T.StructField("page_id", T.LongType()), T.StructField("refers_to", T.LongType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType())])


def record_summary(record: bytes) -> dict:
    """Type, ids, and size and SHA-256 of the full payload; a response's payload is checked against both."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = header_fields(head)
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    size, digest = int(header_fields(http)["content-length"]), fields["warc-payload-digest"].partition(":")[2]
    if fields["warc-type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged payload in record {fields['warc-record-id']}")

    def number(name: str) -> int | None:
        last = fields.get(name, "").rstrip(">").rpartition(":")[2]
        return int(last) if last.lstrip("-").isdigit() else None

    return {"record_type": fields["warc-type"], "page_id": number("warc-record-id"),
            "refers_to": number("warc-refers-to"), "payload_bytes": size, "payload_digest": digest}


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives with one record per gzip member: where each record lies and what it holds."""
    ship_package(spark)

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held, start = [], [], 0
                for part, end in inflate(content.as_buffer().to_pybytes()):
                    held.append(part)
                    if end < 0:
                        continue
                    record = b"".join(held)
                    held = []
                    if record:
                        rows.append({"archive": name, "offset": start, "length": end - start, **record_summary(record)})
                    elif rows:
                        rows[-1]["length"] += end - start
                    start = end
                yield pa.RecordBatch.from_pylist(rows, schema=to_arrow_schema(_INDEX))

    from pyspark.sql.pandas.types import to_arrow_schema

    return _archives(spark, path).select(F.element_at(F.split("path", "/"), -1), "content").mapInArrow(read, _INDEX)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and return what they hold of each page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    work = new_work_dir(spark, "web-archives")
    write_single_stream(page_records(pages), f"{work}/streams")
    index = normalise(spark, f"{work}/streams", f"{work}/normalised")
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive",
                        "offset", "length")
