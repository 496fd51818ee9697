"""Web archives (WARC 1.1): write pages as records, and read archives back, damaged ones too.

Writing: each record is one gzip member, so that a reader can start at any record, and the
line breaks that close it are a member of their own.  Spark's text writer puts the members
into files and commits them, in any store that Spark writes to.  Pages with equal payloads
of SHARED bytes or more are stored once; the others become revisits that refer to that page.

Reading: files are cut into pieces, and each piece is a task's work.  A record is good if its
member unpacks with the right checksum, its version line, headers and length fit, and its
payload has the digest that the header names.  After a failed check the reader looks for the
next good record, goes on from there, and reports the bytes between as a row with `gap`, the
reason.  Archives that aren't compressed are read in one piece, since their payloads may quote
records.  One record at a time is held in memory.

A null `html` is an empty payload.  A null `url` becomes `about:blank`.  Rows without a
`page_id` are always stored whole, under a random id.  Repeated rows give repeated records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.workspace import scratch_dir

#: Least payload, in bytes, that is stored once for all equal ones.
SHARED = 1000
#: Bytes of a compressed archive in one task, read at once, and of rows sent on at once.
PIECE, READ, SENT = 1 << 26, 1 << 22, 1 << 23
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BREAKS = b"\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
FOUND = (
    "path string, offset long, length long, gap string, record_type string, record_id string, url string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


class Damage(Exception):
    """A failed check; the text says which."""


def with_originals(pages: DataFrame) -> DataFrame:
    """`pages` (`page_id`, `url`, `html`) with `refers_to`: the largest id with the same long payload, if that is another page."""
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    same = ["digest", "size"]
    large = hashed.filter((F.col("size") >= SHARED) & F.col("page_id").isNotNull()).select("page_id", *same).distinct()
    last = large.groupBy(*same).agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).filter("pages > 1")
    revisits = large.join(last.drop("pages"), same).filter("page_id < refers_to")
    return hashed.join(revisits, ["page_id", *same], "left")


def record_text(date: str) -> Column:
    """The WARC record of a row of `with_originals`, without the line breaks that close it."""

    def page_uri(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    again = F.col("refers_to").isNotNull()
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    lines = [
        F.lit("WARC/1.1"),
        F.when(again, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(page_uri("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.lit("about:blank"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), page_uri("refers_to")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    # concat_ws leaves out the null lines of records that refer to nothing.
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)


@F.arrow_udf(T.BinaryType())
def _member(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([gzip.compress(text.as_buffer(), 6, mtime=0) for text in texts.cast(pa.binary())], pa.binary())


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of `pages` to new archives in the folder `path`."""
    members = with_originals(pages).select(_member(record_text(date)).cast("string"))
    closing = gzip.compress(BREAKS, mtime=0).decode("latin-1")
    members.write.option("encoding", "ISO-8859-1").option("lineSep", closing).text(path)


class Source:
    """Bytes of a file from any place on, with a part of them in memory."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
        self.file = system.open_input_file(name)
        self.size, self.start, self.held = self.file.size(), 0, b""

    def read(self, at: int, count: int) -> bytes:
        """`count` bytes from `at` on, fewer at the end of the file."""
        if not self.start <= at <= at + count <= self.start + len(self.held):
            self.start, self.held = at, self.file.read_at(max(count, READ), at)
        return self.held[at - self.start : at - self.start + count]


def member_at(source: Source, at: int) -> tuple[bytes, int]:
    """The content of the gzip member that starts at `at`, and its end."""
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        packed = source.read(at, 1 << 15)
        if not packed:
            raise Damage("the file ends within a record")
        try:
            parts.append(unpacker.decompress(packed))
        except zlib.error as error:
            raise Damage("a record can't be unpacked") from error
        at += len(packed) - len(unpacker.unused_data)
    return b"".join(parts), at


def headers_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is left out."""
    fields = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.decode("latin-1").strip().lower(): value.decode("utf-8", "replace").strip() for name, _, value in fields}


def record_at(source: Source, at: int) -> tuple[dict | None, int]:
    """The fields of the record that starts at `at`, and its end; no fields for blank lines between records."""
    start = source.read(at, 9)
    if start.startswith(b"\x1f\x8b"):
        data, end = member_at(source, at)
        if not data.strip(b"\r\n"):
            return None, end
        head, _, block = data.partition(BREAKS)
    elif start.startswith((b"\r", b"\n")):
        return None, at + len(start) - len(start.lstrip(b"\r\n"))
    else:
        head, found, _ = source.read(at, 1 << 16).partition(BREAKS)
        if not found:
            raise Damage("no record starts here")
        block, end = None, at + len(head) + len(BREAKS)
    if not VERSION.match(head):
        raise Damage("no record starts here")
    fields = headers_of(head)
    if not fields.get("content-length", "").isdecimal():
        raise Damage("a record names no length")
    length = int(fields["content-length"])
    if block is None:
        if end + length > source.size:
            raise Damage("the file ends within a record")
        block, end = source.read(end, length), end + length
        if source.read(end, 2) not in (b"\r\n", b""):
            raise Damage("a record has another length than it names")
    elif len(block.rstrip(b"\r\n")) > length or len(block) < length:
        raise Damage("a record has another length than it names")
    return described(fields, block[:length]), end


def described(fields: dict[str, str], block: bytes) -> dict:
    """A record's row; `payload` is the block without HTTP headers, and null for revisits."""
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(BREAKS)
        http = headers_of(head)
    algorithm, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    kind, size = fields.get("warc-type"), len(payload)
    if kind == "revisit":
        payload = None
        size = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
    elif algorithm == "sha1" and len(digest) == 40 and hashlib.sha1(payload).hexdigest() != digest:
        raise Damage("a payload has another digest than its record names")
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": size,
        "payload": payload,
    }


def next_record(source: Source, at: int) -> int:
    """Where the first good record at or after `at` starts, or the end of the file."""
    while at < source.size:
        window = source.read(at, READ)
        found = START.search(window)
        if not found:
            # A start may be cut by the window's end.
            at += max(len(window) - 6, 1)
            continue
        at += found.start()
        try:
            if record_at(source, at)[0] is not None:
                return at
        except Damage:
            pass
        at += 1
    return source.size


def salvaged(source: Source, start: int, stop: int) -> Iterator[dict]:
    """Records that start in a piece of a file, and the gap that follows each, if one does.

    A gap belongs to the piece that holds the record before it, or to the first one.
    """
    if not source.read(0, 2).startswith(b"\x1f\x8b"):
        if start:
            return
        stop = source.size
    at = next_record(source, start) if start else 0
    if start and at >= stop:
        return
    while at < source.size:
        try:
            record, end = record_at(source, at)
            if record and at >= stop:
                return
            if record:
                yield {"offset": at, "length": end - at, **record}
        except Damage as damage:
            end = next_record(source, at + 1)
            yield {"offset": at, "length": end - at, "gap": str(damage)}
        at = end


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in FOUND.split(", "))])
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            rows, held = [], 0
            for row in salvaged(Source(path), start, start + PIECE):
                rows.append({"path": path, **row})
                held += len(row.get("payload") or b"") + 500
                if held > SENT:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the archives at `path`, and one with `gap` for each run of lost bytes.

    The tasks open the files themselves, so `path` must be on a shared disk or in a store
    that pyarrow knows (S3, GCS, Azure, HDFS).
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "length")
    pieces = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(PIECE).cast("long"))).alias("start"))
    return pieces.repartition(max(1, min(pieces.count(), 10_000))).mapInArrow(_read, FOUND)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write `pages` to archives in a new folder and read back what each record says about its page."""
    path = scratch_dir(spark, "web-archives")
    write_archives(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet").select("page_id", "url", "html"), path)
    found = read_archives(spark, path).filter("gap is null")

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return found.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
        "url",
    )
