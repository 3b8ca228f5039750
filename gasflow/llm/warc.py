"""Web archives (WARC) of gzip members, written by many tasks at once and read
by byte ranges: a task owns the records that start inside its range."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasflow.session import shuffle_partitions

RANGE_BYTES = 8 << 20
MAGIC = b"\x1f\x8b\x08"
# A gzip member of an empty text; its last byte is zero.
EMPTY_MEMBER = bytes.fromhex("1f8b080000000000000303000000000000000000")
ID = "urn:page:"
# Kinds of records that hold a page or stand for one.
PAGE_TYPES = ("response", "resource", "revisit")

RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, "
    "record_id string, refers_to_id string"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without the payload."""
    digest = payload_digest(payload)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append("WARC-Target-URI: " + quote(url, safe="!#$&'()*+,/:;=?@[]~%"))
    if refers_to is not None:
        headers.append(f"WARC-Refers-To: <{ID}{refers_to}>")
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Writes a record for each page (page_id, url, html) into a new folder.

    Of pages with equal html of at least ``min_revisit_bytes``, that with the
    largest page_id holds it and the others refer to it; a null html counts as
    empty. Spark's text writer commits the files, so any file system works and
    a lost executor leaves no half-written file: it ends each row with a zero
    byte, which is the last byte of every gzip member here.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    keyed = rows.withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    groups = keyed.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest", "bytes")
    repeated = groups.agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(F.col("page_id") < F.col("holder"), F.col("holder")).alias("refers_to")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                packer = zlib.compressobj(4, wbits=31)
                member = packer.compress(record(page_id, url, html.encode(), refers_to)) + packer.flush()
                out.append((member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    archived = keyed.join(repeated, ["digest", "bytes"], "left").select("page_id", "url", "html", refers)
    archived.mapInArrow(members, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


class RangeReader:
    """The bytes of a file from a position on, read as far as needed."""

    BLOCK = 1 << 20

    def __init__(self, path: str, start: int):
        if path.startswith("file:"):
            system, path = fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
        else:  # Spark names S3 by other schemes than Arrow
            scheme, colon, rest = path.partition(":")
            system, path = fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + colon + rest)
        self.file = system.open_input_file(path)
        self.file.seek(start)
        self.data = bytearray()

    def reach(self, end: int) -> bool:
        """Have ``end`` bytes, if the file is that long."""
        while len(self.data) < end:
            block = self.file.read(max(self.BLOCK, end - len(self.data)))
            if not block:
                return False
            self.data += block
        return True

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The unpacked member that begins at ``at`` and its end, or nothing
        if it doesn't unpack to a WARC record."""
        unpacker, out, step = zlib.decompressobj(31), b"", 512
        pieces = []
        while not unpacker.eof:
            if not self.reach(at + 1):
                return None
            piece = bytes(memoryview(self.data)[at : at + step])
            try:
                out = unpacker.decompress(piece)
            except zlib.error:
                return None
            if not pieces and out and not out.startswith(b"WARC/"[: len(out)]):
                return None
            if out:
                pieces.append(out)
            at += len(piece) - len(unpacker.unused_data)
            step = 1 << 16
        return (b"".join(pieces), at) if pieces else None


def records_in(path: str, start: int, stop: int) -> Iterator[bytes]:
    """The records that start in a byte range, though they may end beyond."""
    reader, at = RangeReader(path, start), 0
    reader.reach(stop - start + len(MAGIC) - 1)
    while 0 <= (at := reader.data.find(MAGIC, at)) < stop - start:
        found = reader.member(at)
        if found:
            yield found[0]
        at = found[1] if found else at + 1
    reader.file.close()


def header_fields(lines: bytes) -> dict[str, str]:
    """The headers after the first line, by their names in small letters."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def page_number(record_id: str | None) -> int | None:
    """The page_id in a record id written here."""
    number = (record_id or "").removeprefix(ID)
    return int(number) if number != record_id and re.fullmatch("-?[0-9]+", number) else None


def parse(data: bytes) -> tuple | None:
    """A record's values, in the order of the columns read; nothing if it is
    about no page."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = header_fields(head)
    kind = fields.get("warc-type", "").lower()
    if kind not in PAGE_TYPES:
        return None
    block = block[: int(fields.get("content-length", len(block)))]
    is_http = fields.get("content-type", "").startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    if kind == "revisit":
        size = header_fields(http).get("content-length", "")
        length, payload = int(size) if size.isdigit() else None, None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        length, digest = len(payload), payload_digest(payload)
    own, other = ((fields.get(name) or "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to"))
    return page_number(own), fields.get("warc-target-uri"), kind, page_number(other), length, digest, payload, own, other


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records below a folder. Large files are shared between tasks.

    Every gzip signature in a range is a candidate; those that don't unpack to
    a WARC header, and records cut off at the end of a file, are passed over.
    A revisit has no payload of its own but the digest and size of the full one.
    Archives of other writers are read too: their records have a ``record_id``
    but no ``page_id``, a revisit may lack the size, and records of requests,
    metadata and the archive itself are left out.
    """
    names = [column.split()[0] for column in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string(), pa.string()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found, size = [], 0
                for data in records_in(path, start, stop):
                    if (values := parse(data)) is None:
                        continue
                    found.append(values)
                    size += len(data)
                    if size > RANGE_BYTES:
                        yield _records(found)
                        found, size = [], 0
                if found:
                    yield _records(found)

    def _records(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    ranges = files.where("length > 0").select("path", start, "length").select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("stop"))
    return ranges.repartition(shuffle_partitions(spark), "path", "start").mapInArrow(rows, RECORDS)
