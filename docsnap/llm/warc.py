"""WARC archives: writing pages as records, and a splittable reader.

Every record is a gzip member of its own.  The reader cuts archives into byte
ranges.  A task scans its range for the gzip magic number, checks each
candidate by decoding it up to the record's version line, and owns the records
that start inside its range, reading past the end of the range to finish the
last one.  A magic number inside compressed data fails the check.

Archives are opened through Arrow's file systems, so the folder can be a shared
local path or an object store; whole files are never loaded.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsnap.llm.shared import attach, stored
from docsnap.session import scratch_folder

# Equal payloads shorter than this are stored in full every time.
LEAST_REVISIT = 100
SPLIT = 64 << 20
WINDOW = 1 << 20
BATCH = 8 << 20
# Compression is most of the work of writing; this level costs a third of the default.
LEVEL = 3
MAGIC = b"\x1f\x8b\x08"
FILES = "path string, length bigint, records bigint"
RECORDS = ("path string, start bigint, record_type string, record_id string, refers_to string, uri string, "
           "declared_digest string, declared_bytes bigint, payload binary")
PAGE = "urn:page:"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))


def typed_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, digest and refers_to: of
    equal payloads of ``LEAST_REVISIT`` bytes or more, the record of the least
    page_id holds the payload and the others refer to it."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = (rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return attach(rows, stored(repeated, "warc"), "digest").withColumn("refers_to", first).drop("first")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record that leaves
    the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    name = f"<{PAGE}{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name}", f"WARC-Date: {date}",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write the result of :func:`typed_pages` into new archives in ``folder``
    and return their path, length and number of records.

    A repeated task writes another file; only files in the returned table count."""
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        name, count, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record(*row, date))
                count += 1
        if out is not None:
            length = out.tell()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([length]), pa.array([count])], names=["path", "length", "records"])

    return stored(pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(written, FILES), "warc")


class _Window:
    """Bytes of an open file, read a window at a time."""

    def __init__(self, file: pa.NativeFile, size: int) -> None:
        self.file, self.size, self.at, self.data = file, size, 0, b""

    def read(self, start: int) -> memoryview:
        """At least the magic number's length from ``start``, if the file has it."""
        if not self.at <= start <= self.at + len(self.data) - len(MAGIC):
            self.at, self.data = start, self.file.read_at(min(WINDOW, max(0, self.size - start)), start)
        return memoryview(self.data)[start - self.at :]

    def find_magic(self, start: int, end: int) -> int | None:
        """The first magic number that starts in [start, end)."""
        while start < end:
            data = self.read(start)
            if len(data) < len(MAGIC):
                return None
            found = self.data.find(MAGIC, start - self.at)
            if found >= 0:
                return self.at + found if self.at + found < end else None
            start += len(data) - len(MAGIC) + 1
        return None


def read_member(window: _Window, start: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``start`` and the member's end, or None
    when no WARC record starts there."""
    unpacker, parts, head, at = zlib.decompressobj(31), [], b"", start
    try:
        while not unpacker.eof:
            data = window.read(at)[: 1 << 16]
            if not data:
                return None
            parts.append(unpacker.decompress(data))
            at += len(data)
            head = (head + parts[-1][:5])[:5]
            if not b"WARC/".startswith(head):
                return None
    except zlib.error:
        return None
    return (b"".join(parts), at - len(unpacker.unused_data)) if head else None


def parse_record(data: bytes) -> tuple:
    """Type, id, id referred to, URI, payload digest and length, and payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
    text = {k.decode("utf-8", "replace").lower(): v.decode("utf-8", "replace") for k, v in fields.items()}
    block = rest[: int(text.get("content-length", 0))]
    length, payload = None, block
    if text.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        declared = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        length = int(declared[1]) if declared else None
    uri = text.get("warc-target-uri")
    return (text.get("warc-type"), text.get("warc-record-id", "").strip("<>"), text.get("warc-refers-to", "").strip("<>") or None,
            uri and re.sub(r"%([01][0-9A-F]|20|25|7F)", lambda m: chr(int(m[1], 16)), uri),
            text.get("warc-payload-digest", "").removeprefix("sha256:") or None, length, payload)


def read_range(path: str, start: int, end: int) -> Iterator[tuple]:
    """The records of an archive that start in the byte range [start, end)."""
    store, name = _open_folder(path)
    with store.open_input_file(name) as file:
        window = _Window(file, file.size())
        while (at := window.find_magic(start, end)) is not None:
            member = read_member(window, at)
            if member is None:
                start = at + 1
                continue
            yield (path, at, *parse_record(member[0]))
            start = member[1]


def read_archives(files: DataFrame, split: int = SPLIT) -> DataFrame:
    """The records of ``files`` (path, length), read in ranges of ``split``
    bytes: one row per record with its place, headers and payload."""
    ranges = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split))).alias("start"))
    total = ranges.count()
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        found, size = [], 0
        for batch in batches:
            for path, length, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for row in read_range(path, start, min(length, start + split)):
                    found.append(row)
                    size += len(row[-1])
                    if size > BATCH or len(found) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names=names)
                        found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names=names)

    return ranges.repartition(max(1, total)).mapInArrow(rows, RECORDS)


def archived_pages(pages: DataFrame, split: int = SPLIT) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in the shared checkpoint folder and
    read the archives back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    Null pages have an empty payload, repeated rows a record each; a row without
    a page_id refers to an equal page that has one."""
    files = write_archives(typed_pages(pages), scratch_folder(pages.sparkSession, "archives"))
    records = read_archives(files, split)
    page = lambda c: F.when(F.col(c).startswith(PAGE), F.substring(c, len(PAGE) + 1, 20).cast("bigint"))
    full = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"), F.when(full, F.octet_length("payload")).otherwise(F.col("declared_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(F.col("declared_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
