"""Web archives: WARC files with one gzip member per record, written and read by parallel tasks.

Files are reached through Arrow's file systems, so an archive may lie in any storage they know.  For reading, files are
cut into byte ranges.  A task looks for the gzip magic number from its range's start, takes a candidate for a record only
if it inflates to a WARC header, and owns the records that start inside its range.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmerge.session import new_location
from reelmerge.sinks.tables import write_table

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 18
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def _record(page_id, url, payload: bytes, digest: str, refers_to, revisit: bool, date: str) -> bytes:
    """A response with its payload, or a revisit that only names the response with an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
            "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]|"),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z",
                   file_bytes: int = 256 << 20, level: int = 6) -> DataFrame:
    """Write a record per page and return the archive files as ``file, bytes``.

    ``pages`` has ``page_id, url, html``; a null html is an empty payload.  Of pages with equal payloads of at least
    ``least_bytes``, the one with the largest ``page_id`` is a response and the others revisit it; repeated rows with
    that id are all responses, as are all pages of equal payloads that have no id.  A task that runs again writes new
    files; only those in the returned table count.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = rows.filter(F.length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("last_id"), F.count("*").alias("copies")).filter("copies > 1")
    copies = write_table(copies.select("digest", "last_id"), "equal-payloads")
    rows = rows.join(copies, "digest", "left").select(
        "page_id", "url", "payload", "digest", "last_id",
        F.expr("last_id is not null and not (page_id <=> last_id)").alias("revisit"))

    def write(batches):
        out, path, size = None, None, 0
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{path}", compression=None)
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                member = packer.compress(_record(row["page_id"], row["url"], row["payload"], row["digest"],
                                                 row["last_id"], row["revisit"], date)) + packer.flush()
                out.write(member)
                size += len(member)
                if size >= file_bytes:
                    out.close()
                    out = None
                    yield _file_row(f"{folder}/{path}", size)
        if out is not None:
            out.close()
            yield _file_row(f"{folder}/{path}", size)

    return write_table(rows.mapInArrow(write, "file string, bytes long"), "archive-files")


def _file_row(path: str, size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size], pa.int64())], names=["file", "bytes"])


def _member(file, at: int) -> tuple[bytes, int] | None:
    """The gzip member at a position and where it ends, or None if no WARC record begins there."""
    unpacker, parts, checked = zlib.decompressobj(31), [], False
    file.seek(at)
    while not unpacker.eof:
        data = file.read(READ_BYTES)
        if not data:
            return None
        at += len(data)
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        if not checked and sum(map(len, parts)) >= 5:
            if not b"".join(parts).startswith(b"WARC/"):
                return None
            checked = True
    return (b"".join(parts), at - len(unpacker.unused_data)) if checked else None


def records_in_range(file, begin: int, end: int) -> Iterator[bytes]:
    """The records that start in ``begin:end`` of an open archive."""
    at = begin
    while at < end:
        found = _member(file, at) if _magic_at(file, at) else None
        if found:
            record, at = found
            yield record
            continue
        at += 1  # not at a member's start: look for the next candidate
        while at < end:
            file.seek(at)
            data = file.read(min(READ_BYTES, end - at) + len(MAGIC) - 1)
            place = data.find(MAGIC)
            if place >= 0:
                at += place
                break
            at += max(1, len(data) - len(MAGIC) + 1)


def _magic_at(file, at: int) -> bool:
    file.seek(at)
    return file.read(len(MAGIC)) == MAGIC


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    if revisit:
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        if f"sha1:{digest}" != fields["WARC-Payload-Digest"]:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), size,
            digest, None if revisit else payload)


def read_archives(files: DataFrame, with_payload: bool = True, range_bytes: int = 8 << 20) -> DataFrame:
    """Read archives listed as ``file, bytes``: one row per record.

    Sizes and digests are those of the full payload, also in revisits, whose ``payload`` is null.  A response whose
    payload doesn't match its digest is an error.
    """
    ranges = files.select("file", "bytes", F.explode(F.expr(f"sequence(0L, greatest(bytes - 1, 0), {range_bytes}L)"))
                          .alias("begin"))
    ranges = ranges.repartition(max(1, ranges.count()), "file", "begin")

    def read(batches):
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["file"])
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for record in records_in_range(file, row["begin"], min(row["bytes"], row["begin"] + range_bytes)):
                        found = _parse(record)
                        rows.append(found if with_payload else (*found[:-1], None))
                        size += len(record)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return ranges.select("file", "bytes", "begin").mapInArrow(read, RECORD_SCHEMA)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the shared folder, as a URI."""
    location = new_location(spark, "archives")
    return location if ":" in location else f"file://{location}"
