"""WARC archives of web pages: written by Spark tasks, read back record by record.

Each record is a gzip member of its own.  Pages with equal payloads are stored once, as the ``response``
with the largest key; the others are ``revisit`` records that refer to it.  The reader streams an archive:
it inflates one member at a time, frames the record by its Content-Length and verifies its digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_READ = 1 << 20
RECORDS = ("key string, uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, "
           "payload binary")
_SCHEMA = pa.schema([("key", pa.string()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(key: str) -> str:
    return f"<urn:x-page:{key}>"


def record(key: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record.  A revisit keeps the HTTP header, with the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", _name(key)), ("WARC-Date", date),
               ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or "about:blank")),
               ("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to:
        headers += [("WARC-Refers-To", _name(refers_to)),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The inflated gzip members of a stream, one at a time."""
    inflate, parts, data = zlib.decompressobj(31), [], b""
    while data or (data := stream.read(_READ)):
        parts.append(inflate.decompress(data))
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse(data: bytes) -> dict:
    """A record's fields; an error if its framing or a digest is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields.get("content-length", -1))
    block = rest[:size]
    if not found or not head.startswith(b"WARC/") or size < 0 or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's length does not match its Content-Length")
    http, _, payload = block.partition(b"\r\n\r\n")
    response = fields["warc-type"] == "response"
    if fields["warc-block-digest"] != f"sha1:{digest(block)}" or (
            response and fields["warc-payload-digest"] != f"sha1:{digest(payload)}"):
        raise ValueError(f"a digest of record {fields['warc-record-id']} is wrong")
    key = re.compile(r"<urn:x-page:(.*)>")
    refers_to = key.fullmatch(fields.get("warc-refers-to", ""))
    return {"key": key.fullmatch(fields["warc-record-id"])[1], "uri": fields["warc-target-uri"],
            "record_type": fields["warc-type"], "refers_to": refers_to and refers_to[1],
            "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": fields["warc-payload-digest"][5:],
            "payload": payload if response else None}


def write_archives(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0) -> DataFrame:
    """Writes one archive per task into ``folder``, which all executors share; returns their ``path`` and ``records``.

    Null payloads count as empty.  Payloads under ``min_revisit_bytes`` are never revisits.  Rows that repeat
    the largest key are all responses; a null key is written as an empty one and never referred to.  A task
    that runs again replaces its archive, and readers see only complete ones.
    """
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("body")).withColumn("sha", F.sha1("body"))
    first = (rows.where(F.length("body") >= min_revisit_bytes).groupBy("sha")
             .agg(F.max("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisit = F.when(F.col("first") != F.coalesce("key", F.col("first") - 1), F.col("first").cast("string"))
    rows = rows.join(first, "sha", "left").select(F.coalesce(F.col("key").cast("string"), F.lit("")), "url", "body", revisit)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count = TaskContext.get(), 0
        store, place = pafs.FileSystem.from_uri(folder)
        store.create_dir(place)
        draft = f"{place}/.draft-{task.partitionId()}-{task.taskAttemptId()}"
        name = f"pages-{task.partitionId():06d}.warc.gz"
        with store.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(record(*row, date))
                    count += 1
        store.move(draft, f"{place}/{name}")
        yield pa.record_batch([[f"{folder}/{name}"], [count]], schema=pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return rows.mapInArrow(write, "path string, records long")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``path``, see ``RECORDS``; without ``payloads`` that column is null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = pafs.FileSystem.from_uri(path)
                with store.open_input_stream(place, compression=None) as stream:
                    rows, held = [], 0
                    for member in members(stream):
                        row = parse(member)
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row["payload"] or b"") + 200
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return archives.select("path").mapInArrow(read, RECORDS)
