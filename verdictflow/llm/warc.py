"""Web archives: write pages as WARC files and read them back in sequence.

Each record is a gzip member of its own, so a reader needs no more than one
record at a time. The reader decompresses a file piece by piece, takes the
header up to its blank line, then as many bytes as Content-Length says, and
checks the payload against its digest.

A page whose payload equals that of a page with a smaller id is written as a
revisit, which names that page and repeats no payload; payloads below
LEAST_BYTES are always written.

Files are written by tasks to a folder that all executors share. A task that
runs again writes new files; only those of the run that counts are listed.

Defined cases: a null page is an empty payload. Repeated page ids are written
as often as they occur; equal rows with the smallest id are all responses.
Line breaks in a URL are escaped.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BYTES = 100
#: Rows of a digest and a page id that every executor may hold.
BROADCAST_ROWS = 500_000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_DATE = "1970-01-01T00:00:00Z"
_READ = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, intact boolean, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member."""
    target = (url or "").replace("%", "%25" if "\r" in (url or "") or "\n" in (url or "") else "%").replace("\r", "%0D").replace("\n", "%0A")
    block = _HTTP if refers_to is not None else _HTTP + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {target}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if refers_to is not None:
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    header.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


@dataclass
class Record:
    header: dict[str, str]
    block: bytes


def read_records(file: BinaryIO, piece: int = 1 << 16) -> Iterator[Record]:
    """The records of a WARC file, one gzip member at a time."""
    held = b""
    while True:
        held = held or file.read(piece)
        if not held:
            return
        member, data = zlib.decompressobj(wbits=31), bytearray()
        while not member.eof:
            if not held:
                held = file.read(piece)
                if not held:
                    raise ValueError("the file ends within a record")
            data += member.decompress(held)
            held = member.unused_data if member.eof else b""
        end = data.index(b"\r\n\r\n")
        lines = data[:end].decode().split("\r\n")
        header = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
        length = int(header["content-length"])
        if len(data) != end + length + 8 or data[-4:] != b"\r\n\r\n":
            raise ValueError(f"record {header.get('warc-record-id')} is not as long as it says")
        yield Record(header, bytes(data[end + 4 : end + 4 + length]))


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _reads(payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as file:
                for found in read_records(file):
                    head, kind = found.header, found.header["warc-type"]
                    payload = found.block.partition(b"\r\n\r\n")[2]
                    digest = head["warc-payload-digest"].removeprefix("sha256:")
                    whole = kind == "revisit" or (hashlib.sha256(payload).hexdigest() == digest and len(payload) == int(head["x-payload-length"]))
                    rows.append((_number(head["warc-record-id"]), head["warc-target-uri"], kind, _number(head.get("warc-refers-to")),
                                 int(head["x-payload-length"]), digest, whole, payload if payloads and kind == "response" else None))
                    size += len(payload)
                    if size > 4_000_000 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return run


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the files in column path (URIs); intact is false where a payload belies its digest."""
    return files.select("path").mapInArrow(_reads(payloads), _READ)


def _writes(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4()}.warc.gz"
        count = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                columns = (batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))
                for row in zip(*columns, strict=True):
                    out.write(record(*row))
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["path", "records"])

    return run


def write_warc(pages: DataFrame, folder: str) -> DataFrame:
    """Write page_id, url and html to files in folder, a URI; returns their paths and numbers of records."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= LEAST_BYTES)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first").checkpoint()
    if first.count() <= BROADCAST_ROWS:
        first = F.broadcast(first)
    rows = rows.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.coalesce("page_id", F.col("first") + 1), F.col("first")))
    return rows.mapInArrow(_writes(folder), "path string, records long").checkpoint()


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive all pages under spark.checkpoint.dir and report what the archives hold."""
    files = write_warc(spark.read.parquet(f"{folder}/pages.parquet"), f"{spark.sparkContext.getCheckpointDir()}/warc-{uuid.uuid4()}")
    files = files.repartition(max(1, files.count()))
    return read_warc(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
