"""WARC archives of web pages: written with revisit records, read back record by record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroroll.llm.files import new_name, one_per_task, shared
from hydroroll.llm.tables import small_batches
from hydroroll.session import new_work_path
from hydroroll.sources.tables import stored

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_value(text: str) -> str:
    """Control characters would end a header line, so they are percent-encoded; so are % and blanks."""
    return re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member. A revisit has the HTTP headers of its page, and not the payload."""
    block = HTTP % len(payload) + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        *([f"WARC-Target-URI: {header_value(url)}"] if url is not None else []),
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"] if refers_to is not None else []),
        f"WARC-Payload-Digest: {digest(payload)}",
        f"WARC-Block-Digest: {digest(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def members(archive: BinaryIO, read_bytes: int = 1 << 18) -> Iterator[bytes]:
    """The contents of each gzip member in turn; one is held in memory at a time."""
    data, inflate, parts = archive.read(read_bytes), zlib.decompressobj(31), []
    while data:
        parts.append(inflate.decompress(data))
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
        data = data or archive.read(read_bytes)
    if parts:  # begun, even if nothing could be decompressed yet
        raise ValueError("the archive ends within a record")


def parse_headers(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip(" \t") for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def parse(member: bytes) -> dict:
    """The fields of a record; raises ValueError if its length or a digest is wrong."""
    head, _, rest = member.partition(b"\r\n\r\n")
    headers = parse_headers(head)
    length = int(headers["content-length"])
    block = rest[:length]
    if len(block) < length or rest[length:] != b"\r\n\r\n" or digest(block) != headers["warc-block-digest"]:
        raise ValueError(f"damaged record {headers['warc-record-id']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    stored_here = headers["warc-type"] == "response"
    if stored_here and digest(payload) != headers["warc-payload-digest"]:
        raise ValueError(f"damaged payload in {headers['warc-record-id']}")
    number = lambda name: int(headers[name].removesuffix(">").rpartition(":")[2]) if name in headers else None
    url = headers.get("warc-target-uri")
    return {
        "page_id": number("warc-record-id"),
        "url": None if url is None else re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url),
        "payload_bytes": int(parse_headers(http)["content-length"]),
        "payload_digest": base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex(),
        "record_type": headers["warc-type"],
        "refers_to": number("warc-refers-to"),
        "payload": payload if stored_here else None,
    }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); returns (archive, records).

    A null html is an empty payload, and a null url is left out. Of equal
    payloads of ``least_bytes`` or more, those with the largest page_id are
    stored and the others refer to them. Tasks start a new archive after
    ``archive_bytes``. Only archives that the returned table lists count: a
    task that was lost may leave others.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    size = F.octet_length(payload)
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.when(size >= least_bytes, F.concat_ws(":", F.sha1(payload), size)).alias("same"))
    repeated = keyed.where("same is not null").groupBy("same").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    keyed = keyed.join(stored(repeated.drop("n"), "repeated-payloads"), "same", "left")
    rows = keyed.select("page_id", "url", "payload", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = shared(folder)
        files.create_dir(root)
        out, done = None, []
        for batch in small_batches(batches):
            for row in batch.to_pylist():
                if out is None:
                    done.append([f"{folder}/{new_name('warc.gz')}", 0])
                    out = files.open_output_stream(f"{root}/{done[-1][0].rpartition('/')[2]}", compression=None)
                out.write(record(row["page_id"], row["url"], row["payload"], row["refers_to"]))
                done[-1][1] += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"archive": pa.array([a for a, _ in done], pa.string()), "records": pa.array([n for _, n in done], pa.int64())})

    return stored(rows.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of the archives listed in ``archives`` (archive, records), each read from start to end by one task.

    Raises ValueError if an archive is cut or damaged, or doesn't hold as many ``records`` as it should.
    """
    schema = RECORDS + (", payload binary" if payloads else "")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (f.split() for f in schema.split(", "))])
        for batch in batches:
            for archive, records in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                files, path = shared(archive)
                rows, n = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for member in members(stream):
                        rows.append({k: v for k, v in parse(member).items() if k in types.names})
                        n += 1
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema=types)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=types)
                if n != records:
                    raise ValueError(f"{archive} holds {n} records, not {records}")

    return one_per_task(archives.select("archive", "records")).mapInArrow(read, schema)


def round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new shared folder and return the records read back from it."""
    return read_archives(write_archives(pages, new_work_path(pages.sparkSession, "warc")))
