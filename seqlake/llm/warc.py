"""WARC archives: a writer for web pages and a reader that salvages damaged files.

The writer makes one gzip member for each record.  Pages of equal content are
stored once, under the smallest page id; the others become revisit records.

The reader checks each record's version line, length and digest.  Where a check
fails it searches on for the next gzip member or plain version line at which a
valid record begins, goes on from there, and reports the bytes between as a gap.
Members that hold several records are searched in the same way once unpacked.

A null page is an empty payload.  Rows that repeat a page id each get a record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.llm.common import map_batches, read_table
from seqlake.session import checkpoint_root, ship_package, stage_dir

# Payloads from this size on are stored once.
REVISIT_BYTES = 0
RECORDS_PER_FILE = 20_000

_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_LAST_BYTE = "\0"
_FEED = 1 << 16

ARCHIVED = ("path string, position long, length long, gap string, page_id long, url string, record_type string, "
            "refers_to long, payload_bytes long, payload_digest string, payload binary")


class Record(NamedTuple):
    """A record, or with ``gap`` set the bytes that hold none."""

    position: int
    length: int
    gap: str | None = None
    headers: dict[str, str] = {}
    http: dict[str, str] = {}
    payload: bytes | None = None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """The WARC record of a page; of a revisit it holds the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]+", " ", url),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    """``record`` as gzip that ends in a zero byte.

    The last byte is the highest of the record's length, so it is zero below
    16 MB; a larger record is followed by an empty member.
    """
    data = gzip.compress(record, 6, mtime=0)
    return data if len(record) < 1 << 24 else data + gzip.compress(b"", mtime=0)


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to new archives under ``path``."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html"))
    content = F.sha1("html")
    first = (pages.filter(F.octet_length("html") >= revisit_bytes).groupBy(content.alias("content"))
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1"))
    linked = pages.withColumn("content", content).join(first, "content", "left").select(
        "page_id", "url", "html", F.expr("if(first < page_id, first, null)").alias("refers_to"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        members = [gzip_member(page_record(r["page_id"], r["url"], r["html"].encode("utf-8", "surrogatepass"),
                                           r["refers_to"]))[:-1] for r in batch.to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    # The text writer puts the separator after each value, which completes the member.
    (map_batches(linked, work, "member binary").select(F.col("member").cast("string")).write
     .option("lineSep", _LAST_BYTE).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _member(data: memoryview, at: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member at ``at`` as far as it can be read, where that ends, and why it ends early, if so."""
    unzip, parts, begin, step = zlib.decompressobj(31), [], at, _FEED
    while not unzip.eof:
        fed = data[at:at + step]
        if not len(fed):
            return b"".join(parts), at, "it is cut off"
        try:
            parts.append(unzip.decompress(fed))
        except zlib.error as error:
            if step == 1:
                return b"".join(parts), at, str(error)
            # A failed call gives nothing, so its bytes are read again one by one, up to the damage.
            unzip, step = zlib.decompressobj(31), 1
            for k in range(begin, at, _FEED):
                unzip.decompress(data[k:k + _FEED])
            continue
        at += len(fed)
    return b"".join(parts), at - len(unzip.unused_data), None


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _parsed(data: bytes | memoryview, at: int) -> tuple[dict, dict, bytes, int]:
    """Headers, HTTP headers, payload and end of the plain record at ``at``; raises ValueError."""
    head, size = bytes(data[at:at + _FEED]), _FEED
    while (end := head.find(b"\r\n\r\n")) < 0 and size < len(data) - at:
        size *= 4
        head = bytes(data[at:at + size])
    if not re.match(rb"WARC/1\.[01]\r\n", head) or end < 0:
        raise ValueError("no version line or headers")
    headers = _headers(head[:end])
    length = headers.get("content-length", "")
    stop = at + end + 4 + (int(length) if length.isdigit() else len(data))
    if bytes(data[stop:stop + 4]) != b"\r\n\r\n":
        raise ValueError("the length is wrong")
    block = bytes(data[at + end + 4:stop])
    http, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(top)
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha1:") and digest[5:] != payload_digest(payload):
        raise ValueError("the digest is wrong")
    return headers, http, payload, stop + 4


def _unpacked_records(plain: bytes) -> tuple[list[tuple], str | None]:
    """Headers, HTTP headers and payload of all valid records in ``plain``, and what is wrong with the first other."""
    found, why, at = [], None, 0
    while at < len(plain):
        try:
            *record, at = _parsed(plain, at)
            found.append(tuple(record))
        except ValueError as error:
            why = why or str(error)
            following = _VERSION.search(plain, at + 1)
            at = following.start() if following else len(plain)
    return found, why


def read_records(content: bytes) -> Iterator[Record]:
    """All valid records of an archive, and the gaps between them.

    Records of a gzip member have its position and length.  A member with damage gives its valid records and then a
    gap; what follows the damage can be read unless the compressed stream itself breaks there.
    """
    data, at, gap, why = memoryview(content), 0, None, ""
    salvaged, until = [], 0
    while at < len(data):
        found, broken = [], None
        if content.startswith(b"\x1f\x8b\x08", at):
            plain, end, broken = _member(data, at)
            found, error = _unpacked_records(plain)
            error = broken or error
        else:
            try:
                *record, end = _parsed(data, at)
                found, error = [tuple(record)], None
            except ValueError as failure:
                end, error = at, str(failure)
                broken = error
        following = end
        if broken:
            start = _START.search(content, at + 1)
            following = start.start() if start else len(data)
        if at < until:
            # A broken member may hold its records uncompressed, where the search meets them again.
            found = [r for r in found if r not in salvaged]
        if gap is not None and (found or not error):
            yield Record(gap, at - gap, why)
            gap = None
        for record in found:
            yield Record(at, following - at, None, *record)
        if error and gap is None:
            gap, why = at, error
        if broken and found:
            salvaged, until = found, end
        at = following
    if gap is not None:
        yield Record(gap, len(data) - gap, why)


def _page_number(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for each record below ``path`` and for each gap, whose ``gap`` says what is wrong there.

    An archive is read whole by one task; without ``payloads`` their column stays null.
    """
    ship_package(spark)
    names = [c.split()[0] for c in ARCHIVED.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(),
             pa.int64(), pa.string(), pa.binary()]

    def row(file: str, r: Record) -> tuple:
        if r.gap is not None:
            return (file, r.position, r.length, r.gap, *[None] * 7)
        size = r.http.get("content-length", "")
        revisit = r.headers.get("warc-type") == "revisit"
        return (file, r.position, r.length, None, _page_number(r.headers.get("warc-record-id")),
                r.headers.get("warc-target-uri"), r.headers.get("warc-type"),
                _page_number(r.headers.get("warc-refers-to")),
                int(size) if revisit and size.isdigit() else len(r.payload),
                r.headers.get("warc-payload-digest", "").removeprefix("sha1:") or payload_digest(r.payload),
                r.payload if payloads and not revisit else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for record in read_records(content.as_py()):
                    rows.append(row(file, record))
                    if len(rows) == 2000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, ARCHIVED)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of ``folder`` in the checkpoint folder and list what reads back."""
    checkpoint_root(spark)
    path = stage_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path, payloads=False).filter("gap is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
