"""WARC archives: a writer for crawled pages and a reader that salvages damaged files.

The reader checks every record.  After a failed check it searches for the next
gzip member or version line and goes on from there, and the bytes in between are
reported as a gap, so one damaged record never costs the records after it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.llm.common import read_table, stored
from spokeflow.session import new_work_dir

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
GZIP = b"\x1f\x8b\x08"
RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
RECORD_END = b"\r\n\r\n"
PAGES_PER_FILE = 5000
BATCH = 500
CHUNK = 1 << 16

ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
READ_SCHEMA = from_arrow_schema(ARROW_SCHEMA)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int | None, url: str | None, html: str | None, first_id: int | None) -> str:
    """One record; a page that repeats the payload of ``first_id`` revisits it and carries no payload."""
    payload = (html or "").encode()
    revisit = page_id is not None and first_id is not None and first_id != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http + ("" if revisit else html or "")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c.group()):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block.encode())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block.encode()),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{first_id}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n" + block


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per page (page_id, url, html) as WARC files in a new folder.

    Of pages with equal payloads the one with the smallest id is stored and the
    others refer to it; rows repeated under that id, and pages without an id, are
    stored too.  NULL html is an empty payload.  Spark's text writer ends each row
    with the record separator, so files reach any file system Spark can write.
    """
    payload = F.sha1(F.coalesce(F.col("html"), F.lit("")))
    firsts = pages.groupBy(payload.alias("digest")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    repeated = stored(firsts.where("copies > 1 and first_id is not null").drop("copies"), "repeated-payloads")
    linked = pages.select("page_id", "url", "html", payload.alias("digest")).join(repeated, "digest", "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH).to_pydict()
                rows = zip(part["page_id"], part["url"], part["html"], part["first_id"])
                yield pa.record_batch({"value": pa.array([page_record(*row) for row in rows], pa.string())})

    written = linked.drop("digest").mapInArrow(records, "value string").write
    written.option("lineSep", RECORD_END.decode()).option("maxRecordsPerFile", PAGES_PER_FILE).text(folder)


def _record(data: bytes, start: int) -> tuple[dict, int]:
    """The record at a position and where it ends; ValueError names the failed check."""
    version = VERSION.match(data, start)
    if not version:
        raise ValueError("no version line")
    head_end = data.find(RECORD_END, start)
    if head_end < 0:
        raise ValueError("unfinished header")
    lines = data[version.end() : head_end].decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    begin = head_end + len(RECORD_END)
    end = begin + int(fields["content-length"])
    if data[end : end + len(RECORD_END)] != RECORD_END:
        raise ValueError("wrong content length")
    block = data[begin:end]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest != f"sha1:{sha1_base32(block)}":
        raise ValueError("wrong block digest")

    http, _, payload = block.partition(RECORD_END) if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else sha1_base32(payload),
        "payload_bytes": int(stated.group(1)) if revisit and stated else len(payload),
        "payload": payload,
    }, end + len(RECORD_END)


def _member(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at a position holds, where its readable part ends, and its damage."""
    stream = zlib.decompressobj(31)
    content, at = bytearray(), start
    step = CHUNK
    while at < len(data) and not stream.eof:
        before = stream.copy() if step > 1 else None
        try:
            content += stream.decompress(data[at : at + step])
            at += step
        except zlib.error:
            if before is None:
                return bytes(content), at, "broken gzip member"
            # Go over the chunk again byte by byte, to keep all that precedes the error.
            stream, step = before, 1
    if not stream.eof:
        return bytes(content), len(data), "unfinished gzip member"
    return bytes(content), min(at, len(data)) - len(stream.unused_data), None


def salvage(data: bytes) -> Iterator[dict]:
    """Records of an archive in order, and one entry with ``damage`` per gap of unreadable bytes.

    Damage in a gzip member costs only the records it hits.  Records and gaps
    inside a member have the member's offset and length.
    """
    at, gap, damage = 0, None, None
    while at < len(data):
        records, content, end = [], b"", at
        try:
            if data.startswith(GZIP, at):
                content, end, error = _member(data, at)
                records = [record for record in salvage(content) if not (error and "damage" in record)]
            else:
                record, end = _record(data, at)
                records, error = [record], None
        except ValueError as failed:
            error = str(failed)
        if gap is not None and (records or not error):
            yield {"offset": gap, "length": at - gap, "damage": damage}
            gap = None
        for record in records:
            yield {**record, "offset": at, "length": end - at}
        if not error:
            at = end
            continue
        if gap is None:
            gap, damage = at, error
        # A member may hold records uncompressed; those were read with it.
        starts = (found.start() for found in RECORD_START.finditer(data, at + 1))
        at = next((start for start in starts if start >= end or data[start : min(start + 512, end)] not in content), len(data))
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "damage": damage}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all WARC files in a folder, plain or with gzip members.

    A row with ``damage`` is a gap: its file, offset and length say which bytes to
    quarantine, and its other columns are NULL.  A file is read by one task and
    has to stay under Spark's limit of 2 GB for binary files.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = ({"file": path.as_py(), **row} for row in salvage(content.as_py()))
                while part := list(islice(rows, BATCH)):
                    yield pa.RecordBatch.from_pylist(
                        part if with_payload else [{**row, "payload": None} for row in part], ARROW_SCHEMA
                    )

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(parse, READ_SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    folder = new_work_dir(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    number = lambda name: F.regexp_extract(name, r"urn:page:(-?\d+)", 1).try_cast("long")
    return read_archives(spark, folder, with_payload=False).where("damage is null").select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )
