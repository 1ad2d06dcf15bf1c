"""Web archives (WARC): writing crawled pages, and reading archives back although parts are damaged.

Pages are written as one gzip member per record. Of equal payloads only one is
stored in full; the others refer to it. The reader checks every record. Where a
check fails it searches for the next gzip member or version line that begins a
valid record, goes on from there, and reports the bytes it left out.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from martkit.session import new_work_dir
from martkit.sources.tables import read_table

VERSION = b"WARC/1.1\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
# Fields that stand once in every header; two of one show that a cut header runs on into the next.
SINGLE_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
MEMBER = b"\x1f\x8b\x08"
LEAST_SHARED = 1000
ARCHIVE_ROWS = 1000


def gzip_member(data: bytes) -> bytes:
    """The data as one gzip member."""
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


class Record(NamedTuple):
    """One valid record: its header fields in lower case, its block, and where it stood."""

    fields: dict[str, str]
    block: bytes
    start: int
    end: int


class Gap(NamedTuple):
    """Bytes without a valid record."""

    start: int
    end: int
    reason: str


def write_record(page_id, url: str | None, payload: bytes, length: int, digest: str, refers_to=None) -> bytes:
    """One record as a gzip member; with ``refers_to``, a revisit without the payload."""
    clean = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block += b"" if refers_to is not None else payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Target-URI", clean),
        ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{hashlib.sha1(block).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n"
    return gzip_member(head + block + b"\r\n\r\n")


def parse_record(data: bytes, start: int) -> tuple[dict[str, str], bytes, int] | str:
    """Header fields, block and end of the plain record at ``start``, or why there is none."""
    if not VERSION_LINE.match(data, start):
        return "no version line"
    head_end = data.find(b"\r\n\r\n", start)
    if head_end < 0:
        return "unfinished header"
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    pairs = [(k.strip().lower(), v.strip()) for k, _, v in (x.partition(":") for x in lines)]
    fields, names = dict(pairs), [k for k, _ in pairs]
    if any(names.count(k) > 1 for k in SINGLE_FIELDS):
        return "unfinished header"
    size = fields.get("content-length", "")
    if not (size.isascii() and size.isdigit() and len(size) < 19):
        return "no content length"
    end = head_end + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        return "wrong content length"
    block = data[head_end + 4:end]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:].lower() != hashlib.sha1(block).hexdigest():
        return "wrong block digest"
    return fields, block, end + 4


def _inflate(data: bytes, start: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at ``start``; None if it is damaged or cut off."""
    stream = zlib.decompressobj(31)
    out, at = [], start
    try:
        while not stream.eof:
            if at >= len(data):
                return None
            out.append(stream.decompress(data[at:at + (1 << 16)]))
            at += 1 << 16
    except zlib.error:
        return None
    return b"".join(out), min(at, len(data)) - len(stream.unused_data)


def salvage(data: bytes) -> Iterator[Record | Gap]:
    """All valid records of an archive in order, and a gap for every stretch between them.

    Records may be plain or gzip members, also mixed in one archive.
    """
    at, lost, reason = 0, None, ""
    while at < len(data):
        end, why, records = at, "", []
        if data.startswith(MEMBER, at):
            member = _inflate(data, at)
            if member is None:
                why = "damaged member"
            else:
                text, end = member
                inner = 0
                while inner < len(text) and not why:
                    record = parse_record(text, inner)
                    if isinstance(record, str):
                        why = record
                    else:
                        fields, block, inner = record
                        records.append(Record(fields, block, at, end))
                if not records and why:
                    end = at
        else:
            record = parse_record(data, at)
            if isinstance(record, str):
                why = record
            else:
                fields, block, end = record
                records.append(Record(fields, block, at, end))
        if end > at:
            if lost is not None:
                yield Gap(lost, at, reason)
                lost = None
            yield from records
            if why:
                yield Gap(at, end, why)
            at = end
            continue
        if lost is None:
            lost, reason = at, why
        member = data.find(MEMBER, at + 1)
        line = VERSION_LINE.search(data, at + 1)
        at = min(x for x in (member, line.start() if line else -1, len(data)) if x >= 0)
    if lost is not None:
        yield Gap(lost, len(data), reason)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` as archives of at most ``ARCHIVE_ROWS`` records each.

    A null page is an empty payload. Of equal payloads of at least 1000 bytes the page with the
    largest id is stored and the others refer to it; smaller ones are all stored. The folder must
    be new. Rows without an id are left out, since nothing could refer to them.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")) \
        .where("page_id IS NOT NULL") \
        .withColumns({"digest": F.sha1("payload"), "length": F.octet_length("payload")})
    shared = pages.where(F.col("length") >= LEAST_SHARED).groupBy("digest", "length") \
        .agg(F.max("page_id").alias("keeper"), F.min("page_id").alias("least")).where("least < keeper") \
        .drop("least")
    marked = pages.join(shared, ["digest", "length"], "left") \
        .withColumn("refers_to", F.when(F.col("page_id") < F.col("keeper"), F.col("keeper")))

    def records(*columns: pa.Array) -> pa.Array:
        out = []
        for page_id, url, payload, length, digest, refers_to in zip(*columns, strict=True):
            member = write_record(page_id.as_py(), url.as_py(), payload.as_py(), length.as_py(), digest.as_py(),
                                  refers_to.as_py())
            # The sink ends each row with a zero byte, and so does every gzip member of a record
            # under 16 MB. Others get an empty member behind them.
            out.append((member if member.endswith(b"\0") else member + gzip_member(b""))[:-1])
        return pa.array(out, pa.binary())

    payload = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    record = arrow_udf(records, "binary")("page_id", "url", payload, "length", "digest", "refers_to")
    marked.select(record.cast("string").alias("value")).write.option("lineSep", "\0") \
        .option("maxRecordsPerFile", ARCHIVE_ROWS).text(folder)


READ = ("array<struct<start:bigint,end:bigint,fault:string,record_type:string,record_id:string,uri:string,"
        "payload_digest:string,payload_bytes:bigint,refers_to:string,payload:binary>>")
_READ = pa.list_(pa.struct([
    ("start", pa.int64()), ("end", pa.int64()), ("fault", pa.string()), ("record_type", pa.string()),
    ("record_id", pa.string()), ("uri", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())]))


def describe(item: Record | Gap, payloads: bool) -> dict:
    """A record's or gap's row; digest and size are of the full payload, also for a revisit."""
    if isinstance(item, Gap):
        return {"start": item.start, "end": item.end, "fault": item.reason}
    fields = item.fields
    head, _, payload = item.block.partition(b"\r\n\r\n") if item.block.startswith(b"HTTP/") else (b"", b"", item.block)
    out = {"start": item.start, "end": item.end, "record_type": fields.get("warc-type"),
           "record_id": fields.get("warc-record-id"), "uri": fields.get("warc-target-uri")}
    if out["record_type"] == "revisit":
        size = re.search(rb"(?im)^content-length:\s*([0-9]{1,18})\s*$", head)
        return out | {"payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                      "payload_bytes": int(size[1]) if size else None, "refers_to": fields.get("warc-refers-to")}
    digest = hashlib.sha1(payload).hexdigest()
    wrong = fields.get("warc-payload-digest", f"sha1:{digest}") != f"sha1:{digest}"
    return out | {"payload_digest": digest, "payload_bytes": len(payload), "payload": payload if payloads else None,
                  "fault": "wrong payload digest" if wrong else None}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record and per gap of all archives in a folder.

    Gaps have a ``fault`` and no ``record_type``; ``start`` and ``end`` are byte offsets in
    ``path``. Each archive is read by one task, in memory, so archives should stay near the
    usual size of 1 GB or less. An empty archive has no row.
    """
    read = arrow_udf(lambda files: pa.array(
        [[describe(x, payloads) for x in salvage(f.as_py())] for f in files], _READ), READ)
    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", F.explode(read(F.col("content"))).alias("r")).select("path", "r.*")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    folder = new_work_dir(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    found = read_archives(spark, folder, payloads=False).where("record_type IS NOT NULL")
    number = lambda c: F.regexp_extract(c, "page:(-?[0-9]+)", 1)
    return found.select(number("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.when(F.col("refers_to").isNotNull(), number("refers_to").cast("long"))
                        .alias("refers_to"))
