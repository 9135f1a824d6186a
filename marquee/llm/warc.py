"""WARC archives: a writer for web pages, and a reader that salvages damaged files.

Archives hold one gzip member for each record, as web archives usually do, and
are written by Spark's own file writer, so they go to any storage that Spark
reaches. Pages with equal payloads of ``least`` bytes or more are stored once;
the others become ``revisit`` records that refer to it.

The reader checks every member (gzip's checksum) and every record (version line,
length, payload digest). After a failed check it searches for the next gzip
member or version line that passes, goes on from there and reports the bytes
between as a gap with the reason. Of a gzip member that is cut off, the whole
records before the cut are returned; of one that fails its checksum, those before
the damage whose payload or block agrees with its digest. Their headers have no
check of their own. Whatever is damaged, all
whole records elsewhere in the file are returned.

A file is read by one task, so files should stay well below a task's memory;
the writer starts a new file after ``per_file`` records.

Defined results: a null or empty page has an empty payload; of repeated page
ids with equal payloads, all rows of the smallest id are responses; a null id is
the greatest; an empty table writes and reads no records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import named
from marquee.session import work_dir
from marquee.sources.tables import Tables

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
START = re.compile(VERSION.pattern + b"|" + re.escape(MEMBER))
DIGESTS = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}
RECORD = ("file string, offset long, length long, gap string, type string, uri string, page_id string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary")
NAMES = [c.split()[0] for c in RECORD.split(", ")]
DATE = "2026-01-01T00:00:00Z"


def record(url: str | None, page: str | None, first: str | None, payload: bytes, size: int, digest: str, date: str = DATE) -> bytes:
    """One WARC record. With ``first``, the page whose payload it repeats, it is a revisit without a payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (payload if first is None else b"")
    line = lambda s: re.sub(r"[\r\n]+", " ", s)
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <urn:page:{line(page or '')}>", f"WARC-Target-URI: {line(url or '')}"]
    if first is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {size}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def agrees(payload: bytes, label: str) -> bool | None:
    """Whether bytes have this digest, ``algorithm:value`` in hex or base32; null for labels of unknown form."""
    name, colon, value = label.rpartition(":")
    name, value = name.strip().lower().replace("-", "") if colon else "sha256", value.strip().rstrip("=").lower()
    if name not in DIGESTS:
        return None
    digest = hashlib.new(name, payload, usedforsecurity=False).digest()
    forms = [digest.hex(), base64.b32encode(digest).decode().rstrip("=").lower()]
    return value in forms if len(value) in map(len, forms) else None


def parse(data: bytes, at: int = 0, sure: bool = False) -> tuple[dict, int]:
    """The record that starts at ``at``, and where it ends. Raises ``ValueError`` when a check fails.

    With ``sure``, for bytes that failed another check, a digest must confirm the record.
    """
    if not VERSION.match(data, at):
        raise ValueError("no version line")
    split = data.find(b"\r\n\r\n", at)
    if split < 0:
        raise ValueError("headers without an end")
    head = {}
    for line in data[at:split].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("malformed header")
        head[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not head.get("content-length", "").isdigit():
        raise ValueError("no content length")
    start, end = split + 4, split + 4 + int(head["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record shorter or longer than its length")
    block = data[start:end]
    payload = block.partition(b"\r\n\r\n")[2] if head.get("content-type", "").startswith("application/http") else block
    digest = head.get("warc-payload-digest", "").removeprefix("sha256:")
    confirmed = agrees(payload, head.get("warc-payload-digest", "")) if head.get("warc-type") == "response" else None
    if confirmed is False:
        raise ValueError("payload differs from its digest")
    if sure and not confirmed and not agrees(block, head.get("warc-block-digest", "")):
        raise ValueError("damaged gzip member, and no digest that confirms the record")
    name = lambda field: m[1] if (m := re.fullmatch(r"<urn:page:(.*)>", head.get(field, ""))) else None
    return {"type": head.get("warc-type"), "uri": head.get("warc-target-uri"), "page_id": name("warc-record-id") or None, "refers_to": name("warc-refers-to"),
            "payload_bytes": int(head.get("x-payload-length", len(payload))), "payload_digest": digest or None, "payload": payload}, end + 4


def member(data: bytes, at: int, step: int = 1 << 16) -> tuple[bytes, int, str | None]:
    """What can be unpacked of the gzip member at ``at``, where that ends, and what is wrong: null, ``cut off`` or ``damaged``."""
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof and at < len(data):
        before = unpack.copy()
        try:
            parts.append(unpack.decompress(data[at:at + step]))
        except zlib.error:
            if step == 1:
                return b"".join(parts), at, "damaged"
            unpack, step = before, step // 2  # a failed call returns nothing, so go on in smaller steps
            continue
        at = min(at + step, len(data))
    return b"".join(parts), at - len(unpack.unused_data), None if unpack.eof else "cut off"


def begun(data: bytes, start: int, end: int, content: bytes, sure: bool) -> tuple[list[dict], int]:
    """The whole records of a gzip member without a whole end, and the place in the file where the last of them ends."""
    found = list(plain(content, sure))
    if sure and found and "gap" not in found[-1]:
        found.pop()  # the damage shows in no later record, so it may lie in this one's headers, which no digest covers
    while found and "gap" in found[-1]:
        found.pop()
    if not found:
        return [], start
    unpack = zlib.decompressobj(31)
    unpack.decompress(data[start:end], found[-1]["offset"] + found[-1]["length"])
    end -= len(unpack.unconsumed_tail)
    return [x | {"offset": start, "length": end - start} for x in found], end


def salvage(data: bytes) -> Iterator[dict]:
    """Every whole record of an archive, and a row with ``gap`` for each stretch that holds none.

    Each place is read as what it starts with, a gzip member or a version line, so
    damage anywhere, also at the start of a file, hides nothing after it.
    """
    at, bad, why = 0, None, ""
    while at < len(data):
        rows: Iterable[dict] = ()
        if data.startswith(MEMBER, at):
            content, end, fault = member(data, at)
            reason = "no whole gzip member with records"
            if fault:
                rows, end = begun(data, at, end, content, fault == "damaged")
                whole = bool(rows)
            else:
                # Payloads may be gzip files too; only members with records belong to the archive.
                whole = bool(VERSION.search(content) or not content and bad is None)
                rows = (found | {"offset": at, "length": end - at} for found in plain(content))
        else:
            try:
                found, end = parse(data, at)
                whole, rows = True, [found | {"offset": at, "length": end - at}]
            except ValueError as error:
                whole, reason = False, str(error)
        if not whole:
            if bad is None:
                bad, why = at, reason
            after = START.search(data, at + 1)
            at = after.start() if after else len(data)
            continue
        if bad is not None:
            yield {"offset": bad, "length": at - bad, "gap": why}
            bad = None
        yield from rows
        at = end
    if bad is not None:
        yield {"offset": bad, "length": len(data) - bad, "gap": why}


def plain(data: bytes, sure: bool = False) -> Iterator[dict]:
    """``salvage`` for the content of a gzip member."""
    at, bad, why = 0, None, ""
    while at < len(data):
        try:
            found, end = parse(data, at, sure)
        except ValueError as error:
            if bad is None:
                bad, why = at, str(error)
            after = VERSION.search(data, at + 1)
            at = after.start() if after else len(data)
            continue
        if bad is not None:
            yield {"offset": bad, "length": at - bad, "gap": why}
            bad = None
        yield found | {"offset": at, "length": end - at}
        at = end
    if bad is not None:
        yield {"offset": bad, "length": len(data) - bad, "gap": why}


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", body: str = "html",
                   least: int = 100, per_file: int = 5_000) -> None:
    """Write a record for every page, in gzip, to the new folder ``path``."""
    payload = F.coalesce(named(body).cast("binary"), F.lit(b""))
    rows = pages.select(named(key).alias("page"), named(url).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = F.octet_length("payload") >= least
    # Only digests and ids are grouped; ids are compared by their own type.
    firsts = rows.where(shared).groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1") \
        .select(F.col("digest").alias("same"), "first")
    placed = rows.join(firsts, (F.col("digest") == F.col("same")) & shared, "left")
    first = F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first")).cast("string")

    def packed(urls: pa.Array, pages_: pa.Array, firsts_: pa.Array, payloads: pa.Array, digests: pa.Array) -> pa.Array:
        out = []
        for u, p, f, x, d in zip(urls, pages_, firsts_, payloads, digests):
            body_ = x.as_py()
            pack = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = pack.compress(record(u.as_py(), p.as_py(), f.as_py(), body_, len(body_), d.as_py())) + pack.flush()
            if member[-1]:  # a record of 16 MB or more: close with an empty member
                end = zlib.compressobj(6, zlib.DEFLATED, 31)
                member += end.compress(b"") + end.flush()
            out.append(member[:-1])
        return pa.array(out, pa.binary())

    # The text writer stores a string's bytes as they are and ends each with the separator.
    # A gzip member ends with the size of its content, whose last byte is 0, so that byte is the separator.
    value = F.arrow_udf(packed, "binary")("url", F.col("page").cast("string"), first, "payload", "digest")
    placed.select(value.cast("string").alias("value")).write.option("lineSep", "\x00").option("maxRecordsPerFile", per_file).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, and their gaps (rows in which ``gap`` says what failed)."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in RECORD.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                held, size = [], 0
                for found in salvage(content.as_py()):
                    held.append(found | {"file": name.as_py()})
                    size += len(found.get("payload") or b"")
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORD)


def archive_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and list the records read back, with their digests and references."""
    path = work_dir(spark, "warc")
    write_archives(Tables(spark, folder).pages, path)
    found = read_archives(spark, path).where(F.col("gap").isNull())
    return found.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))
