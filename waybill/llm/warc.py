"""Web pages as WARC archives: writing them, and reading them back past damaged stretches."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.batches import SLICE_BYTES, map_slices
from waybill.sources.tables import write_table

_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 date: str) -> bytes:
    """One gzip member with the record of a page: a response with its payload, or a revisit that
    names the response holding the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Payload-Length": len(payload),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block
                           + b"\r\n\r\n") + packer.flush()


#: An empty gzip member ends in a zero byte and adds nothing to what is read.
_EMPTY_MEMBER = zlib.compressobj(1, zlib.DEFLATED, 31).flush()


def write_archives(pages: DataFrame, folder: str, smallest_payload: int = 0,
                   date: str = "1970-01-01T00:00:00Z", file_bytes: int = 64 << 20) -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) into a new folder of
    compressed archives.

    Of records with equal payloads of at least ``smallest_payload`` bytes, the one with the
    smallest page id is a response and the others are revisits of it. A null ``html`` is an empty
    payload; a null url is left out; a repeated page id repeats its record, and where even the
    smallest id is repeated, all its rows are responses. An empty table gives an empty folder.
    An archive holds pages of about ``file_bytes``, at most twice that unless one page is larger.
    """
    rows = pages.select(
        "page_id", F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    large = F.octet_length("html") >= smallest_payload
    firsts = write_table(
        rows.where(large).groupBy("digest").agg(
            F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"), pages.sparkSession, "archive-payloads")
    records = rows.join(firsts, "digest", "left").select(
        "page_id", "url", "html",
        F.when(large & (F.col("page_id").isNull() | (F.col("page_id") != F.col("first_id"))),
               F.col("first_id")).alias("refers_to"))

    def start():
        def work(part):
            members = [record_bytes(page, url, html.encode(), refers, date)
                       for page, url, html, refers in zip(*(c.to_pylist() for c in part.columns))]
            if members[-1][-1]:
                members.append(_EMPTY_MEMBER)
            return ([b"".join(members)[:-1]],)
        return work

    # A value holds the members of one slice of rows. The text writer ends each value with the
    # separator: here the zero byte that ends a member.
    (map_slices(records, "members binary", start).select(F.col("members").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", max(1, file_bytes // SLICE_BYTES))
     .mode("errorifexists").text(folder))


class Record(NamedTuple):
    """A record, or (kind ``quarantined``) a stretch of bytes that holds none that is whole.

    ``start`` and ``end`` are places in the file. What comes from a compressed member has the
    member's place there and its own place in the unpacked bytes in ``inner_start, inner_end``."""

    start: int
    end: int
    kind: str
    fields: dict[str, str]
    payload: bytes
    inner_start: int | None = None
    inner_end: int | None = None


class Damaged(ValueError):
    """Bytes that should be a record fail a check."""


def _plain_record(data: bytes, at: int) -> Record:
    """The uncompressed record at ``at``."""
    version = _VERSION.match(data, at)
    head = data.find(b"\r\n\r\n", at) if version else -1
    if head < 0:
        raise Damaged("no header")
    fields = {}
    for line in data[version.end():head].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise Damaged("a header line has no colon")
        fields[name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("no length")
    end = head + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("the length is wrong")
    payload = data[head + 4:end].partition(b"\r\n\r\n")[2]
    kind = fields.get("warc-type", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and digest and digest != payload_digest(payload):
        raise Damaged("the payload's digest is wrong")
    return Record(at, end + 4, kind, fields, payload)


def _unpack(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """What can be unpacked of the gzip member at ``at``, where that ends in the file, and whether
    the member is whole and passes its checksum."""
    unpacker, parts, step = zlib.decompressobj(31), [], 1 << 16
    while not unpacker.eof and at < len(data):
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[at:at + step]))
            at = min(at + step, len(data))
        except zlib.error:
            if step == 1:
                break
            unpacker, step = before, step // 2  # what comes before the bad byte can still be read
    return b"".join(parts), at - len(unpacker.unused_data), unpacker.eof


def _member_records(data: bytes, at: int) -> tuple[list[Record], int, bool]:
    """The records and damaged stretches of the gzip member at ``at``, where it ends, and whether
    it is sound. A member without any whole record is damaged as a whole, and so is one that fails
    its checksum though all its records look whole: any of their headers may be wrong."""
    plain, end, sound = _unpack(data, at)
    inner = list(_salvage(plain, compressed=False))
    whole = sum(r.kind != "quarantined" for r in inner)
    cut_off = not sound and end == len(data)
    if not whole and (plain or not sound) or whole == len(inner) and not sound and not cut_off:
        raise Damaged("no record of the member can be trusted")
    return [r._replace(start=at, end=end, inner_start=r.start, inner_end=r.end)
            for r in inner], end, sound


def _salvage(data: bytes, compressed: bool) -> Iterator[Record]:
    starts = _START if compressed else _VERSION
    at, lost = 0, None
    while at < len(data):
        try:
            if compressed and data.startswith(_MEMBER, at):
                records, end, sound = _member_records(data, at)
            else:
                record = _plain_record(data, at)
                records, end, sound = [record], record.end, True
        except Damaged:
            lost = at if lost is None else lost
            end, sound = at + 1, False
        else:
            if lost is not None:
                yield Record(lost, at, "quarantined", {}, b"")
                lost = None
            yield from records
        # Unpacking may have run past the end of a damaged member into the next one, so members are
        # looked for from its start on, but plain records only behind what was unpacked.
        at = end if sound else next(
            (m.start() for m in starts.finditer(data, at + 1)
             if m.start() >= end or m[0] == _MEMBER), len(data))
    if lost is not None:
        yield Record(lost, len(data), "quarantined", {}, b"")


def read_archive(data: bytes) -> Iterator[Record]:
    """The records of one archive, compressed or not.

    Where a check fails (checksum, header, length, digest), reading goes on at the next gzip
    member or version line that holds a whole record, and the bytes passed over are reported as
    quarantined. The same goes for the inside of a member of many records: those before and after
    a damaged one are recovered, as far as the member can be unpacked."""
    return _salvage(data, compressed=True)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, one row each: ``path, start, end, inner_start,
    inner_end, kind, page_id, url, refers_to, payload_digest, payload_bytes, payload``.

    Damaged stretches are rows of kind ``quarantined`` with only their place filled. The size of a
    revisit's payload is known only where the archive was written by this module. Each file is
    read by one task, so archives are written in files of bounded size.
    """
    def page(reference: str | None) -> int | None:
        number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.lstrip("-").isdecimal() else None

    def start():
        def work(part):
            rows = []
            for path, data in zip(*(c.to_pylist() for c in part.columns)):
                for r in read_archive(data):
                    held = r.payload if r.kind == "response" else None
                    size = r.fields.get("payload-length", "")
                    rows.append((
                        path, r.start, r.end, r.inner_start, r.inner_end, r.kind,
                        page(r.fields.get("warc-record-id")), r.fields.get("warc-target-uri"),
                        page(r.fields.get("warc-refers-to")),
                        r.fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        len(held) if held is not None else int(size) if size.isdecimal() else None,
                        held))
            return [list(c) for c in zip(*rows)] if rows else None
        return work

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return map_slices(
        files, "path string, start long, end long, inner_start long, inner_end long, kind string, "
        "page_id long, url string, refers_to long, payload_digest string, payload_bytes long, "
        "payload binary", start)
