"""Web archives (WARC 1.1): writing pages, and a reader that salvages damaged files.

Writing uses Spark's text sink, so archives can go to any file system that Spark reaches. A
payload is stored once; later pages with the same payload become revisit records.

The reader takes plain and gzipped archives. A record counts only if its version line, its
headers, its length and its payload digest hold. After a failed check the reader looks for the
next gzip member or version line that starts a valid record, goes on from there, and reports
the bytes in between as a gap. It does the same within the unpacked bytes of a gzip member, and
keeps the valid records that a damaged or cut-off member holds before the damage.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.tables import saved
from clinicflow.storage import fresh_location

#: Archives are read one file per row, so they are written in files of about this size.
FILE_BYTES = 8_000_000
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
#: Packed bytes that are unpacked at a time.
PIECE = 65_536
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "path string, offset long, length long, problem string, record_type string, record_id string, "
    "refers_to string, uri string, payload_bytes long, payload_digest string, payload binary"
)


def base32_sha1(value: str | Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    digits = F.sha1(F.col(value) if isinstance(value, str) else value)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, location: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) below ``location``.

    Among equal payloads the page with the largest id is stored as a response and the others
    refer to it. Null html is an empty payload, a null url is left out, and rows that share
    the largest id are all responses. Each row is a record of its own, also where ids repeat or
    are null. ``date`` is the capture time of the records.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1("html"))
    digests = saved(pages.select("page_id", "digest", F.octet_length("html").alias("bytes")), "warc")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = saved(
        digests.join(shared, "digest").where(~F.col("page_id").eqNullSafe(F.col("response")))
        .select(F.col("page_id").alias("revisit"), F.col("digest").alias("payload"), "response").distinct(),
        "warc",
    )
    records = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("revisit")) & (F.col("digest") == F.col("payload")), "left")
    first = F.col("response").isNull()
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        header("Content-Length", F.octet_length("html").cast("string")), F.lit("\r\n"),
    )
    block = F.when(first, F.concat(http, F.col("html"))).otherwise(http)
    one_line = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(first, "response").otherwise("revisit")),
        header("WARC-Record-ID", urn("page_id")),
        header("WARC-Date", F.lit(date)),
        F.when(F.col("url").isNull(), "").otherwise(header("WARC-Target-URI", one_line)),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(first, "").otherwise(F.concat(header("WARC-Refers-To", urn("response")), header("WARC-Profile", F.lit(PROFILE)))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block,
    )
    size = digests.agg(F.avg(F.col("bytes") + 600)).first()[0] or FILE_BYTES
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", max(1, int(FILE_BYTES / size))
    ).text(location)


def _record(data: bytes, at: int) -> tuple[int, dict]:
    """End and fields of the plain record at ``at``; ValueError if a check fails."""
    head_end = data.find(b"\r\n\r\n", at)
    if not re.match(rb"WARC/1\.[01]\r\n", data[at : at + 10]) or head_end < 0:
        raise ValueError("no record header")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not re.fullmatch(r"[0-9]+", headers.get("content-length", "")):
        raise ValueError("no content length")
    start, end = head_end + 4, head_end + 4 + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record length does not hold")
    payload, kind = data[start:end], headers.get("warc-type")
    size = len(payload)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*([0-9]+)", http)
        size = int(told[1]) if kind == "revisit" and told else len(payload)
    digest, known = headers.get("warc-payload-digest", "").removeprefix("sha1:"), None
    if kind != "revisit":
        known = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest and digest != known:
            raise ValueError("payload digest does not hold")
    return end + 4, {
        "record_type": kind, "record_id": headers.get("warc-record-id"), "refers_to": headers.get("warc-refers-to"),
        "uri": headers.get("warc-target-uri"), "payload_bytes": size, "payload_digest": known or digest or None,
        "payload": payload if kind != "revisit" else None,
    }


def _unpack(data: bytes, at: int) -> tuple[bytes, int, str]:
    """What the gzip member at ``at`` holds up to its end or damage, its end, and its problem."""
    unzip, parts, view = zlib.decompressobj(31), [], memoryview(data)
    for start in range(at, len(data), PIECE):
        before = unzip.copy()
        try:
            parts.append(unzip.decompress(view[start : start + PIECE]))
        except zlib.error:
            with suppress(zlib.error):  # the piece again, byte by byte up to the damage
                for k in range(start, start + PIECE):
                    parts.append(before.decompress(view[k : k + 1]))
            return b"".join(parts), len(data), "gzip member is damaged"
        if unzip.eof:
            return b"".join(parts), min(start + PIECE, len(data)) - len(unzip.unused_data), ""
    return b"".join(parts), len(data), "gzip member is cut off"


def _unpacked_records(plain: bytes) -> tuple[list[dict], str]:
    """Records and gaps between them in unpacked bytes, and the problem of what follows the last record."""
    at, gap, problem, rows = 0, 0, "", []
    while at < len(plain):
        try:
            end, fields = _record(plain, at)
        except ValueError as error:
            problem = problem or str(error)
            following = VERSION.search(plain, at + 1)
            at = following.start() if following else len(plain)
            continue
        if problem:
            rows.append({"problem": f"{problem} (unpacked bytes {gap} to {at})"})
        rows.append(fields)
        at = gap = end
        problem = ""
    return rows, problem and f"{problem} (unpacked bytes {gap} to {len(plain)})" if rows else problem


def _member(data: bytes, at: int) -> tuple[int, list[dict], str]:
    """End and rows of the gzip member or plain record at ``at``, and what is wrong with the member.

    ValueError if it has no valid record. The end of a damaged member is not known.
    """
    if data[at : at + 3] != b"\x1f\x8b\x08":
        end, fields = _record(data, at)
        return end, [fields], ""
    plain, end, damage = _unpack(data, at)
    rows, problem = _unpacked_records(plain)
    if not rows and (damage or problem):
        raise ValueError(damage or problem)
    if problem and not damage:
        rows.append({"problem": problem})
    return end, rows, damage


def salvage(data: bytes) -> Iterator[dict]:
    """Records of an archive in order, and its gaps (rows with a ``problem``).

    All rows of a gzip member have the member's offset and length; those of a damaged one reach
    to the next valid record or member.
    """
    at, gap, problem, before = 0, None, "", []

    def waiting(end: int) -> Iterator[dict]:
        if gap is not None:
            yield from ({"offset": gap, "length": end - gap, **row} for row in [*before, {"problem": problem}])

    while at < len(data):
        try:
            end, rows, damage = _member(data, at)
        except ValueError as error:
            if gap is None:
                gap, problem, before = at, str(error), []
        else:
            yield from waiting(at)
            gap = None
            if not damage:
                yield from ({"offset": at, "length": end - at, **row} for row in rows)
                at = end
                continue
            gap, problem, before = at, damage, rows
        following = START.search(data, at + 1)
        at = following.start() if following else len(data)
    yield from waiting(len(data))


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in RECORDS.split(", ")]
    for frame in frames:
        for path, content in zip(frame["path"], frame["content"]):
            rows = pd.DataFrame([{"path": path, **row} for row in salvage(content)], columns=columns, dtype=object)
            yield rows.where(rows.notna(), None)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Records and gaps of all archives below ``location``, with payloads.

    Rows with a ``problem`` are gaps: ``offset`` and ``length`` name the bytes set aside, or the
    gzip member that holds them.
    """
    files = spark.read.format("binaryFile").load(location).select("path", "content")
    return files.mapInPandas(_read, RECORDS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` below the session's shared folder and return what reads back:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    location = fresh_location(pages.sparkSession, "warc")
    write_archives(pages, location)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(pages.sparkSession, location).where("problem IS NULL").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
