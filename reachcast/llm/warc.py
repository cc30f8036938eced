"""Convert legacy ARC web archives to WARC, and read both.

An ARC file starts with a version block that names the fields of its header lines; each record
is such a line, then as many bytes as it declares. WARC files are written as text whose lines
end like WARC records do, so Spark's text writer produces them as they should be. Both may be
compressed with gzip, as a whole or record by record.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.operators.joins import bounded_broadcast
from reachcast.session import materialize

RECORDS_PER_FILE = 1000
# Bytes of records that leave a task at once.
BATCH_BYTES = 16 << 20
GZIP_MARK = b"\x1f\x8b"
# Header fields after the address, by version of the ARC format.
ARC_FIELDS = {1: ["ip", "date", "type", "length"],
              2: ["ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"]}
ARC_SCHEMA = ("url string, ip string, date string, type string, record_id string, digest string, "
              "payload_bytes long, http_bytes long, content binary")
WARC_SCHEMA = "headers map<string,string>, content binary"


def unzipped(data: bytes) -> bytes:
    """The contents of all gzip members of ``data``, or ``data`` itself if it isn't compressed."""
    parts = []
    while data[:2] == GZIP_MARK:
        member = zlib.decompressobj(wbits=31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) if parts else data


def _arc_records(data: bytes) -> Iterator[tuple[int, list[str], int, bytes]]:
    """Place, header fields, version and content of each record of an ARC file, version blocks
    apart."""
    at, version = 0, 1
    while at < len(data):
        if data[at:at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = data.index(b"\n", at)
        header = data[at:end].decode("utf-8", "replace").rstrip("\r")
        own = 1 if header.startswith("filedesc:") else version
        fields = header.rsplit(" ", len(ARC_FIELDS[own]))
        length = int(fields[-1])
        content = data[end + 1:end + 1 + length]
        if len(fields) <= len(ARC_FIELDS[own]) or len(content) < length:
            raise ValueError(f"ARC record cut off or malformed at byte {at}: {header[:200]}")
        place, at = at, end + 1 + length
        if header.startswith("filedesc:"):
            version = int(content.split(b" ", 1)[0])
        else:
            yield place, fields, version, content


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ARC files below ``path``, versions 1 and 2.

    ``content`` is the whole message; ``http_bytes`` counts its HTTP header, 0 if it has none,
    and ``payload_bytes`` and ``digest`` (SHA-1 in base 32) describe the rest. ``record_id`` is
    made from the name of the file, the place in it and the record, so equal captures have
    different ids, and converting again gives the same ones. A folder without records gives
    an empty table; a record that is cut off or malformed fails. An archive is held whole in
    its task.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, data in _files(batches):
            rows, size = [], 0
            for place, fields, version, content in _arc_records(data):
                own = dict(zip(["url", *ARC_FIELDS[version]], fields))
                head = (content.find(b"\r\n\r\n") + 4 if content.startswith(b"HTTP/")
                        and b"\r\n\r\n" in content else 0)
                digest = hashlib.sha1(content[head:]).digest()
                name = f"{os.path.basename(path)} {place} {own['url']} {own['date']} {digest.hex()}"
                rows.append({**{c: own[c] for c in ("url", "ip", "date", "type")},
                             "record_id": str(uuid.uuid5(uuid.NAMESPACE_URL, name)),
                             "digest": base64.b32encode(digest).decode(),
                             "payload_bytes": len(content) - head, "http_bytes": head,
                             "content": content})
                size += len(content)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return _binary_files(spark, path).mapInArrow(parse, ARC_SCHEMA)


def _binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "content"))


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for path, data in zip(batch.column("path"), batch.column("content")):
            yield path.as_py(), unzipped(data.as_py())


def _header(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")


def write_warc(records: DataFrame, path: str, least_bytes: int = 0, order: Column | None = None,
               compression: str = "none") -> None:
    """Write records of ``read_arc`` as WARC 1.1 files in the new folder ``path``.

    Of records with equal payloads of ``least_bytes`` or more, the first is a response with its
    payload; the others are revisits that refer to it and keep only their HTTP header. The
    first is the smallest by ``order`` (by default the capture time), then by time and record
    id. With ``compression`` 'gzip' each file is compressed as a whole. Other columns of
    ``records`` are ignored. Payloads stay where they are read, unless over two million of them
    have copies.
    """
    rank = F.struct((F.col("date") if order is None else order).alias("order"), "date", "record_id")
    large = F.col("payload_bytes") >= least_bytes
    # Written before the join: Spark then splits a payload that very many records have.
    first = materialize(records.where(large).groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(rank.alias("rank"), "url")).alias("first"))
        .where("copies > 1").select("digest", "first.rank.date", "first.rank.record_id", "first.url")
        .select("digest", F.struct("date", "record_id", "url").alias("first")), "first-payloads")
    known = records.join(bounded_broadcast(first), "digest", "left")
    revisit = F.coalesce(large & (F.col("record_id") != F.col("first.record_id")), F.lit(False))
    block = F.when(revisit, F.substring("content", F.lit(1), F.col("http_bytes"))).otherwise(
        F.col("content"))
    stamp = lambda date: F.regexp_replace(date, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$",
                                          "$1-$2-$3T$4:$5:$6Z")
    when_revisit = lambda value: F.when(revisit, value)
    is_http = F.col("http_bytes") > 0
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").when(is_http, "response")
                .otherwise("resource")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))),
        _header("WARC-Date", stamp(F.col("date"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-IP-Address", F.col("ip")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Profile", when_revisit(F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("WARC-Refers-To", when_revisit(F.concat(F.lit("<urn:uuid:"), "first.record_id",
                                                        F.lit(">")))),
        _header("WARC-Refers-To-Target-URI", when_revisit(F.col("first.url"))),
        _header("WARC-Refers-To-Date", when_revisit(stamp(F.col("first.date")))),
        _header("Content-Type", F.when(is_http, "application/http;msgtype=response")
                .otherwise(F.col("type"))),
        _header("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # Casting bytes to a string keeps them as they are, whatever their encoding.
    (known.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", compression).text(path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``headers`` and ``content`` of every record of the WARC files below ``path``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("headers", pa.map_(pa.string(), pa.string())), ("content", pa.binary())])
        for _, data in _files(batches):
            at, rows, size = 0, [], 0
            while at < len(data):
                end = data.index(b"\r\n\r\n", at)
                version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
                headers = dict(line.split(": ", 1) for line in lines)
                if not version.startswith("WARC/"):
                    raise ValueError(f"no WARC record at byte {at}")
                at = end + 4 + int(headers["Content-Length"])
                rows.append({"headers": list(headers.items()), "content": data[end + 4:at]})
                size += at - end
                at += 4
                if size > BATCH_BYTES or at >= len(data):
                    yield pa.RecordBatch.from_pylist(rows, schema=kind)
                    rows, size = [], 0

    return _binary_files(spark, path).mapInArrow(parse, WARC_SCHEMA)
