"""Web archives in ZIP packages: writing them, and reading records in place.

A package is a ZIP file with two stored members: a WARC archive, compressed
record by record, and an index with each record's offset and length.  A reader
parses the package's directory, finds where the members start, and reads ranges
of records straight from the package; nothing is extracted.  Sizes and offsets
are kept in ZIP64 fields, so packages may exceed 4 GB.

Packages are written by Spark's text writer, which commits whole files and works
on every file system that Spark does.  It ends each row with a line feed, so the
stream of bytes is cut into rows where it has one; the package's last byte, its
comment, is a line feed too.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.ordering import materialize
from rollcall.session import scratch_folder

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
ROW_BYTES = 1 << 20
# Neighbouring records are read together, up to about so many bytes.
RANGE_BYTES = 4 << 20
# Bytes of packages that one task reads back, unless that makes more tasks than the second number.
TASK_BYTES, MOST_TASKS = 32 << 20, 50_000
_FULL = 0xFFFFFFFF


# Writing.


def _record(page, written: str) -> bytes:
    """One WARC record; a revisit holds the response's HTTP headers without the payload."""
    page_id, url, payload, size, digest, refers_to = page
    name = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Target-URI: {quote(url or f'urn:page:{name}', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Date: {written}",
        f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _local_header(name: str, flags: int, crc: int, size: int) -> bytes:
    extra = struct.pack("<HHQQ", 1, 16, size, size)
    fields = (b"PK\3\4", 45, flags, 0, 0, 0x21, crc, _FULL, _FULL, len(name), len(extra))
    return struct.pack("<4s5H3I2H", *fields) + name.encode() + extra


def _directory(members: list[tuple[str, int, int, int, int]], at: int) -> bytes:
    """The central directory at offset ``at`` with its ZIP64 and closing records."""
    entries = b""
    for name, flags, crc, size, offset in members:
        extra = struct.pack("<HHQQQ", 1, 24, size, size, offset)
        fields = (b"PK\1\2", 45, 45, flags, 0, 0, 0x21, crc, _FULL, _FULL, len(name), len(extra), 0, 0, 0, 0, _FULL)
        entries += struct.pack("<4s6H3I5H2I", *fields) + name.encode() + extra
    n, size = len(members), len(entries)
    return (
        entries
        + struct.pack("<4sQ2H2I4Q", b"PK\6\6", 44, 45, 45, 0, 0, n, n, size, at)
        + struct.pack("<4sIQI", b"PK\6\7", 0, at + size, 1)
        + struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, _FULL, _FULL, 1)
        + b"\n"
    )


def package(pages: Iterable[tuple], written: str) -> Iterator[bytes]:
    """The bytes of one package that holds a record for each page."""
    header = _local_header(ARCHIVE, 8, 0, 0)
    yield header
    size, crc, index = 0, 0, []
    for page in pages:
        squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
        record = squeeze.compress(_record(page, written)) + squeeze.flush()
        index.append(json.dumps({"filename": ARCHIVE, "offset": size, "length": len(record)}))
        size, crc = size + len(record), zlib.crc32(record, crc)
        yield record
    yield struct.pack("<4sIQQ", b"PK\7\x08", crc, size, size)
    lines = "".join(f"{line}\n" for line in index).encode()
    at = len(header) + size + 24
    second = _local_header(INDEX, 0, zlib.crc32(lines), len(lines))
    yield second + lines
    members = [(ARCHIVE, 8, crc, size, 0), (INDEX, 0, zlib.crc32(lines), len(lines), at)]
    yield _directory(members, at + len(second) + len(lines))


def _rows(stream: Iterable[bytes]) -> Iterator[bytes]:
    """The stream cut at line feeds, which are left out."""
    kept: list[bytes] = []
    size = 0
    for part in stream:
        kept.append(part)
        size += len(part)
        if size >= ROW_BYTES and b"\n" in part:
            row, _, rest = b"".join(kept).rpartition(b"\n")
            yield row
            kept, size = [rest], len(rest)
    yield b"".join(kept).removesuffix(b"\n")


def write_packages(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html", min_bytes: int = 0
) -> None:
    """Archive every row of ``pages`` in packages under ``folder``, one for each task.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest id is archived as response and the others as revisits of it; if that
    id is repeated, each of its rows is a response.  A null payload is empty.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    repeated = materialize(
        rows.where(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) & F.col("first").isNotNull())
        .select("digest", "first")
    )
    revisits = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    ready = rows.join(repeated, "digest", "left").select(
        "id", "url", F.when(revisits.isNull(), F.col("payload")).alias("payload"), "size", "digest", revisits.alias("of")
    )
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (tuple(x.as_py() for x in page) for part in parts for page in zip(*part.columns))
        for row in _rows(package(pages, written)):
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.binary())], ["value"])

    ready.mapInArrow(packed, "value binary").select(F.col("value").cast("string")).write.text(folder)


# Reading.


def _open(path: str) -> pa.NativeFile:
    # Spark names the same store by its connector.
    system, inner = fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))
    return system.open_input_file(inner)


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member of a package starts, and its length, by name."""
    length = file.size()
    tail = file.read_at(min(length, 66_000), max(0, length - 66_000))
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, size, at = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        (record,) = struct.unpack_from("<Q", tail, end - 12)
        count, size, at = struct.unpack_from("<QQQ", file.read_at(56, record), 32)
    directory, found, place = file.read_at(size, at), {}, 0
    for _ in range(count):
        (method,) = struct.unpack_from("<H", directory, place + 10)
        packed, plain, name_length, extra_length, note_length = struct.unpack_from("<IIHHH", directory, place + 20)
        (offset,) = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46 : place + 46 + name_length].decode()
        place += 46 + name_length
        wide = _wide_fields(directory[place : place + extra_length])
        # The ZIP64 field lists only the values that did not fit, in this order.
        plain = wide.pop(0) if plain == _FULL else plain
        packed = wide.pop(0) if packed == _FULL else packed
        offset = wide.pop(0) if offset == _FULL else offset
        place += extra_length + note_length
        if method == 0:
            found[name] = (offset + 30 + sum(struct.unpack("<HH", file.read_at(4, offset + 26))), packed)
    return found


def _wide_fields(extra: bytes) -> list[int]:
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<HH", extra)
        if kind == 1:
            return list(struct.unpack_from(f"<{size // 8}Q", extra, 4))
        extra = extra[4 + size :]
    return []


def _ranges(path: str) -> Iterator[tuple[str, int, list[int]]]:
    """``(path, start, lengths)`` of neighbouring records, from the package's indexes."""
    with _open(path) as file:
        stored = members(file)
        for name, (at, size) in stored.items():
            if not name.startswith("indexes/"):
                continue
            start, lengths, end = 0, [], None
            for line in file.read_at(size, at).splitlines():
                entry = json.loads(line)
                begin = stored[entry["filename"]][0] + entry["offset"]
                if lengths and (begin != end or end - start >= RANGE_BYTES):
                    yield path, start, lengths
                    lengths = []
                start = start if lengths else begin
                lengths.append(entry["length"])
                end = begin + entry["length"]
            if lengths:
                yield path, start, lengths


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    if fields["WARC-Type"] == "revisit":
        size, digest, payload = int(http.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"][5:], None
    else:
        size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return (
        number("WARC-Record-ID"), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"],
        number("WARC-Refers-To"), payload,
    )


def read_packages(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the packages under ``folder``.

    Payloads are checked against their digests; without ``payloads`` the column
    is left out.  A revisit has no payload, but its response's size and digest.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema += ", payload binary" if payloads else ""
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [x.split()[0] for x in schema.split(", ")]

    def located(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for path in part.column(0).to_pylist():
                for found in _ranges(path):
                    yield pa.RecordBatch.from_pylist([dict(zip(("path", "start", "lengths"), found))])

    def records(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                with _open(row["path"]) as file:
                    data = memoryview(file.read_at(sum(row["lengths"]), row["start"]))
                found, at = [], 0
                for length in row["lengths"]:
                    found.append(_parsed(zlib.decompress(data[at : at + length], 31)))
                    at += length
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t, _ in zip(zip(*found), types, names)], names)

    files = spark.read.format("binaryFile").load(folder).where(F.col("length") > 0)
    ranges = files.select(F.regexp_replace("path", "^file:/+", "file:///").alias("path")).mapInArrow(
        located, "path string, start long, lengths array<long>"
    )
    # The ranges are tiny rows for large reads: dealt by their number, they would all fall to one task.
    tasks = min((files.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1, MOST_TASKS)
    return ranges.repartition(tasks, F.xxhash64("path", "start")).mapInArrow(records, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of ``pages`` as it reads back from the packages it was written to."""
    archives = scratch_folder(spark, "archives")
    write_packages(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_packages(spark, archives, payloads=False).drop("url")
