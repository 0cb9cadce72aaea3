"""Web archives in ZIP packages: written by tasks, read by byte range.

A package holds one WARC file, every record compressed on its own, and an
index of the records' places. Both members are stored, not compressed, so a
record is one range of the package. The reader finds the members through the
central directory, with the ZIP64 fields that large packages need, and reads
single records without extracting anything.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import json
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.llm.common import stored, table
from quillguard.session import run_folder

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"

# Smaller payloads are always stored; a record that points elsewhere would not be shorter.
LEAST_SHARED_BYTES = 100
PACKAGE_BYTES = 256_000_000

_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                  "record_type string, refers_to long")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}"]
    if url is not None:
        # Blanks and control characters are escaped, so that an address can't add a header.
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=-._~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def arrow_uri(uri: str) -> str:
    """The address by which Arrow knows a folder that Hadoop calls ``uri``."""
    scheme, colon, rest = uri.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if scheme in ("abfss", "wasbs"):
        return f"abfs:{rest}"
    return f"file:///dbfs/{rest.lstrip('/')}" if scheme == "dbfs" else uri


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(uri))


def _write_package(uri: str, rows: Iterator[tuple], date: str, package_bytes: int) -> int:
    """Write rows into one package until it is full; return the number written."""
    store, path = _open(uri)
    places, at = [], 0
    with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as archive:
            for page_id, url, payload, digest, refers_to in rows:
                record = gzip.compress(_record(page_id, url, payload, digest, refers_to, date), 3, mtime=0)
                places.append(json.dumps({"page_id": page_id, "offset": at, "length": len(record)}))
                at += archive.write(record)
                if at >= package_bytes:
                    break
        package.writestr(INDEX, "\n".join(places))
    return len(places)


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write pages into packages under ``folder``; return the committed packages.

    ``pages`` has page_id, url, payload, payload_digest and refers_to. A task
    starts a new package when its records fill ``package_bytes``. Each
    attempt of a task writes files of its own, and only those of the attempt
    that succeeded are in the result, so a lost executor leaves no half
    package behind in it. ``folder`` must be open to all executors.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(
            batch[c].to_pylist() for c in ("page_id", "url", "payload", "payload_digest", "refers_to"))))
        for first in rows:
            uri = f"{folder}/{uuid.uuid4().hex}.wacz"
            # Unlike a generator, chain() leaves the rows open when a full package stops reading.
            records = _write_package(uri, itertools.chain([first], rows), date, package_bytes)
            yield pa.RecordBatch.from_pydict({"package": [uri], "records": pa.array([records], pa.int64())})

    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    return stored(pages.mapInArrow(write, "package string, records long"), "packages")


class Member(NamedTuple):
    """A stored member: where its local header starts, and its size."""

    header: int
    size: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """The stored members of a package by name, from its central directory."""
    size = file.size()
    start = max(0, size - 65_557)  # the end record and the longest comment after it
    file.seek(start)
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP package")
    count, length, offset = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        count, length, offset = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(offset)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        packed, header = _wide_fields(extra, plain, packed, header)
        if method == zipfile.ZIP_STORED:
            members[name] = Member(header, packed)
        at += 46 + name_length + extra_length + comment_length
    return members


def _wide_fields(extra: bytes, plain: int, packed: int, header: int) -> tuple[int, int]:
    """Packed size and header offset, taken from the ZIP64 field where they do not fit 32 bits."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
        at += 4 + length
    return packed, header


def _data_start(file: pa.NativeFile, member: Member) -> int:
    file.seek(member.header + 26)
    name_length, extra_length = struct.unpack("<HH", file.read(4))
    return member.header + 30 + name_length + extra_length


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def _page(record_id: str) -> int | None:
    number = record_id[1 + len(_ID):-1]
    return int(number) if number else None


def parse_record(record: bytes) -> tuple:
    """Page id, address, payload, its full length and digest, record type and the page referred to."""
    head, body = record.split(b"\r\n\r\n", 1)
    warc = _headers(head)
    http, payload = body[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    digest, revisit = warc["WARC-Payload-Digest"].removeprefix("sha256:"), warc["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {warc['WARC-Record-ID']} does not match its digest")
    return (_page(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), None if revisit else payload,
            int(_headers(http)["Content-Length"]), digest, warc["WARC-Type"],
            _page(warc["WARC-Refers-To"]) if revisit else None)


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the packages, read range by range."""
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (u.as_py() for batch in batches for u in batch["package"]):
            store, path = _open(uri)
            with store.open_input_file(path) as file:
                members = read_directory(file)
                index = _data_start(file, members[INDEX])
                file.seek(index)
                places = [json.loads(line) for line in file.read(members[INDEX].size).splitlines()]
                start = _data_start(file, members[ARCHIVE])
                for at in range(0, len(places), 200):
                    rows = []
                    for place in places[at:at + 200]:
                        file.seek(start + place["offset"])
                        row = parse_record(gzip.decompress(file.read(place["length"])))
                        rows.append(row if with_payload else (*row[:2], None, *row[3:]))
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

    spread = packages.select("package").repartition(max(1, min(packages.count(), 10_000)), "package")
    return spread.mapInArrow(read, _RECORD_SCHEMA)


def with_references(pages: DataFrame) -> DataFrame:
    """Pages with payload, digest and the page whose equal payload is stored instead, if any.

    Of equal payloads of at least 100 bytes, the smallest page id is stored and
    the others refer to it. A null page is an empty payload; a null page id is
    never referred to, and its payload is always stored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digested = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    repeated = stored(digested.filter(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("payload_digest")
                      .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
                      .filter("_copies > 1").drop("_copies"), "repeated")
    return digested.join(repeated, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest",
        F.when(F.col("page_id") > F.col("_first"), F.col("_first")).alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read every record back."""
    packages = write_packages(with_references(table(spark, folder, "pages")), run_folder(spark, "archives"))
    return read_packages(packages, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
