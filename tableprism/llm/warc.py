"""Write web pages as WARC records in ZIP packages, and range-read them without extraction.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, one gzip member per record,
and ``indexes/index.jsonl``, one line per record with its place in the archive. The reader parses the
ZIP directories (ZIP64 included) itself, so it needs a package's tail, its index and the byte range of
each record, whatever the size of the file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprism.session import materialize, scratch_path
from tableprism.sources.storage import resolve

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
TAIL = 22 + 65_535 + 20  # end record, longest comment, ZIP64 locator
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2000-01-01T00:00:00Z"  # fixed, so that reruns write equal bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: str, url: str, digest: str, size: int, payload: bytes | None, original: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the original's record."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {DATE}",
            f"WARC-Target-URI: {''.join(c for c in url if c > ' ')}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if original is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{original}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """``(WARC headers, HTTP headers, payload)`` of one uncompressed record; names in lower case."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(_field(x) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, dict(_field(x) for x in http.decode().split("\r\n")[1:]), payload


def _field(line: str) -> tuple[str, str]:
    name, _, value = line.partition(":")
    return name.lower(), value.strip()


def zip_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """``{name: (offset of the data, length)}`` of the stored members of a ZIP file of ``size`` bytes.

    Reads the end record, the ZIP64 end record where one is needed, the central directory, and each
    member's local header. Raises ``ValueError`` for damaged files; compressed members are left out.
    """
    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail = read(max(0, size - TAIL), min(size, TAIL))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0 or len(tail) - end < 22:
        raise ValueError("no end of central directory")
    entries, length, start = struct.unpack("<10xHII", tail[end : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        far = read(struct.unpack("<8xQ", tail[end - 20 : end - 4])[0], 56)
        if far[:4] != b"PK\x06\x06":
            raise ValueError("no ZIP64 end of central directory")
        entries, length, start = struct.unpack("<32xQQQ", far)
    directory, at, found = read(start, length), 0, {}
    for _ in range(entries):
        mark, method, packed, plain, n, extra, comment, local = struct.unpack("<4s6xH8xIIHHH8xI", directory[at : at + 46])
        if mark != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        name = directory[at + 46 : at + 46 + n].decode()
        more = directory[at + 46 + n : at + 46 + n + extra]
        at += 46 + n + extra + comment
        while len(more) >= 4:  # ZIP64 field: 8 bytes for each value that is all ones above, in this order
            kind, k = struct.unpack("<HH", more[:4])
            if kind == 1:
                wide = list(struct.unpack(f"<{k // 8}Q", more[4 : 4 + k // 8 * 8]))
                plain, packed, local = (wide.pop(0) if x == 0xFFFFFFFF else x for x in (plain, packed, local))
            more = more[4 + k :]
        if method == zipfile.ZIP_STORED:
            own_name, own_extra = struct.unpack("<26xHH", read(local, 30))
            found[name] = (local + 30 + own_name + own_extra, packed)
    return found


def _write_packages(root: str):
    """One package per partition; returns its path. A retried task writes a package under another name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        path, index, at, package = f"{uuid.uuid4().hex}.wacz", [], 0, None
        for batch in batches:
            for r in batch.to_pylist():
                if package is None:
                    stream = fs.open_output_stream(f"{base}/{path}")
                    package = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                    archive = package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True)
                payload = (r["html"] or "").encode() if r["original"] is None else None
                data = gzip.compress(record_bytes(str(r["page_id"]), r["url"] or "", r["digest"], r["size"], payload, r["original"]), 6, mtime=0)
                archive.write(data)
                index.append(json.dumps({"page_id": r["page_id"], "offset": at, "length": len(data)}))
                at += len(data)
        if package is not None:
            archive.close()
            package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
            package.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{root}/{path}"]})
    return run


def write_pages(pages: DataFrame, root: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every row of ``pages`` as a WARC record below ``root`` and return the packages' ``path`` values.

    Among rows of equal payload the one with the largest id is a response, the others revisit it.
    A null payload is empty. ``root`` must be a folder that all executors share.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("sha1"))
    kept = rows.select("page_id", "sha1").groupBy("sha1").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    sized = rows.join(kept, "sha1", "left").withColumn("original", F.when(F.col("page_id") != F.col("first"), F.col("first").cast("string"))).select(
        "page_id", "url", F.when(F.col("original").isNull(), F.col("html")).alias("html"), F.octet_length("html").cast("long").alias("size"),
        F.expr("unhex(sha1)").alias("sha1"), "original")
    fs, base = resolve(root)
    fs.create_dir(base, recursive=True)
    return materialize(sized.mapInArrow(_with_digest(_write_packages(root)), "path string"), "packages")


def _with_digest(write):
    """Spell the binary SHA-1 in base32, as WARC headers do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from write(b.append_column("digest", pa.array([base64.b32encode(x).decode() for x in b.column("sha1").to_pylist()], pa.string())) for b in batches)
    return run


def _read_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            fs, name = resolve(path)
            with fs.open_input_file(name) as file:
                members = zip_members(file, file.size())
                (start, _), (at, length) = members[ARCHIVE], members[INDEX]
                file.seek(at)
                lines = [json.loads(x) for x in file.read(length).decode().splitlines()]
            for low in range(0, len(lines), 10_000):
                part = lines[low : low + 10_000]
                yield pa.RecordBatch.from_pydict({"path": [path] * len(part), "offset": [start + x["offset"] for x in part], "length": [x["length"] for x in part]})


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened, file = None, None
    for batch in batches:
        for low in range(0, len(batch), 256):
            out = []
            for r in batch.slice(low, 256).to_pylist():
                if r["path"] != opened:
                    fs, name = resolve(r["path"])
                    opened, file = r["path"], fs.open_input_file(name)
                file.seek(r["offset"])
                warc, http, payload = parse_record(gzip.decompress(file.read(r["length"])))
                refers = warc.get("warc-refers-to", "")[len("<urn:page:") : -1] or None
                out.append({"record_id": warc["warc-record-id"][len("<urn:page:") : -1], "record_type": warc["warc-type"], "url": warc["warc-target-uri"],
                            "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"), "payload_bytes": int(http["content-length"]),
                            "refers_to": refers, "payload": payload if refers is None else None})
            yield pa.RecordBatch.from_pylist(out, RECORDS)


RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())])


def package_index(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """``(path, offset, length)`` of every record of the packages named in ``packages.path``."""
    return packages.select("path").mapInArrow(_read_index, "path string, offset long, length long")


def read_records(index: DataFrame) -> DataFrame:
    """Range-read the records of a package index; revisits have no payload of their own."""
    return index.select("path", "offset", "length").mapInArrow(
        _read_records, "record_id string, record_type string, url string, payload_digest string, payload_bytes long, refers_to string, payload binary")


def archive_pages(spark: SparkSession, pages: DataFrame, root: str | None = None) -> DataFrame:
    """Write ``pages`` to packages below ``root`` (default: the shared checkpoint folder) and read the records back."""
    packages = write_pages(pages, root or scratch_path(spark, "warc"))
    return read_records(package_index(spark, packages))
