"""Web archives (WARC records in ZIP packages), written and read in parallel.

A package is a ZIP file that stores, uncompressed as ZIP members, one WARC file whose records
are compressed one by one, and an index of where each record lies. So any record can be read by
its byte range alone: the reader looks up the ZIP directory at the end of the file (ZIP64
included), then the index, deals ranges of records out to tasks, and reads just those bytes.
Nothing is unpacked to disk.

Packages are opened through Arrow's file systems, so they may lie in a shared folder, HDFS or an
object store.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.columns import column

_ID = "urn:record:"
_RANGE = 8 << 20  # compressed bytes that one range of records holds, unless one record is larger
_TAIL = 1 << 16  # longest comment after a ZIP directory
_BROADCAST = 500_000  # rows with a digest and a number

RECORD_COLUMNS = ("record_id long, record_type string, uri string, refers_to long, payload_digest string, "
                  "payload_bytes long, payload binary, path string, offset long")


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        plain = path.removeprefix("file:")
        return fs.LocalFileSystem(), "/" + unquote(plain).lstrip("/") if path.startswith("file:") else path
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: int, uri: str | None, payload: bytes, original: int | None, date: str) -> tuple[bytes, dict]:
    """A compressed WARC record and its index entry. With an ``original`` only the headers of
    the response are kept."""
    digest, kind = payload_digest(payload), "response" if original is None else "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    address = quote(uri or "", safe="%/:?#[]@!$&'()*+,;=-._~")
    block = http if original is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{record_id}>", f"WARC-Date: {date}"]
    if address:
        head.append(f"WARC-Target-URI: {address}")
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if original is not None:
        head += [f"WARC-Refers-To: <{_ID}{original}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    data = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return gzip.compress(data, 1, mtime=0), {"url": address, "digest": f"sha1:{digest}", "mime": "text/html", "status": 200}


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", payload: str = "html",
                   revisit_bytes: int = 0, date: datetime.datetime | None = None) -> DataFrame:
    """Writes one package per partition of ``pages`` into ``folder``, and returns their paths and
    numbers of records.

    Of the rows with equal payloads of at least ``revisit_bytes``, the one with the smallest
    ``key`` (a whole number, never null) is a response; the others are revisits that refer to it
    and hold no payload. Text is written in UTF-8; a null payload is an empty one; a null address
    is left out. A task that runs again replaces its own package. Other columns aren't kept."""
    stamp = (date or datetime.datetime.now(datetime.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        column(key).cast("long").alias("id"), column(uri).cast("string").alias("uri"),
        F.coalesce(column(payload).cast("binary"), F.lit(b"")).alias("payload"))
    large = F.when(F.octet_length("payload") >= revisit_bytes, F.sha1("payload"))
    originals = rows.select("id", large.alias("sha")).where("sha is not null").groupBy("sha").agg(
        F.min("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint()
    if originals.count() <= _BROADCAST:
        originals = F.broadcast(originals)
    linked = rows.withColumn("sha", large).join(originals, "sha", "left").select(
        "id", "uri", "payload", F.when(F.col("original") < F.col("id"), F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, base = _locate(folder)
        system.create_dir(base, recursive=True)
        final = f"{base}/part-{task.partitionId():06d}.wacz"
        unfinished = f"{base}/.{task.partitionId():06d}-{task.taskAttemptId()}"
        index, offset = [], 0
        with system.open_output_stream(unfinished) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
                for batch in batches:
                    for row in batch.to_pylist():
                        data, entry = _record(row["id"], row["uri"], row["payload"], row["original"], stamp)
                        archive.write(data)
                        index.append(json.dumps(entry | {"offset": offset, "length": len(data), "filename": "data.warc.gz"}))
                        offset += len(data)
            package.writestr("indexes/index.cdxj", "".join(f"- {stamp} {line}\n" for line in index))
        system.move(unfinished, final)
        yield pa.RecordBatch.from_pylist([{"path": final, "records": len(index)}])

    return linked.mapInArrow(write, "path string, records long").checkpoint()


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP file begins, and its length."""
    size = file.size()
    start = max(0, size - _TAIL - 22)
    tail = file.read_at(size - start, start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file")
    count, length, begin = struct.unpack_from("<HII", tail, at + 10)
    locator = file.read_at(20, start + at - 20) if start + at >= 20 else b""
    if locator[:4] == b"PK\x06\x07":  # ZIP64: sizes and places of 64 bits
        count, length, begin = struct.unpack_from("<QQQ", file.read_at(56, struct.unpack_from("<Q", locator, 8)[0]), 32)
    directory, at, members = file.read_at(length, begin), 0, {}
    for _ in range(count):
        method, stored, full, name_size, extra_size, comment_size, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, wide = directory[at + 46 + name_size:at + 46 + name_size + extra_size], []
        while len(extra) >= 4:
            kind, size = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = list(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            extra = extra[4 + size:]
        full, stored, header = (wide.pop(0) if x == 0xFFFFFFFF and wide else x for x in (full, stored, header))
        if method == 0:
            names = struct.unpack_from("<HH", file.read_at(30, header), 26)
            members[name] = (header + 30 + sum(names), stored)
        at += 46 + name_size + extra_size + comment_size
    return members


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of whole records, by the indexes; an archive without one is a single range."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            system, place = _locate(path)
            with system.open_input_file(place) as file:
                members = zip_members(file)
                archives = {n.rpartition("/")[2]: m for n, m in members.items() if n.startswith("archive/")}
                ends: dict[str, list[int]] = {name: [0] for name in archives}
                for name, (begin, length) in members.items():
                    if not name.startswith("indexes/") or not name.endswith(".cdxj"):
                        continue
                    for line in file.read_at(length, begin).splitlines():
                        entry = json.loads(line[line.index(b"{"):])
                        last = ends[entry["filename"]]
                        if int(entry["offset"]) - last[-1] >= _RANGE:
                            last.append(int(entry["offset"]))
                rows = [{"path": path, "begin": archives[name][0] + a, "end": archives[name][0] + b}
                        for name, cuts in ends.items() for a, b in zip(cuts, [*cuts[1:], archives[name][1]]) if a < b]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _members(file, begin: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each record between two places, one in memory at a time."""
    at, start, content, unzip, data = begin, begin, [], zlib.decompressobj(31), b""
    while at < end or data:
        if not data:
            data = file.read_at(min(1 << 20, end - at), at)
            at += len(data)
        content.append(unzip.decompress(data))
        data = unzip.unused_data
        if unzip.eof:
            yield start, b"".join(content)
            start, content, unzip = at - len(data), [], zlib.decompressobj(31)


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[:int(warc["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    if revisit:
        digest, size = warc["warc-payload-digest"].removeprefix("sha1:"), int(_headers(http)["content-length"])
    else:
        digest, size = payload_digest(payload), len(payload)
        if warc.get("warc-payload-digest", f"sha1:{digest}") != f"sha1:{digest}":
            raise ValueError(f"record {warc['warc-record-id']} is damaged")

    def number(name: str) -> int | None:
        return int(warc[name].strip("<>").removeprefix(_ID)) if name in warc else None

    return {
        "record_id": number("warc-record-id"), "record_type": warc["warc-type"], "uri": warc.get("warc-target-uri"),
        "refers_to": number("warc-refers-to"), "payload_digest": digest, "payload_bytes": size,
        "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of all packages in ``folder``: its number, type, address, the record
    it refers to, digest and length of the full payload, the payload (null for revisits, or
    unless ``payloads``), and the package and place it was read from. A response whose payload
    doesn't have the digest it was stored with fails the job. A folder without packages gives no
    rows."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder).select("path")
    ranges = files.mapInArrow(_ranges, "path string, begin long, end long")
    schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("uri", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary()), ("path", pa.string()), ("offset", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                system, place = _locate(part["path"])
                rows, size = [], 0
                with system.open_input_file(place) as file:
                    for offset, data in _members(file, part["begin"], part["end"]):
                        row = _parse(data) | {"path": part["path"], "offset": offset}
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        size += len(row["payload"] or b"") + 500
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # A fixed number of tasks: by their few bytes, Spark would put all ranges into one.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "begin").mapInArrow(read, RECORD_COLUMNS)
