"""WARC archives of web pages: writing them, and reading even damaged ones.

Every record is a gzip member of its own, as is usual for WARC. The reader checks each
record: that it decompresses with the right checksum, that its header and length fit,
and that its digests match. After a failed check it looks for the next place at which a
member or a version line begins a valid record, goes on from there, and reports the
bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.staging import shared_folder, staged
from churnlake.sources.tables import read_table

VERSION = b"WARC/1."
GZIP = b"\x1f\x8b\x08"
_START = re.compile(re.escape(GZIP) + b"|" + re.escape(VERSION))
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20
#: No record header is longer; a start without the end of a header in so many bytes is not one.
HEADER_BYTES = 1 << 16


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of the page ``first``.

    A revisit leaves out the payload but keeps the HTTP header that states its length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = [
        ("WARC-Type", "response" if first is None else "revisit"),
        ("WARC-Record-ID", name(page_id)),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%~-._", errors="replace")))
    if first is not None:
        fields += [("WARC-Refers-To", name(first)), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    squeeze = zlib.compressobj(wbits=31)
    return squeeze.compress(head.encode() + block + b"\r\n\r\n") + squeeze.flush()


class Damaged(ValueError):
    """No valid record starts here."""


def _parse(data: bytes, header_bytes: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and total length of the record at the start of the data; its header lies within these bytes."""
    end = data.find(b"\r\n\r\n", 0, header_bytes)
    if not data.startswith(VERSION) or end < 0:
        raise Damaged("no record header")
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no length")
    start, size = end + 4, int(fields["content-length"])
    block = data[start : start + size]
    if len(block) < size or data[start + size : start + size + 4] != b"\r\n\r\n":
        raise Damaged("wrong length")
    if (stated := fields.get("warc-block-digest", "")).startswith("sha1:") and stated[5:] != digest(block):
        raise Damaged("wrong block digest")
    return fields, block, start + size + 4


def _read_at(file, start: int, size: int) -> tuple[dict[str, str], bytes, int]:
    """Fields, block and end of the record at this place of a file of this size."""
    data = file.read_at(min(READ_BYTES, size - start), start)
    if data.startswith(GZIP):
        unzip, parts, at = zlib.decompressobj(wbits=31), [], start
        try:
            while True:
                parts.append(unzip.decompress(data))
                at += len(data)
                if len(parts) == 1 and not (VERSION.startswith(parts[0][:7]) if len(parts[0]) < 7 else parts[0].startswith(VERSION)):
                    raise Damaged("member without a record")
                if unzip.eof or at >= size:
                    break
                data = file.read_at(min(READ_BYTES, size - at), at)
        except zlib.error as error:
            raise Damaged(f"bad member: {error}") from error
        if not unzip.eof:
            raise Damaged("member cut off")
        fields, block, length = _parse(whole := b"".join(parts), sum(map(len, parts)))
        if length != len(whole):
            raise Damaged("member longer than its record")
        return fields, block, at - len(unzip.unused_data)
    if not data.startswith(VERSION):
        raise Damaged("neither member nor version line")
    if stated := re.search(rb"(?i)\r\ncontent-length:\s*(\d+)\s*\r\n", data[:HEADER_BYTES]):
        need = min(size - start, HEADER_BYTES + int(stated[1]) + 4)
        if need > len(data):
            data += file.read_at(need - len(data), start + len(data))
    fields, block, length = _parse(data, HEADER_BYTES)
    return fields, block, start + length


def _next_start(file, start: int, size: int) -> int:
    """The next place that looks like the start of a record, or the end of the file."""
    while start < size:
        data = file.read_at(min(READ_BYTES, size - start), start)
        if found := _START.search(data):
            return start + found.start()
        start += max(1, len(data) - len(VERSION) + 1) if start + len(data) < size else len(data)
    return size


def read_records(file) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | str]]:
    """(start, end, fields, block) of each valid record, and (start, end, None, reason) of each gap."""
    size, at = file.size(), 0
    while at < size:
        try:
            fields, block, end = _read_at(file, at, size)
        except Damaged as error:
            gap, reason = at, str(error)
            while (at := _next_start(file, at + 1, size)) < size:
                try:
                    fields, block, end = _read_at(file, at, size)
                    break
                except Damaged:
                    continue
            yield gap, at, None, reason
            if at >= size:
                return
        yield at, end, fields, block
        at = end


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, html, first): ``first`` is the least id with an equal payload, null for that page itself.

    Payloads are the html in UTF-8, null taken as empty; those below ``least_bytes`` are
    never compared. Pages without an id are nobody's first copy; where no copy has an
    id, none refers to another.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("copy", F.when(F.octet_length("html") >= least_bytes, F.sha1(F.encode("html", "UTF-8"))))
    firsts = rows.where("copy IS NOT NULL").groupBy("copy").agg(F.min("page_id").alias("first"))
    return rows.join(firsts, "copy", "left").select("page_id", "url", "html", F.expr("nullif(first, page_id)").alias("first"))


def write_archives(pages: DataFrame, out_dir: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page into archives below a folder all executors share; returns their names.

    A task that runs again writes a new archive; only those of completed tasks are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(out_dir)
        store.create_dir(root, recursive=True)
        name, count = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for values in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first"))):
                    page_id, url, html, first = (v.as_py() for v in values)
                    out.write(record(page_id, url, html.encode("utf-8", "replace"), first, date))
                    count += 1
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    return staged(with_first_copies(pages, least_bytes).mapInArrow(write, "file string, records long").where("records > 0"), "archives")


RECORDS = (
    "file string, start long, end long, record_type string, record_id string, url string, payload_digest string, "
    "payload_bytes long, refers_to string, payload binary, problem string"
)


def read_archives(files: DataFrame, in_dir: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives, and every gap with its ``problem`` and all else null but its place.

    The payload digest and length are those of the payload itself, or for a revisit
    those that it states. Without ``payloads``, their column is null.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (f.split() for f in RECORDS.split(", "))])

    def row(name: str, start: int, end: int, fields: dict[str, str] | None, block: bytes | str) -> tuple:
        if fields is None:
            return (name, start, end, *[None] * 7, block)
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?i)content-length:\s*(\d+)", http)
        if revisit := fields.get("warc-type") == "revisit":
            found, size = fields.get("warc-payload-digest", "").removeprefix("sha1:"), int(stated[1]) if stated else None
        else:
            found, size = digest(payload), len(payload)
        return (
            name, start, end, fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-target-uri"), found, size,
            fields.get("warc-refers-to"), payload if payloads and not revisit else None, None,
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(in_dir)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_file(f"{root}/{name}") as file:
                    rows, held = [], 0
                    for found in read_records(file):
                        rows.append(row(name, *found))
                        held += len(found[3]) if payloads else 100
                        if held > READ_BYTES:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and describe the record of each page."""
    uri = shared_folder(spark, "warc")
    found = read_archives(write_archives(read_table(spark, data_dir, "pages"), uri), uri, payloads=False).where("problem IS NULL")
    number = lambda c: F.regexp_extract(c, "urn:page:(-?[0-9]+)", 1).try_cast("long")
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
