"""Web pages as WARC files: one gzip member per record, and a sequential reader.

Pages with equal payloads are stored once. The page with the largest id holds the payload, the
others are revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.shared_files import new_file, open_file
from tallyframe.workspace import scratch_dir

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 64 << 20
_READ_BYTES = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """One record: its named fields and its block, which holds an HTTP message."""

    fields: dict[str, str]
    block: bytes


def pack_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or with a revisit of ``refers_to`` that has no payload."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(level=6, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(stream) -> Iterator[Record]:
    """Records of one archive in order, holding no more than one record and one read buffer.

    The block is framed by Content-Length. A cut-off member or a broken frame raises ValueError.
    """
    rest = b""
    while rest or (rest := stream.read(_READ_BYTES)):
        member, data = zlib.decompressobj(wbits=31), bytearray()
        while not member.eof:
            if not rest and not (rest := stream.read(_READ_BYTES)):
                raise ValueError("the archive ends within a record")
            data += member.decompress(rest)
            rest = member.unused_data
        head_end = data.find(b"\r\n\r\n") + 4
        version, *lines = data[: head_end - 4].decode().split("\r\n")
        fields = {name: value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(fields["Content-Length"])
        if head_end < 4 or not version.startswith("WARC/") or data[head_end + size :] != b"\r\n\r\n":
            raise ValueError("a record's length does not match its header")
        yield Record(fields, bytes(data[head_end : head_end + size]))


def payload_of(record: Record) -> bytes:
    """The body of the HTTP message that a record holds, or the whole block of any other record."""
    if not record.fields.get("Content-Type", "").startswith("application/http"):
        return record.block
    return record.block.partition(b"\r\n\r\n")[2]


def verified(record: Record) -> bool:
    """Whether the digests that a record states match its block and payload. One that states none passes."""

    def matches(name: str, data: bytes) -> bool:
        if name not in record.fields:
            return True
        kind, _, digest = record.fields[name].partition(":")
        found = hashlib.new(kind.replace("-", ""), data)
        return digest == base64.b32encode(found.digest()).decode() or digest.lower() == found.hexdigest()

    # A revisit states the digest of a payload that another record holds.
    whole = record.fields["WARC-Type"] == "revisit" or matches("WARC-Payload-Digest", payload_of(record))
    return matches("WARC-Block-Digest", record.block) and whole


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages (page_id, url, html) with ``refers_to``: the largest id among pages of the same payload.

    Null for that page itself, for payloads under ``min_bytes`` and for pages without an id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    digests = digests.where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull()).drop("size")
    newest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(newest.drop("n"), "digest").where("page_id < refers_to").distinct()
    return (
        pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
        .join(revisits, ["page_id", "digest"], "left")
        .select("page_id", "url", "html", "refers_to")
    )


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html, refers_to) as archives below ``folder``; returns (file, records)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, records, size = "", None, 0, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                if out is None:
                    name, out = new_file(folder, ".warc.gz")
                data = pack_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= FILE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})
                    out, records, size = None, 0, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

    listed = f"{folder}/files"
    pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "file string, records long").write.parquet(listed)
    return pages.sparkSession.read.parquet(listed)


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the listed archives, each file read in order by one task.

    Archives of other programs are read too. Their records have no page number, and what they do not
    state is taken from the record itself: the payload's size and its SHA-1.
    """

    def rows(record: Record) -> tuple:
        payload, fields = payload_of(record), record.fields
        http = record.block[: len(record.block) - len(payload)].decode(errors="replace")
        stated = re.search(r"(?i)^Content-Length: *(\d+)", http, re.MULTILINE) if fields["WARC-Type"] == "revisit" else None
        number = {k: int(fields[k]) if k in fields else None for k in ("Page-ID", "Refers-To-Page-ID")}
        digest = fields.get("WARC-Payload-Digest", "")
        known = digest.startswith("sha1:") and len(digest) == 37
        sha1 = base64.b32decode(digest[5:]).hex() if known else hashlib.sha1(payload).hexdigest()
        return number["Page-ID"], int(stated[1]) if stated else len(payload), sha1, fields["WARC-Type"], number["Refers-To-Page-ID"], verified(record)

    kinds = pa.schema([
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("verified", pa.bool_()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with open_file(name) as stream:
                    held = []
                    for record in read_records(stream):
                        held.append(dict(zip(kinds.names, rows(record), strict=True)))
                        if len(held) == 1000:
                            yield pa.RecordBatch.from_pylist(held, kinds)
                            held = []
                    yield pa.RecordBatch.from_pylist(held, kinds)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, verified boolean"
    return files.select("file").repartition(max(1, files.count()), "file").mapInArrow(run, schema)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages as archives in the shared folder and read them back, one row per page.

    A null html is an empty payload. Repeated rows give a record each.
    """
    folder = scratch_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(with_revisits(pages), folder))
