"""Web archives (WARC 1.1): writing pages as records, and reading archives back.

Every record is a gzip member of its own, so a reader can start at any record and
a damaged one spoils no other. A page whose payload another record has already is
written as a ``revisit`` record: its headers and digest, without the payload.

Reading goes through an archive from front to back: bytes are inflated piece by
piece, the record's ``Content-Length`` says where its block ends, and the block
and payload digests are checked.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructField, StructType

from airwaves.session import ship_package

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes inflated at once.
PIECE = 1 << 16
#: Rows and payload bytes after which a batch of records is handed on.
BATCH_ROWS, BATCH_BYTES = 1000, 1 << 24
#: Records in one archive file; Spark reads a file as one row, so this bounds a task's memory.
FILE_RECORDS = 20_000

RECORD = StructType(
    [
        StructField("file", StringType()),
        StructField("offset", LongType()),
        StructField("type", StringType()),
        StructField("record_id", StringType()),
        StructField("refers_to", StringType()),
        StructField("uri", StringType()),
        StructField("payload_length", LongType()),
        StructField("payload_digest", StringType()),
        StructField("digests_hold", BooleanType()),
        StructField("payload", BinaryType()),
    ]
)
_ARROW = {StringType: pa.string(), LongType: pa.int64(), BooleanType: pa.bool_(), BinaryType: pa.binary()}


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _one_line(value: str) -> str:
    return " ".join(value.split())


def record_bytes(record_id: str, uri: str, payload: bytes, refers_to: str | None = None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One page as a gzip member: a ``response``, or a ``revisit`` of the record ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _one_line(uri),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, records_per_file: int = FILE_RECORDS) -> None:
    """Write ``pages`` (``id``, ``uri``, ``payload`` binary, ``refers_to``) as archive files in the new folder ``path``.

    Spark's text writer puts the bytes down, so they reach every file system that
    Spark does, and a lost task leaves no half-written file. It ends each row with
    a separator, here the zero byte that ends every gzip member below 16 MB
    (members end with their length). An empty member follows any larger record.
    """
    ship_package(pages.sparkSession)
    empty = zlib.compressobj(6, zlib.DEFLATED, 31).flush()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for record_id, uri, payload, refers_to in zip(*batch.columns):
                member = record_bytes(record_id.as_py(), uri.as_py(), payload.as_py(), refers_to.as_py())
                members.append((member if member[-1] == 0 else member + empty)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    rows = pages.select("id", F.coalesce("uri", F.lit("")).alias("uri"), F.coalesce("payload", F.lit(b"")).alias("payload"), "refers_to")
    packed = rows.mapInArrow(pack, "member binary").select(F.col("member").cast("string"))
    packed.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


class _Member:
    """One gzip member of ``data`` from ``start``, inflated no further than asked."""

    def __init__(self, data: memoryview, start: int) -> None:
        self.data, self.at, self.rest, self.inflate = data, start, bytearray(), zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.inflate.eof or self.at >= len(self.data) and not self.inflate.unconsumed_tail:
            return False
        piece = self.inflate.unconsumed_tail or self.data[self.at : self.at + PIECE]
        if not self.inflate.unconsumed_tail:
            self.at += len(piece)
        self.rest += self.inflate.decompress(piece, PIECE)
        return True

    def is_empty(self) -> bool:
        while not self.rest and self._more():
            pass
        return not self.rest

    def until(self, mark: bytes) -> bytes:
        seen = 0
        while (end := self.rest.find(mark, max(0, seen - len(mark)))) < 0:
            seen = len(self.rest)
            if not self._more():
                raise ValueError("the record ends within its headers")
        found = bytes(self.rest[:end])
        del self.rest[: end + len(mark)]
        return found

    def take(self, length: int) -> bytes:
        while len(self.rest) < length:
            if not self._more():
                raise ValueError("the record is shorter than its Content-Length")
        found = bytes(self.rest[:length])
        del self.rest[:length]
        return found

    def end(self) -> int:
        """Read on to the end of the member; the offset of the next."""
        while not self.inflate.eof:
            if not self._more():
                raise ValueError("the gzip member is cut off")
            if len(self.rest) > PIECE:
                del self.rest[:]
        return self.at - len(self.inflate.unused_data)


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(data: bytes, file: str = "") -> Iterator[dict]:
    """The records of one archive in order, as the fields of ``RECORD``.

    Raises ValueError where the archive breaks the format.
    """
    view, at = memoryview(data), 0
    while at < len(view):
        member, start = _Member(view, at), at
        if member.is_empty():
            at = member.end()
            continue
        headers = _headers(member.until(b"\r\n\r\n"))
        block = member.take(int(headers["content-length"]))
        at = member.end()
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = headers.get("warc-type") == "revisit"
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = payload if is_http else block
        named = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        holds = headers.get("warc-block-digest", f"sha1:{digest(block)}") == f"sha1:{digest(block)}"
        if not revisit:
            holds = holds and named in ("", digest(payload))
        yield {
            "file": file,
            "offset": start,
            "type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id", "").strip("<>"),
            "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
            "uri": headers.get("warc-target-uri"),
            "payload_length": int(_headers(http).get("content-length", len(payload))) if is_http else len(payload),
            "payload_digest": named or digest(payload),
            "digests_hold": holds,
            "payload": None if revisit else payload,
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files in ``path``, one row each (see ``RECORD``).

    ``payload`` is null for revisits, whose length and digest are those of the full
    payload. A folder without files gives no rows. A file is one task's work.
    """
    ship_package(spark)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.name, _ARROW[type(f.dataType)]) for f in RECORD])
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for record in read_records(content.as_buffer(), file.as_py()):
                    rows.append(record)
                    held += len(record["payload"] or b"")
                    if len(rows) >= BATCH_ROWS or held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(unpack, RECORD)


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the ``id`` of the page that keeps the payload, null for that page itself.

    ``pages`` has ``id`` and ``payload``. Of equal payloads of ``least_bytes`` or more
    the row with the largest ``id`` keeps it; shorter ones all do. Repeated rows
    of that ``id`` all keep it, as do rows without an ``id``.
    """
    hashed = pages.withColumn("hash", F.sha2("payload", 256))
    keeper = (
        hashed.where(F.octet_length("payload") >= least_bytes)
        .groupBy("hash")
        .agg(F.max("id").alias("keeper"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("hash", "keeper")
    )
    other = F.when(F.col("keeper") != F.col("id"), F.col("keeper"))
    return hashed.join(keeper, "hash", "left").select(*pages.columns, other.alias("refers_to"))
