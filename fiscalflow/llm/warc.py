"""Web archives with one Zstandard frame per record and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; every record follows as a
frame of its own, so records can be read singly. Archives are rows of ``path`` and ``content``,
as Spark's binary-file source lists them: ``read_records`` takes such a listing of ``.warc.zst``
files as well as the table that ``write_archives`` returns.
"""

from __future__ import annotations

import base64
import hashlib
import string
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm.sampling import bounded_sample
from fiscalflow.session import materialize, read_table

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
#: Most pages that the dictionary is trained on, and characters read of each.
SAMPLE_PAGES, SAMPLE_CHARS = 400, 20_000
DICTIONARY_BYTES = 64 << 10
ARCHIVE_BYTES = 8 << 20
CHUNK = 16 << 10
PAGE_URN = "urn:page:"
RECORDS = (
    "path string, offset long, record_type string, page_id long, uri string, refers_to long, "
    "payload binary, payload_bytes long, payload_digest string, error string"
)


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary for the pages' texts; empty if there are too few to train one."""
    rows = pages.where("html IS NOT NULL").select("page_id", F.substring("html", 1, SAMPLE_CHARS).alias("html"))
    texts = [row.html.encode() for row in bounded_sample(rows, "page_id", SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(texts)).as_bytes()
    except zstandard.ZstdError:
        return b""


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which keeps the HTTP header but no payload."""
    name = lambda number: f"<{PAGE_URN}{'' if number is None else number}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {date}",
        # Anything that could break a header line is percent-encoded.
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=string.punctuation)}",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: {name(refers_to)}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, dictionary: bytes, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Archives (``path``, ``content``) of the pages, each of about ``ARCHIVE_BYTES`` or one record.

    Of pages with equal payloads, the one with the smallest ``page_id`` holds the payload and the
    others refer to it. Rows that repeat that ``page_id`` hold it too. A null ``html`` is an empty
    payload; a null ``page_id`` never refers or is referred to.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    # Written first, so that Spark can split the pages of a payload that very many share.
    first = materialize(
        rows.groupBy("sha").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"), "payloads"
    )
    refers = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    linked = rows.join(first, "sha", "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared)
        start = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        number, content = 0, bytearray(start)

        def finished() -> pa.RecordBatch:
            path = f"pages-{TaskContext.get().partitionId():05d}-{number:05d}.warc.zst"
            return pa.RecordBatch.from_pydict({"path": [path], "content": pa.array([bytes(content)], pa.binary())})

        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                content += packer.compress(
                    record_bytes(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)
                )
                if len(content) >= ARCHIVE_BYTES:
                    yield finished()
                    number, content = number + 1, bytearray(start)
        if len(content) > len(start):
            yield finished()

    return linked.mapInArrow(archives, "path string, content binary")


def frames(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and decompressed bytes of each record frame; the dictionary is taken from the first frame."""
    at, shared = 0, None
    if len(content) >= 8 and struct.unpack_from("<I", content)[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", content, 4)[0]
        held = content[8:at]
        if held.startswith(ZSTD_FRAME):
            held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
        shared = zstandard.ZstdCompressionDict(held)
    unpacker = zstandard.ZstdDecompressor(dict_data=shared)
    while at < len(content):
        start, record, parts = at, unpacker.decompressobj(), []
        while not record.eof:
            piece = content[at : at + CHUNK]
            if not piece:
                raise ValueError("the archive ends within a record")
            parts.append(record.decompress(piece))
            at += len(piece) - len(record.unused_data)
        yield start, b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(PAGE_URN)
    return int(number) if number.lstrip("-").isdigit() else None


def parse_record(record: bytes) -> dict:
    """The fields of one record; raises ValueError if a header, length or digest is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    fields = _headers(head)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields):
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    if int(fields["content-length"]) != len(rest) - 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("the block's length differs from Content-Length")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:"), len(payload)
    if fields["warc-type"] == "revisit":
        size, payload = int(_headers(http).get("content-length", 0)), None
    elif digest and digest != base32_sha1(payload):
        raise ValueError("the payload differs from its digest")
    return {
        "record_type": fields["warc-type"],
        "page_id": _page(fields["warc-record-id"]),
        "uri": fields.get("warc-target-uri"),
        "refers_to": _page(fields.get("warc-refers-to")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest or (None if payload is None else base32_sha1(payload)),
    }


def read_records(archives: DataFrame, payload: bool = True) -> DataFrame:
    """One row per record of the archives (``path``, ``content``), with the columns of ``RECORDS``.

    A record that fails validation gives a row with ``error`` and no fields. Where an archive
    cannot be decompressed any further, one such row ends it.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]
    schema = pa.schema(
        [(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[k]) for n, k in map(str.split, RECORDS.split(", "))]
    )

    def parsed(path: str, content: bytes) -> Iterator[dict]:
        row = dict.fromkeys(names) | {"path": path, "offset": 0}
        try:
            for offset, record in frames(content):
                row["offset"] = offset
                try:
                    fields = parse_record(record)
                    yield row | fields | ({} if payload else {"payload": None})
                except ValueError as error:
                    yield row | {"error": str(error)}
        except (ValueError, zstandard.ZstdError) as error:
            yield row | {"error": str(error)}

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                rows, held = [], 0
                for row in parsed(path.as_py(), content.as_py() or b""):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if len(rows) >= 1000 or held >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path", "content").mapInArrow(records, RECORDS)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, read the archives back and report each record."""
    pages = read_table(spark, root, "pages")
    archives = materialize(write_archives(pages, train_dictionary(pages)), "archives")
    return read_records(archives, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error"
    )
