"""Web pages in WARC archives: a distributed writer and a sequential reader.

Every record is a gzip member of its own, so a reader can stop after any record. Pages with
equal content are stored once; the others are revisit records that refer to the stored one.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import small_side, stored, text_of
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 1 << 16
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


# Ends each archive file, as block-compressed formats end theirs.
EMPTY_MEMBER = _gzip(b"")


def warc_record(page_id: str | None, url: str | None, html: bytes, digest: str, refers_to: str | None,
                date: str) -> bytes:
    """One record: the page's HTTP response, or for a revisit the response's header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + html
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{quote(page_id or '')}>"), ("WARC-Date", date),
              ("WARC-Target-URI", quote(url or "", safe=":/?#[]@!$&'()*+,;=%~")),
              ("WARC-Payload-Digest", f"sha256:{digest}")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{quote(refers_to)}>"), ("WARC-Profile", IDENTICAL_PAYLOAD)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write one record per row of ``pages`` as gzipped WARC files into the new ``folder``.

    Of rows with equal content of at least 100 bytes, the one with the smallest id is stored
    in full and the others refer to it; rows that share that id, or have none while no row of
    the group has one, are stored in full. Null content is empty.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        text_of(html_col).cast("binary").alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    repeated = stored(
        rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"),
        "repeated_pages")
    revisit = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    records = rows.join(small_side(repeated), "digest", "left").select(
        F.col("id").cast("string"), "url", "html", "digest", revisit.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                members.append(_gzip(warc_record(*[column[row].as_py() for column in batch.columns], date)))
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)])], ["archive"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)])], ["archive"])

    # Spark's text writer puts the bytes on any file system it knows and commits whole files;
    # the separator it adds after a row is the empty member that ends an archive.
    (records.mapInArrow(archive, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(folder))


class DamagedArchive(ValueError):
    """An archive whose framing or compression is broken."""


def _members(data: bytes) -> Iterator[Iterator[bytes]]:
    """The gzip members of an archive, each as an iterator over its decompressed pieces."""
    at = 0
    view = memoryview(data)
    while at < len(data):
        unpacker = zlib.decompressobj(31)

        def pieces() -> Iterator[bytes]:
            nonlocal at
            while not unpacker.eof:
                if at >= len(data):
                    raise DamagedArchive("an archive ends within a record")
                chunk = view[at:at + READ_BYTES]
                at += len(chunk)
                yield unpacker.decompress(chunk)
            at -= len(unpacker.unused_data)

        yield pieces()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _head(buffer: bytes, pieces: Iterator[bytes]) -> tuple[bytes, bytes]:
    """The header at the start of ``buffer`` and what was read beyond it."""
    while b"\r\n\r\n" not in buffer:
        piece = next(pieces, None)
        if piece is None:
            raise DamagedArchive("a record ends within its header")
        buffer += piece
    head, _, rest = buffer.partition(b"\r\n\r\n")
    return head, rest


def read_records(data: bytes, with_payload: bool = False) -> Iterator[dict]:
    """The records of one archive, in order, holding one piece of a record at a time."""
    for pieces in _members(data):
        first = next((p for p in pieces if p), b"")
        if not first:
            continue
        head, rest = _head(first, pieces)
        fields = _fields(head)
        left = int(fields["content-length"])
        http, rest_of_block = _head(rest, pieces)
        left -= len(http) + 4
        digest, size, kept, tail = hashlib.sha256(), 0, [], b""
        piece: bytes | None = rest_of_block
        while piece is not None:
            body, beyond = piece[:left - size], piece[left - size:]
            digest.update(body)
            size += len(body)
            tail += beyond
            if with_payload:
                kept.append(body)
            piece = next(pieces, None)
        if size != left or tail != b"\r\n\r\n":
            raise DamagedArchive("a record's length differs from its header")
        revisit = fields["warc-type"] == "revisit"
        stated = fields["warc-payload-digest"].removeprefix("sha256:")
        yield {
            "record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
            "refers_to": fields.get("warc-refers-to"), "url": fields.get("warc-target-uri"),
            "payload_bytes": int(_fields(http)["content-length"]) if revisit else size, "payload_digest": stated,
            "verified": None if revisit else stated == digest.hexdigest(),
            "payload": b"".join(kept) if with_payload and not revisit else None}


RECORD = ("record_id string, record_type string, refers_to string, url string, payload_bytes long, "
          "payload_digest string, verified boolean, payload binary")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives in ``folder``.

    ``verified`` says whether the payload has the stated digest (null for revisits, which have
    none of their own). A file that is cut off or misframed fails the job. Each file is read
    by one task and must fit in its memory in compressed form.
    """
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[kind])
                        for name, kind in re.findall(r"(\w+) (\w+)", RECORD)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                records = []
                for record in read_records(data.as_py(), with_payload):
                    records.append(record)
                    if len(records) >= (64 if with_payload else 4096):
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records = []
                yield pa.RecordBatch.from_pylist(records, schema)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page under the shared checkpoint folder and return the index read back
    from the archives, with every stored payload verified."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    folder = run_folder(spark, "web_archives")
    write_archives(pages, folder)

    def page(column: str):
        number = F.regexp_extract(column, "^<urn:page:(.*)>$", 1)
        return F.when(number != "", number.cast(pages.schema["page_id"].dataType))

    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "verified")
