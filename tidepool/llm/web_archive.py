"""Web archives (WARC) whose records are compressed one by one with a shared dictionary.

Web pages are short and alike, so a Zstandard dictionary built from some of the records
makes each record small while every record can still be read alone.  The dictionary
stands in a leading skippable frame, as the format's Zstandard extension asks, so an
archive needs no other file.

Of pages with equal payloads one is archived whole; the others become revisit
records that refer to it.  Tasks write their own files and report them only when they
are complete, so files of lost tasks are never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.textbatches import bound_arrow_batches, text_slices
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES, SAMPLE_BYTES = 1000, 16 << 10  # the dictionary is built from so many pages, so much of each
ARCHIVE_BYTES = 1 << 30
READ_RECORDS = 500
RECORD_ID = "<urn:page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from sample records; too few to train on are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record without payload if the page refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else RECORD_ID.format(page_id),
        "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": RECORD_ID.format(refers_to)}
        payload = b""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return (f"WARC/1.1\r\n{head}Content-Length: {len(http) + len(payload)}\r\n\r\n".encode() + http + payload
            + b"\r\n\r\n")


class ArchiveWriter:
    """One archive file; every record is a frame of its own."""

    def __init__(self, folder: str, dictionary: bytes):
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path)
        self.name, self.records, self.bytes = f"{uuid.uuid4().hex}.warc.zst", 0, 0
        self.out = files.open_output_stream(f"{path}/{self.name}")
        self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))

    def add(self, content: bytes) -> None:
        frame = self.compressor.compress(content)
        self.out.write(frame)
        self.records += 1
        self.bytes += len(frame)


def read_archive(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content block of every record of an archive."""
    files, path = FileSystem.from_uri(uri)
    with files.open_input_stream(path, buffer_size=1 << 20) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{uri} does not start with a dictionary")
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
        with decompressor.stream_reader(file, read_across_frames=True) as plain:
            rest = b""
            while True:
                while (end := rest.find(b"\r\n\r\n")) < 0:
                    more = plain.read(1 << 16)
                    if not more:
                        return
                    rest += more
                version, *lines = rest[:end].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError(f"{uri} holds something that is no record")
                fields = dict(line.split(": ", 1) for line in lines)
                start, length = end + 4, int(fields["Content-Length"])
                parts = [rest]
                missing = start + length + 4 - len(rest)
                while missing > 0:
                    parts.append(plain.read(missing))
                    if not parts[-1]:
                        raise ValueError(f"{uri} ends within a record")
                    missing -= len(parts[-1])
                rest = b"".join(parts)
                yield fields, rest[start:start + length]
                rest = rest[start + length + 4:]


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive pages (page_id, url, html) under ``folder``; returns path and number of records of each file.

    Payloads are the pages in UTF-8; a null page has an empty one.  Of equal payloads of
    ``least_bytes`` or more, the page with the largest id is archived whole and the
    others refer to it.  Pages without an id refer to others but never stand for them.
    """
    spark = pages.sparkSession
    bound_arrow_batches(spark)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    one_in = F.lit(max(1, pages.count() // SAMPLE_PAGES))
    samples = pages.where(F.pmod(F.xxhash64("page_id", "url"), one_in) == 0).select(
        F.substring("html", 1, SAMPLE_BYTES)).limit(2 * SAMPLE_PAGES).collect()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = spark.sparkContext.broadcast(build_dictionary([record(0, "", s[0].encode(), None, date) for s in samples]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch, data, offsets in text_slices(batches, "html"):
            raw = data.tobytes()
            rows = zip(*(batch.column(k).to_pylist() for k in range(3)), offsets[:-1], offsets[1:])
            for page_id, url, first, start, end in rows:
                archive = archive or ArchiveWriter(folder, dictionary.value)
                archive.add(record(page_id, url, raw[start:end], None if first == page_id else first, date))
                if archive.bytes >= ARCHIVE_BYTES:
                    archive.out.close()
                    done, archive = [*done, archive], None
        if archive:
            archive.out.close()
            done.append(archive)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{a.name}" for a in done],
                                          "records": [a.records for a in done]},
                                         pa.schema([("path", pa.string()), ("records", pa.int64())]))

    same = F.when(F.octet_length("html") >= least_bytes, F.sha1("html"))
    first = pages.groupBy(same.alias("same")).agg(F.max("page_id").alias("first")).where("same is not null")
    marked = pages.withColumn("same", same).join(first, "same", "left").select("page_id", "url", "first", "html")
    marked.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_archives(files: DataFrame) -> DataFrame:
    """Every archived page: id, URL, type of record, page referred to, and the full payload's size and digest.

    A response's figures come from its payload, a revisit's from its headers.
    """
    def page(reference: str | None) -> int | None:
        number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.lstrip("-").isdigit() else None

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for fields, block in read_archive(path):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    whole = fields["WARC-Type"] == "response"
                    size = len(payload) if whole else int(head.rpartition(b"Content-Length: ")[2])
                    digest = payload_digest(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                 page(fields.get("WARC-Refers-To")), size, digest))
                    if len(rows) == READ_RECORDS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages and list every record as read back."""
    files = write_archives(read_table(spark, tables_dir, "pages"), new_run_dir(spark, "web_archive"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
