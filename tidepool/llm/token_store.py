"""Token files: one array of ids with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents one after the other, in 16 or 32
bits each.  Document ends and document ids are ascending sequences, so both are
kept as Elias-Fano codes: the low bits packed, the high bits in unary, with a
sampled select structure.  This takes about two bits more than log2(ids per
document) for each document instead of a 64-bit offset, and still finds any
document directly.

Layout: ids, then the coded boundaries and document ids, then a fixed trailer
that says where each part is.  Ids are written as they come, so a writer holds
only the boundaries.  ``write_token_files`` returns the committed files; files of
lost or repeated tasks are never among them.

Texts that are null count as empty; rows with a null id come first; rows with
equal ids stay separate documents.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.pretokens import UnitEncoder, UnitMemo, character_classes
from tidepool.llm.textbatches import bound_arrow_batches, text_slices
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

MAGIC = b"TOKIDS01"
SELECT_EVERY = 256
FILE_TOKENS = 1 << 28
FILE_DOCUMENTS = 1 << 20
READ_TOKENS = 1 << 20
_TRAILER = struct.Struct("<8sBQQQQ")  # magic, bytes per id, ids, rows with a null id, bytes of the two codes
_CODE = struct.Struct("<qQQB")  # base, values, high bits, low bits per value


@dataclass
class EliasFano:
    """An ascending sequence of integers in near-minimal space, with select."""

    base: int
    count: int
    low_bits: int
    low: np.ndarray  # packed bits
    high: np.ndarray  # packed bits: value i sets bit (high part + i)
    samples: np.ndarray  # place of every SELECT_EVERY-th set bit

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        base = int(values[0]) if count else 0
        rest = (values - base).astype(np.uint64)
        span = int(rest[-1]) if count else 0
        bits = max(0, (span // count).bit_length() - 1) if count else 0
        low = (rest[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        places = (rest >> np.uint64(bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        high[places] = 1
        return cls(base, count, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), places[::SELECT_EVERY])

    def select(self, i: int) -> int:
        """Value i, from the nearest sampled bit on."""
        at = int(self.samples[i // SELECT_EVERY])
        left, byte = i % SELECT_EVERY, at // 8
        bits = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little")) + 8 * byte
        left += int((bits < at).sum())
        while left >= len(bits):
            left -= len(bits)
            byte += 1
            bits = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little")) + 8 * byte
        low = 0
        for k in range(self.low_bits):
            place = i * self.low_bits + k
            low |= int(self.low[place // 8] >> (place % 8) & 1) << k
        return self.base + ((int(bits[left]) - i) << self.low_bits | low)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        low = np.unpackbits(self.low, bitorder="little")[:self.count * self.low_bits].reshape(self.count, self.low_bits)
        weights = np.int64(1) << np.arange(self.low_bits, dtype=np.int64)
        return self.base + ((places - np.arange(self.count)) << self.low_bits) + low.astype(np.int64) @ weights

    def to_bytes(self) -> bytes:
        return (_CODE.pack(self.base, self.count, len(self.high), self.low_bits)
                + self.low.tobytes() + self.high.tobytes() + self.samples.astype("<i8").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        base, count, high, bits = _CODE.unpack_from(data)
        raw = np.frombuffer(data, np.uint8)[_CODE.size:]
        low = (count * bits + 7) // 8
        return cls(base, count, bits, raw[:low], raw[low:low + high], raw[low + high:].view("<i8"))


class LibraryUnits(UnitEncoder):
    """Encodes with the tokenizers library, handing it each distinct unit once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.classes, self.memo = character_classes(), UnitMemo()

    def encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        units = [raw[a:b].decode() for a, b in zip(starts, ends)]
        groups = [units[at:at + 1000] for at in range(0, len(units), 1000)]
        found = self.tokenizer.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)
        counts = [np.bincount(np.array(e.word_ids, np.int64), minlength=len(g)) for e, g in zip(found, groups)]
        return np.concatenate([np.array(e.ids, np.int64) for e in found]), np.concatenate(counts)


class TokenFile:
    """A token file being written."""

    def __init__(self, folder: str, width: int):
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path)
        self.name, self.width = f"{uuid.uuid4().hex}.tokens", width
        self.out = files.open_output_stream(f"{path}/{self.name}")
        self.ends, self.ids, self.nulls, self.tokens, self.documents = [], [], 0, 0, 0

    def add(self, documents: pa.Array, tokens: np.ndarray, counts: np.ndarray) -> None:
        self.out.write(tokens.astype(f"<u{self.width}").tobytes())
        self.ends.append(self.tokens + np.cumsum(counts))
        self.ids.append(documents.drop_null().to_numpy(zero_copy_only=False).astype(np.int64))
        self.nulls += documents.null_count
        self.tokens += int(counts.sum())
        self.documents += len(counts)

    def close(self) -> None:
        ends = EliasFano.encode(np.concatenate(self.ends)).to_bytes()
        ids = EliasFano.encode(np.concatenate(self.ids)).to_bytes()
        self.out.write(ends + ids + _TRAILER.pack(MAGIC, self.width, self.tokens, self.nulls, len(ends), len(ids)))
        self.out.close()


class TokenFileReader:
    """A written token file: document boundaries, and ids of any range of documents."""

    def __init__(self, uri: str):
        files, path = FileSystem.from_uri(uri)
        self.file = files.open_input_file(path)
        size = self.file.size()
        magic, self.width, self.tokens, self.nulls, ends, ids = _TRAILER.unpack(
            self.file.read_at(_TRAILER.size, size - _TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} is no token file")
        codes = self.file.read_at(ends + ids, size - _TRAILER.size - ends - ids)
        self.ends, self.ids = EliasFano.from_bytes(codes[:ends]), EliasFano.from_bytes(codes[ends:])

    def range(self, start: int, end: int) -> np.ndarray:
        """Ids from position start to end."""
        return np.frombuffer(self.file.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """Ids of the file's document i."""
        return self.range(self.ends.select(i - 1) if i else 0, self.ends.select(i))


def write_token_files(texts: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Tokenize texts in ascending key order into token files under ``folder``.

    Returns one row per file: its path, documents, tokens, and the number of
    tokens in all files before it.  The key must be an integer column.
    """
    spark = texts.sparkSession
    bound_arrow_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, written = None, None, []
        for batch, data, offsets in text_slices(batches, text):
            encoder = encoder or LibraryUnits(tokenizer.value)
            raw = data.tobytes()
            tokens, counts = encoder.encode_all(
                [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])])
            tokens = np.insert(tokens, np.cumsum(counts), end_id)
            file = file or TokenFile(folder, 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4)
            file.add(batch.column(0), tokens, counts + 1)
            if file.tokens >= FILE_TOKENS or file.documents >= FILE_DOCUMENTS:
                file.close()
                written, file = [*written, file], None
        if file:
            file.close()
            written.append(file)
        task = TaskContext.get().partitionId()
        if written:
            yield pa.RecordBatch.from_pydict({
                "path": [f"{folder}/{f.name}" for f in written], "task": [task] * len(written),
                "place": list(range(len(written))), "documents": [f.documents for f in written],
                "tokens": [f.tokens for f in written]})

    schema = "path string, task int, place bigint, documents bigint, tokens bigint"
    ordered = texts.select(F.col(key).cast("long").alias(key), text).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(lambda b: (_narrow(x) for x in write(b)), schema).write.parquet(f"{folder}/files")
    before = Window.orderBy("task", "place").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").select(
        "path", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _narrow(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.set_column(1, "task", batch.column(1).cast(pa.int32()))


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every document of the given files: key, start among all ids, number of ids, and the ids' CRC-32.

    The checksum covers the ids as unsigned 32-bit little-endian integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                reader = TokenFileReader(path)
                ends = reader.ends.values()
                starts = np.r_[0, ends[:-1]]
                ids = np.r_[np.zeros(reader.nulls, np.int64), reader.ids.values()]
                at = 0
                while at < len(ends):
                    to = max(at + 1, int(np.searchsorted(ends, starts[at] + READ_TOKENS, "right")))
                    tokens = reader.range(int(starts[at]), int(ends[to - 1])).astype("<u4")
                    edges = np.r_[starts[at:to], ends[to - 1]] - starts[at]
                    yield pa.RecordBatch.from_pydict({
                        key: pa.array(ids[at:to], mask=np.arange(at, to) < reader.nulls),
                        "start": base + starts[at:to], "n_tokens": np.diff(edges),
                        "ids_crc32": [zlib.crc32(tokens[a:b]) for a, b in zip(edges[:-1], edges[1:])]})
                    at = to

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, f"{key} bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and list each document as read back from them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(documents, path, new_run_dir(spark, "token_files")))
