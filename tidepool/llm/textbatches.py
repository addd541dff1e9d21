"""Arrow text batches as NumPy byte buffers: slicing, word spans and span hashes.

Functions here work on the UTF-8 bytes of many texts at once.  A slice holds
a bounded number of bytes (one longer text forms a slice of its own), so the
memory of a Python worker does not depend on how rows are batched.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20
ROWS_PER_BATCH = 1000
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def bound_arrow_batches(spark: SparkSession) -> None:
    """Send at most ``ROWS_PER_BATCH`` rows per Arrow batch: rows hold whole texts, some of them very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one buffer and n + 1 offsets into it; a null counts as an empty text."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    starts = starts.astype(np.int64)
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into slices of at most ``max_bytes`` of text, with each slice's bytes and offsets."""
    for batch in batches:
        at = 0
        if not batch.num_rows:
            continue
        data, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield (batch.slice(at, end - at), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
            at = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True bytes that do not cross a text boundary.

    Returns the runs' starts and ends, and n + 1 offsets of each text's runs.
    """
    n = len(inside)
    first = inside.copy()
    last = inside.copy()
    if n > 1:
        cut = np.zeros(n + 1, bool)
        cut[offsets] = True
        first[1:] &= ~inside[:-1] | cut[1:n]
        last[:-1] &= ~inside[1:] | cut[1:n]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finalizer, so that every output bit depends on all input bits."""
    x = values.copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for positions below n; kept for slices of the usual size."""
    if n >= len(_powers.get("up", ())):
        size = max(n, SLICE_BYTES) + 1
        up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        up[0] = down[0] = 1
        tables = {"up": np.multiply.accumulate(up), "down": np.multiply.accumulate(down)}
        if size > SLICE_BYTES + 1:
            return tables["up"], tables["down"]
        _powers.update(tables)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    up, down = _power_table(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def with_columns(batch: pa.RecordBatch, schema: T.StructType | list[str], added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with the columns named in ``schema``; added ones replace those of the same name."""
    names = schema.names if isinstance(schema, T.StructType) else schema
    return pa.RecordBatch.from_arrays(
        [added[n] if n in added else batch.column(batch.schema.get_field_index(n)) for n in names], names=names)


def extended_schema(df: DataFrame, added: list[T.StructField], dropped: tuple[str, ...] = ()) -> T.StructType:
    """The frame's schema with added fields; a column of the same name gives way, whatever its case."""
    gone = {f.name.lower() for f in added} | {d.lower() for d in dropped}
    return T.StructType([f for f in df.schema.fields if f.name.lower() not in gone] + added)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """While jobs of this block run, send at most ``rows`` rows per Arrow batch: for rows of several megabytes."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
