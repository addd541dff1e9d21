"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its inverse.

A merge list fixes how far to the right of a token the text can still change
that token.  ``sufficient_lookahead`` computes this distance once per merge
list.  The encoder then works through a text in windows of constant size: inside
a window, a token that ends at least that distance before the window's end is
final and is emitted; the rest is carried into the next window.  Memory does
not grow with the length of a text, nor with runs that the split pattern
cannot cut.  Decoding is an incremental byte-to-text state machine over the
tokens' bytes.

``encode_texts`` and ``decode_tokens`` apply both to columns.  A null text counts
as an empty one; extra columns pass through; a column that already has the name
of a result is replaced.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.pretokens import UnitEncoder, UnitMemo, character_classes
from tidepool.llm.textbatches import (bound_arrow_batches, extended_schema, ragged_take, text_slices, with_columns)
from tidepool.sources.tables import read_table

_NONE = np.int64(1 << 40)
UNIT_BYTES = 64
WINDOW_POINTS = 1 << 20


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, and its byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: dict[int, int]) -> int:
    """Bytes after a token's end that can influence it, over all tokens of a merge list.

    ``merges`` holds (left, right, merged) in order of priority.  Whether a token merges
    with the next one depends on all that can take that one away first, so distances add
    up along chains of earlier merges.  This holds for lists that make every token before
    they use it, as training does; others are refused.
    """
    reach, used = dict.fromkeys(lengths, 0), set()
    for left, right, merged in merges:
        if merged in used:
            raise ValueError("the merge list uses a token before it makes it")
        used |= {left, right}
        size = lengths[right]
        reach[merged] = max(reach[merged], reach[right], reach[left] - size)
        reach[left] = max(reach[left], size + reach[right])
    return max(reach.values(), default=0)


@dataclass
class BytePairs(UnitEncoder):
    """A byte-level BPE vocabulary as arrays, small enough to travel with every task."""

    byte_ids: np.ndarray
    keys: np.ndarray  # left id * 2^32 + right id, ascending
    ranks: np.ndarray  # of each key
    merged: np.ndarray  # id by rank
    token_data: np.ndarray
    token_starts: np.ndarray
    special: dict[str, int]
    lookahead: int
    classes: np.ndarray

    def __post_init__(self):
        self.memo = UnitMemo()

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        """Read a tokenizer file of the byte-level BPE kind."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, of_char = content["model"], byte_characters()
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        texts: dict[int, bytes] = {i: t.encode() for t, i in special.items()}
        texts |= {i: bytes(of_char[c] for c in t) for t, i in vocab.items() if i not in texts}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        byte_ids = np.zeros(256, np.int64)
        for char, byte in of_char.items():
            byte_ids[byte] = vocab[char]
        keys = np.array([(a << 32) | b for a, b, _ in merges], np.int64)
        order = np.argsort(keys)
        lengths = {i: len(t) for i, t in texts.items()}
        sizes = np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)], np.int64)
        return cls(byte_ids, keys[order], order, np.array([m for _, _, m in merges], np.int64),
                   np.frombuffer(b"".join(texts.get(i, b"") for i in range(len(sizes))), np.uint8),
                   np.r_[0, np.cumsum(sizes)], special, sufficient_lookahead(merges, lengths), character_classes())

    @property
    def token_sizes(self) -> np.ndarray:
        return np.diff(self.token_starts)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Priority of merging two neighbours; a very large number where no merge exists."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def encode_short(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many units of similar length at once: one merge in every unit per step.

        Returns a matrix of ids and the number of them in each row.
        """
        width = int(sizes.max())
        columns = np.arange(width + 1)
        tokens = np.full((len(starts), width + 1), -1, np.int64)
        inside = columns < sizes[:, None]
        tokens[inside] = self.byte_ids[data[ragged_take(starts, sizes)]]
        ranks = np.full((len(starts), width + 1), _NONE, np.int64)
        ranks[:, :-1] = self.pair_ranks(tokens[:, :-1], tokens[:, 1:])
        done, counts, rows = np.full_like(tokens, -1), sizes.copy(), np.arange(len(starts))
        while len(rows):
            at = ranks.argmin(1)
            row = np.arange(len(rows))
            best = ranks[row, at]
            live = best < _NONE
            if not live.all():
                done[rows[~live]] = tokens[~live]
                tokens, ranks, rows, at, best = tokens[live], ranks[live], rows[live], at[live], best[live]
                row = row[:len(rows)]
                if not len(rows):
                    break
            shifted = np.minimum(columns + (columns > at[:, None]), width)
            tokens = np.take_along_axis(tokens, shifted, 1)
            ranks = np.take_along_axis(ranks, np.minimum(columns + (columns >= at[:, None]), width), 1)
            new = self.merged[best]
            tokens[row, at] = new
            ranks[row, at] = self.pair_ranks(new, tokens[row, at + 1])
            before = at > 0
            ranks[row[before], at[before] - 1] = self.pair_ranks(tokens[row[before], at[before] - 1], new[before])
            counts[rows] -= 1
        return done, counts

    def _merge_all(self, tokens: np.ndarray) -> np.ndarray:
        """Merge one sequence, all places of the best pair per step."""
        while len(tokens) > 1:
            ranks = self.pair_ranks(tokens[:-1], tokens[1:])
            best = ranks.min()
            if best == _NONE:
                break
            at = np.flatnonzero(ranks == best)
            if len(at) > 1:  # of overlapping places, as in a run of equal tokens, every other one counts
                run = np.r_[0, np.cumsum(np.diff(at) > 1)]
                first = at[np.searchsorted(run, run)]
                at = at[(at - first) % 2 == 0]
            tokens[at] = self.merged[best]
            tokens = np.delete(tokens, at + 1)
        return tokens

    def encode_long(self, data: np.ndarray) -> np.ndarray:
        """Token ids of one unit of any length, in windows: tokens out of the lookahead's reach are final."""
        at, out = 0, []
        while at < len(data):
            part = data[at:at + 4 * self.lookahead + 1024]
            tokens = self.final_tokens(part) if at + len(part) < len(data) else self._merge_all(self.byte_ids[part])
            out.append(tokens)
            at += int(self.token_sizes[tokens].sum())
        return np.concatenate(out)

    def final_tokens(self, data: np.ndarray) -> np.ndarray:
        """The tokens at the start of an unfinished unit that no continuation can change."""
        tokens = self._merge_all(self.byte_ids[data])
        return tokens[:np.searchsorted(np.cumsum(self.token_sizes[tokens]), len(data) - self.lookahead, "right")]

    def encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = ends - starts
        counts, places = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        parts, base = [], 0
        order = np.argsort(sizes, kind="stable")
        cuts = np.searchsorted(sizes[order], [0, 2, 4, 6, 8, 10, 12, 14, 16, 20, 24, 32, 48, UNIT_BYTES], "right")
        for low, high in zip(cuts[:-1], cuts[1:]):
            if low < high:
                group = order[low:high]
                ids, counts[group] = self.encode_short(data, starts[group], sizes[group])
                places[group] = base + np.cumsum(counts[group]) - counts[group]
                parts.append(ids[np.arange(ids.shape[1]) < counts[group, None]])
                base += len(parts[-1])
        for long in order[cuts[-1]:]:
            parts.append(self.encode_long(data[starts[long]:starts[long] + sizes[long]]))
            counts[long], places[long] = len(parts[-1]), base
            base += len(parts[-1])
        return np.concatenate(parts)[ragged_take(places, counts)], counts


class StreamingEncoder:
    """Encodes one text that arrives in parts, holding a bounded number of characters."""

    def __init__(self, pairs: BytePairs):
        self.pairs, self.rest = pairs, ""
        self.hold = max(map(len, pairs.special), default=1) - 1

    def push(self, part: str) -> np.ndarray:
        """Add text; returns the ids that no later text can change."""
        *settled, text = self.pairs.finder().split(self.rest + part)
        out = [self.pairs.encode_all(["".join(settled)])[0]] if settled else []
        # A special token may start in the last characters; before them, the next three decide where a unit ends.
        known, used = len(text) - self.hold, 0
        if known > 3:
            raw, starts, edges = self.pairs.split_units(text[:known], np.arange(known) == 0)
            final = int(np.searchsorted(starts, known - 3, "right")) - 1
            out.append(self.pairs.encode_units(raw, edges[:final], edges[1:final + 1])[0])
            used = int(starts[final])
            if final == len(starts) - 1 and known - used > 4 * self.pairs.lookahead + 1024:  # a long unit goes on
                tokens = self._final_run(raw[edges[final]:])
                out.append(tokens)
                run = raw[edges[final]:][:int(self.pairs.token_sizes[tokens].sum())]
                used += int(((run & 0xC0) != 0x80).sum())
        self.rest = text[used:]
        return np.concatenate(out) if out else np.zeros(0, np.int64)

    def _final_run(self, raw: np.ndarray) -> np.ndarray:
        """Final tokens of a long unit that has no end yet, up to the last that ends with a whole character."""
        out, at, size = [], 0, 4 * self.pairs.lookahead + 1024
        while len(raw) - at > self.pairs.lookahead:
            tokens = self.pairs.final_tokens(raw[at:at + size])
            ends = at + np.cumsum(self.pairs.token_sizes[tokens])
            whole = np.flatnonzero((raw[np.minimum(ends, len(raw) - 1)] & 0xC0) != 0x80)
            if not len(whole):
                break
            out.append(tokens[:whole[-1] + 1])
            at = int(ends[whole[-1]])
        return np.concatenate(out) if out else np.zeros(0, np.int64)

    def finish(self) -> np.ndarray:
        done, self.rest = self.rest, ""
        return self.pairs.encode_all([done])[0]


class StreamingDecoder:
    """Turns token ids into text as they arrive; bytes of an unfinished character wait for the next ids.

    Bytes that form no character become U+FFFD.
    """

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: np.ndarray, last: bool = False) -> str:
        starts = self.pairs.token_starts
        data = self.pairs.token_data[ragged_take(starts[ids], starts[ids + 1] - starts[ids])]
        return self.machine.decode(data.tobytes(), last)


def encode_texts(texts: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids",
                 keep_text: bool = True) -> DataFrame:
    """Add each text's token ids as a binary of unsigned 32-bit little-endian integers.

    Ids equal those of the tokenizer library without added special tokens,
    truncation or padding.
    """
    spark = texts.sparkSession
    bound_arrow_batches(spark)
    pairs = spark.sparkContext.broadcast(BytePairs.from_file(tokenizer_file))
    schema = extended_schema(texts, [T.StructField(ids, T.BinaryType())], () if keep_text else (text,))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pairs.value
        for batch, data, offsets in text_slices(batches, text):
            if batch.num_rows == 1 and len(data) > WINDOW_POINTS:
                whole, encoder = data.tobytes().decode("utf-8", "replace"), StreamingEncoder(table)
                found = [encoder.push(whole[at:at + WINDOW_POINTS]) for at in range(0, len(whole), WINDOW_POINTS)]
                tokens = np.concatenate([*found, encoder.finish()])
                counts = np.array([len(tokens)])
            else:
                raw = data.tobytes()
                tokens, counts = table.encode_all(
                    [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])])
            edges = np.r_[0, np.cumsum(counts)].astype(np.int32) * 4
            column = pa.Array.from_buffers(pa.binary(), len(counts),
                                           [None, pa.py_buffer(edges), pa.py_buffer(tokens.astype("<u4"))])
            yield with_columns(batch, schema, {ids: column})

    return texts.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded",
                  keep_ids: bool = True) -> DataFrame:
    """Add the text that each row's token ids stand for, special tokens included; null ids give an empty text."""
    spark = encoded.sparkSession
    bound_arrow_batches(spark)
    pairs = spark.sparkContext.broadcast(BytePairs.from_file(tokenizer_file))
    schema = extended_schema(encoded, [T.StructField(text, T.StringType())], () if keep_ids else (ids,))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pairs.value
        for batch, data, offsets in text_slices(batches, ids):
            tokens = data.view("<u4").astype(np.int64)
            found = []
            for start, end in zip(offsets[:-1] // 4, offsets[1:] // 4):
                decoder = StreamingDecoder(table)
                found.append("".join(decoder.push(tokens[at:min(end, at + WINDOW_POINTS)])
                                     for at in range(start, end, WINDOW_POINTS))
                             + decoder.push(tokens[:0], last=True))
            yield with_columns(batch, schema, {text: pa.array(found, pa.string())})

    return encoded.mapInArrow(decode, schema)


def document_round_trips(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded text."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, path, keep_text=False).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return decode_tokens(encoded, path, keep_ids=False).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
