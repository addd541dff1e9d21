"""Collocations: word sequences that occur together more often than their parts explain.

Phrases are found by partitioning.  The texts are dealt into a fixed number of shards, and
each shard is mined completely at a support lowered in proportion: a phrase with 30
occurrences in all has at least 3 in one of ten shards.  Phrases frequent in some shard are
the candidates, and a second pass counts these exactly over all texts.

Mining works on 64-bit phrase hashes.  A shard may hold any share of a large table, so it
is mined in hash ranges, each small enough for one task.  The candidates go to the second
pass as a bit table of fixed size.  Phrases that share a bit with a candidate are merely
counted in vain: the second pass names phrases by their texts and drops the rare ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.textbatches import (SLICE_BYTES, arrow_rows, bound_arrow_batches, mix, ragged_take, span_hashes, spans,
                                      text_slices)
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

MAX_WORDS = 4
MIN_COUNT = 30
SHARDS = 10
SHARD_SUPPORT = -(-MIN_COUNT // SHARDS)
RANGE_BYTES = 12 << 20  # text of one shard behind one hash range
FILTER_BITS = 27
HASH_BYTES = 5
PHRASES_AT_ONCE = 4_000_000
PHRASES_PER_ROW = 1 << 16
ROWS_PER_BATCH = 64
PHRASES_PER_LANGUAGE = 2000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Lower-cased bytes, text offsets and languages; a very long text comes in parts that end where a piece ends."""
    for batch, data, offsets in text_slices(batches):
        languages, data = batch.column(0).to_pylist(), _LOWER[data]
        if len(data) <= 2 * SLICE_BYTES:
            yield data, offsets, languages
            continue
        start = 0  # a slice this large holds one text
        while start < len(data):
            end = min(len(data), start + SLICE_BYTES)
            while end < len(data):
                stops = np.flatnonzero(_BREAK[data[end:end + SLICE_BYTES]])
                if len(stops):
                    end += int(stops[0]) + 1
                    break
                end = min(len(data), end + SLICE_BYTES)
            yield data[start:end], np.array([0, end - start]), languages
            start = end


class _Phrases:
    """All phrases of 1 to ``MAX_WORDS`` words in some texts: first words and hashes by length.

    A phrase lies within one piece of one text; its hash depends on the language too.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: list[str]):
        self.starts, self.ends, edges = spans(~_GAP[data], offsets)
        self.text = np.repeat(np.arange(len(languages)), np.diff(edges))
        seeds = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in languages],
                         np.uint64)
        piece = np.cumsum(_BREAK[data])[self.starts] + self.text * (len(data) + 1)
        words = span_hashes(data, self.starts, self.ends)
        phrase = mix(words ^ seeds[self.text])
        self.by_length = [(np.arange(len(words)), phrase)]
        for k in range(1, min(MAX_WORDS, len(words))):
            phrase = mix(phrase[:-1] * np.uint64(3) + words[k:])
            first = np.flatnonzero(piece[k:] == piece[:-k])
            self.by_length.append((first, phrase[first]))


def _leading_bytes(hashes: np.ndarray) -> bytes:
    """The high bytes of each hash; phrases that then look alike can only add candidates."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _mine(ranges: int):
    """Phrase hashes of each task's texts, packed by hash range; each task's texts belong to one shard.

    A hash is repeated for each occurrence, but no more often than the support of a shard asks for.
    """
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(held))
        hashes = hashes[np.r_[np.ones(min(SHARD_SUPPORT, len(hashes)), bool), hashes[SHARD_SUPPORT:] != hashes[:-SHARD_SUPPORT]]]
        cuts = [0, *np.searchsorted(hashes, edges), len(hashes)]
        parts = [(k, hashes[at:min(at + PHRASES_PER_ROW, cuts[k + 1])])
                 for k in range(ranges) for at in range(cuts[k], cuts[k + 1], PHRASES_PER_ROW)]
        shard = TaskContext.get().partitionId() % SHARDS
        return pa.RecordBatch.from_arrays(
            [pa.array([shard] * len(parts), pa.int32()), pa.array([k for k, _ in parts], pa.int32()),
             pa.array([_leading_bytes(part) for _, part in parts], pa.binary())], names=["shard", "range", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for data, offsets, languages in _pieces(batches):
            held += [hashes for _, hashes in _Phrases(data, offsets, languages).by_length]
            if sum(map(len, held)) >= PHRASES_AT_ONCE:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    return run


def _frequent_places(mined: pa.Table) -> pa.Table:
    """Places in the bit table of the phrases that are frequent within one shard, for one hash range of it."""
    packed = np.frombuffer(b"".join(mined["hashes"].to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
    hashes = np.zeros((len(packed), 8), np.uint8)
    hashes[:, 8 - HASH_BYTES:] = packed[:, ::-1]
    hashes = hashes.view(np.uint64).ravel()
    hashes.sort()
    last = SHARD_SUPPORT - 1
    places = hashes[last:][hashes[last:] == hashes[:len(hashes) - last]] >> np.uint64(64 - FILTER_BITS)
    return pa.table({"place": np.unique(places).astype(np.int64)})


def candidate_bits(texts: DataFrame) -> np.ndarray:
    """Bit table of the phrases frequent in at least one shard: 16 MB, however large the table is."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    mined = texts.mapInArrow(_mine(1 + size // (SHARDS * RANGE_BYTES)), "shard int, range int, hashes binary")
    places = mined.groupBy("shard", "range").applyInArrow(_frequent_places, "place long")
    number = F.col("place") + 1  # Spark's bitmaps count from 1
    with arrow_rows(texts.sparkSession, ROWS_PER_BATCH):
        parts = places.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts:
        bits[(row.part - 1) * len(row.bits):row.part * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def _count(candidates):
    """Candidates of each slice of text with their counts, and per language the number of all words, as phrase ''."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = candidates.value
        for data, offsets, languages in _pieces(batches):
            phrases = _Phrases(data, offsets, languages)
            sizes = phrases.ends - phrases.starts + 1
            spaced = np.append(data, np.uint8(0x20))[ragged_take(phrases.starts, sizes)]
            word_ends = np.cumsum(sizes)
            spaced[word_ends - 1] = 0x20  # all words with one blank after each, so every phrase is one span
            totals = np.bincount(phrases.text, minlength=len(languages))
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages, pa.string()), pa.array([""] * len(languages)), pa.array(totals)], names=["lang", "phrase", "n"])
            for k, (first, hashes) in enumerate(phrases.by_length):
                place = hashes >> np.uint64(64 - FILTER_BITS)
                kept = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                _, example, counts = np.unique(hashes[kept], return_index=True, return_counts=True)
                first = first[kept[example]]
                starts, ends = word_ends[first] - sizes[first], word_ends[first + k] - 1
                edges = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
                text = pa.StringArray.from_buffers(len(first), pa.py_buffer(edges),
                                                   pa.py_buffer(spaced[ragged_take(starts, ends - starts)]))
                names = pa.DictionaryArray.from_arrays(pa.array(phrases.text[first]), pa.array(languages, pa.string()))
                yield pa.RecordBatch.from_arrays([names.cast(pa.string()), text, pa.array(counts)], names=["lang", "phrase", "n"])

    return run


def frequent_phrases(texts: DataFrame) -> DataFrame:
    """Exact counts of all words and phrases with at least ``MIN_COUNT`` occurrences, by language.

    ``texts`` has the columns lang and text; a null language counts as ``und`` and a null
    text as an empty one.  The row with an empty phrase counts all words of the language.
    """
    spark = texts.sparkSession
    bound_arrow_batches(spark)
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    candidates = spark.sparkContext.broadcast(candidate_bits(texts))
    counted = texts.mapInArrow(_count(candidates), "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= MIN_COUNT) | (F.col("phrase") == ""))


def score_collocations(counts: DataFrame) -> DataFrame:
    """Candidates with the count and score of their weakest cut, without those that mostly occur inside a longer one.

    ``counts`` is the written result of ``frequent_phrases``.  A cut scores
    floor(2000000 * a / (l + r)), where a counts the phrase and l and r its two parts; the
    lowest score counts, at equal scores that of the shortest first part.
    """
    words = F.split("phrase", " ")
    phrases = counts.where(F.instr("phrase", " ") > 0).withColumnRenamed("n", "a")

    def part(start, size) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    cuts = phrases.withColumn("words", words).select(
        "lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"),
                       part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("cast(2000000 as decimal(38, 0)) * a div (l + r)")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.withColumn("words", words).where(F.size("words") > 2).select(
        "lang", "words", F.col("a").alias("longer"), F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    covered = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("longer").alias("longer"))
    kept = weakest.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(38,0)") * 100 < F.col("a").cast("decimal(38,0)") * 80))
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    return kept.join(F.broadcast(totals), "lang").select(
        "lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def best_collocations(scored: DataFrame, limit: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The first phrases of every language by score, count and text, ranked from 1.

    Each language is first ranked in parts, so a language with most of the phrases isn't ranked by one task.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    ahead = scored.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= limit)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language in ``documents``, mined from all texts."""
    folder = new_run_dir(spark, "phrase_counts")
    frequent_phrases(read_table(spark, tables_dir, "documents").select("lang", "text")).write.parquet(folder)
    return best_collocations(score_collocations(spark.read.parquet(folder)))
