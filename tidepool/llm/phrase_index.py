"""A distributed positional inverted index over texts, and benchmark decontamination with it.

The index is partitioned by document: each row covers a block of whole texts and
holds, for every term of the block, the ascending positions at which it stands.
Blocks are written once and searched in parallel, so neither the build nor a search
shuffles postings, and a frequent term is spread over all blocks.

A phrase is looked up from its rarest term in the block: that term's postings,
shifted to where the phrase would start, are intersected with the postings of
the other terms, each shifted by its own offset.  Phrases with a term that the
block lacks cost nothing more.  ``within`` adds a proximity search, which also finds
passages with words inserted or moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.textbatches import arrow_rows, bound_arrow_batches, ragged_take, spans, text_bytes, text_slices
from tidepool.llm.words import plain_words
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

WINDOW_WORDS = 13
QUERY_WORDS = 2_000_000  # in one search; more items are searched in several passes
BLOCKS_PER_BATCH = 4
_INDEX = "block string, texts array<struct<key: bigint, words: bigint>>, edges binary, terms binary, starts binary, positions binary"


def _one_list(keys: pa.Array, words: np.ndarray) -> pa.Array:
    """The block's texts as a single list value."""
    texts = pa.StructArray.from_arrays([keys, pa.array(words, pa.int64())], names=["key", "words"])
    return pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)


def build_index(texts: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the positional index of all texts under ``folder`` and return it.

    Terms are runs of a-z, 0-9 and non-ASCII characters, with A-Z lower-cased.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for n, (batch, data, offsets) in enumerate(text_slices(batches, "text")):
            words, edges = plain_words(data, offsets)
            order = np.argsort(words, kind="stable")
            ordered = words[order]
            first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(words) else np.zeros(0, np.int64)
            arrays = (edges.astype("<i4"), ordered[first], np.r_[first, len(words)].astype("<i4"), order.astype("<i4"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{task}-{n}"]), _one_list(batch.column(0), np.diff(edges)),
                 *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
                names=["block", "texts", "edges", "terms", "starts", "positions"])

    bound_arrow_batches(texts.sparkSession)
    rows = texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows.mapInArrow(build, _INDEX).write.parquet(folder)
    return texts.sparkSession.read.parquet(folder)


@dataclass
class Phrases:
    """Runs of ``width`` consecutive words of every item; an item with fewer words is one phrase."""

    words: np.ndarray
    first: np.ndarray
    size: np.ndarray
    item: np.ndarray

    @classmethod
    def of(cls, texts: list[str], width: int) -> Phrases:
        words, edges = plain_words(*text_bytes(pa.array(texts, pa.string())))
        counts = np.diff(edges)
        phrases = np.where(counts > width, counts - width + 1, np.minimum(counts, 1))
        return cls(words, ragged_take(edges[:-1], phrases), np.repeat(np.minimum(counts, width), phrases),
                   np.repeat(np.arange(len(texts)), phrases))


def find_phrases(phrases: Phrases, edges: np.ndarray, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray,
                 within: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences in one block: which phrase, the position of its first word, and the one after its last.

    With ``within``, a phrase occurs in every stretch of at most that many words of a
    text that holds all its words, in any order, and starts with one of them; the
    stretch ends as soon as all were there.  A word that the phrase repeats need
    stand there only once.
    """
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(phrases.first):
        return none, none, none
    term = np.minimum(np.searchsorted(terms, phrases.words), len(terms) - 1)
    counts = np.where(terms[term] == phrases.words, np.diff(starts)[term], 0).astype(np.int64)
    width = int(phrases.size.max())
    known = np.cumsum(np.r_[0, counts == 0])
    there = np.flatnonzero(known[phrases.first + phrases.size] == known[phrases.first])
    if not len(there):
        return none, none, none
    columns = np.arange(width)
    places = np.minimum(phrases.first[there, None] + columns, len(phrases.words) - 1)
    inside = columns < phrases.size[there, None]
    frequency = np.where(inside, counts[places], np.iinfo(np.int64).max)
    order = frequency.argsort(1, kind="stable")
    rarest = order[:, 0]
    seed = term[places[np.arange(len(there)), rarest]]
    phrase = np.repeat(np.arange(len(there)), np.diff(starts)[seed])
    at = positions[ragged_take(starts[seed].astype(np.int64), np.diff(starts)[seed])].astype(np.int64)
    at -= rarest[phrase] if within is None else 0
    total = int(edges[-1]) + 1
    postings = np.repeat(np.arange(len(terms)), np.diff(starts)) * total + positions
    text = np.searchsorted(edges, at, "right") - 1
    low, high = edges[np.maximum(text, 0)], edges[np.minimum(text + 1, len(edges) - 1)]
    keep = (at >= 0) & ((at + phrases.size[there][phrase] <= high) if within is None else True)
    phrase, at, low, high = phrase[keep], at[keep], low[keep], high[keep]
    for k in range(1, width):  # from the rarest to the most frequent term
        column = order[phrase, k]
        wanted = term[places[phrase, column]] * total
        from_, to = (at + column, at + column) if within is None else (
            np.maximum(at - within + 1, low), np.minimum(at + within, high) - 1)
        found = np.searchsorted(postings, wanted + to, "right") > np.searchsorted(postings, wanted + from_)
        keep = found | ~inside[phrase, column]
        phrase, at, low, high = phrase[keep], at[keep], low[keep], high[keep]
    if within is None:
        return there[phrase], at, at + phrases.size[there[phrase]]
    # All words are near this rarest one; a stretch may start at any word up to it.
    start = np.maximum(at - within + 1, low)
    phrase, start = np.divmod(np.unique(np.repeat(phrase, at - start + 1) * total + ragged_take(start, at - start + 1)), total)
    first, last = np.full(len(start), total), np.zeros(len(start), np.int64)
    padded = np.append(postings, len(terms) * total)
    for k in range(width):
        used = inside[phrase, k]
        wanted = term[places[phrase, k]] * total
        following = padded[np.searchsorted(postings, wanted + start)] - wanted
        first, last = np.where(used, np.minimum(first, following), first), np.where(used, np.maximum(last, following), last)
    end = np.minimum(start + within, edges[np.searchsorted(edges, start, "right")])
    keep = (first == start) & (last < end)
    return there[phrase[keep]], start[keep], last[keep] + 1


def joined_ranges(item: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of positions, by item and start, with those of one item that overlap made one."""
    if not len(item):
        return item, start, end
    order = np.lexsort((start, item))
    item, start, end = item[order], start[order], end[order]
    offset = item * (end.max() + 1)
    reach = np.maximum.accumulate(offset + end)
    first = np.flatnonzero(np.r_[True, (offset + start)[1:] >= reach[:-1]])
    return item[first], start[first], np.maximum.reduceat(end, first)


def search(index: DataFrame, items: DataFrame, folder: str, width: int = WINDOW_WORDS, key: str = "item_id",
           text: str = "text", within: int | None = None) -> DataFrame:
    """Write and return the hits of every indexed text that shares ``width`` consecutive words with an item.

    Rows: block, place (of the text in its block), items (keys of the items found),
    hits (covered word ranges, from and to) and near.  With ``within``, near lists where
    such words of an item stand in any order among at most that many words (item, from
    and to); else it is empty.  Items are searched in passes of a
    bounded number of words, each sent whole to all blocks.  Items without a key or
    words are never found.
    """
    spark = index.sparkSession
    items = items.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + characters // (2 * QUERY_WORDS)

    def hits(number: int) -> DataFrame:
        rows = items.where(F.expr(f"pmod(xxhash64(key), {passes}) = {number}")).collect()
        sent = spark.sparkContext.broadcast(
            (np.array([r.key for r in rows], np.int64), Phrases.of([r.text for r in rows], width)))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, phrases = sent.value
            for batch in batches:
                for row in range(batch.num_rows):
                    edges, terms, starts, positions = (
                        np.frombuffer(batch.column(2 + k)[row].as_buffer() or b"", kind)
                        for k, kind in enumerate(("<i4", "<u8", "<i4", "<i4")))
                    phrase, at, end = find_phrases(phrases, edges, terms, starts, positions)
                    near, near_from, near_to = np.zeros((3, 0), np.int64)
                    if within is not None:
                        near, near_from, near_to = find_phrases(phrases, edges, terms, starts, positions, within)
                        near, near_from, near_to = joined_ranges(phrases.item[near], near_from, near_to)
                    if not len(phrase) and not len(near):
                        continue
                    step = np.zeros(edges[-1] + 1, np.int64)
                    np.add.at(step, at, 1)
                    np.add.at(step, end, -1)
                    from_, to, of_text = spans(np.cumsum(step)[:-1] > 0, edges)
                    place = np.searchsorted(edges, at, "right") - 1
                    pairs = np.unique(np.stack([place, phrases.item[phrase]]), axis=1)
                    near_place = np.searchsorted(edges, near_from, "right") - 1
                    found = np.unique(np.r_[place, near_place])
                    yield pa.RecordBatch.from_pylist([{
                        "block": batch.column(0)[row].as_py(), "place": int(p),
                        "items": np.unique(keys[pairs[1, pairs[0] == p]]).tolist(),
                        "hits": [{"from": int(a - edges[p]), "to": int(b - edges[p])} for a, b in
                                 zip(from_[of_text[p]:of_text[p + 1]], to[of_text[p]:of_text[p + 1]])],
                        "near": [{"item": int(keys[near[i]]), "from": int(near_from[i] - edges[p]),
                                  "to": int(near_to[i] - edges[p])} for i in np.flatnonzero(near_place == p)],
                    } for p in found], schema=_HITS)

        return index.mapInArrow(find, "block string, place int, items array<bigint>, hits array<struct<from: int, to: int>>, "
                                      "near array<struct<item: bigint, from: int, to: int>>")

    with arrow_rows(spark, BLOCKS_PER_BATCH):
        reduce(DataFrame.union, map(hits, range(passes))).write.parquet(folder)
    return spark.read.parquet(folder)


_HITS = pa.schema([("block", pa.string()), ("place", pa.int32()), ("items", pa.list_(pa.int64())),
                   ("hits", pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))),
                   ("near", pa.list_(pa.struct([("item", pa.int64()), ("from", pa.int32()), ("to", pa.int32())])))])


def benchmark_overlap(texts: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                      within: int | None = None) -> DataFrame:
    """How much of every text is taken from benchmark items.

    Per input row: key, n_words, n_hit (words inside a run of 13 words that an item
    also has; a shorter item counts whole), items (keys of those items, sorted) and
    contaminated (a twentieth of the words or more are hit).  A null text has no
    words; rows with equal keys are judged separately.

    ``within`` adds near: where 13 consecutive words of an item stand in any order among
    at most that many words (item, from and to, sorted).  It has no say in contaminated.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "phrase_index")
    index = build_index(texts, f"{folder}/index", key, text)
    lists = ["items", "hits"] if within is None else ["items", "hits", "near"]
    found = search(index, items, f"{folder}/hits", within=within).groupBy("block", "place").agg(
        *(F.flatten(F.collect_list(c)).alias(c) for c in lists))
    rows = index.select("block", F.posexplode("texts").alias("place", "text"))
    covered = F.expr("""aggregate(array_sort(hits), struct(0L as words, 0 as reach),
        (s, h) -> struct(s.words + greatest(0, h.to - greatest(h.from, s.reach)) as words,
                         greatest(s.reach, h.to) as reach), s -> s.words)""")
    return rows.join(found, ["block", "place"], "left").select(
        F.col("text.key").alias(key), F.col("text.words").alias("n_words"), F.coalesce(covered, F.lit(0)).alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct("items")), F.expr("array()")).alias("items"),
        *(F.coalesce(F.array_sort(c), F.expr("array()")).alias(c) for c in lists[2:])).withColumn(
        "contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))



def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark overlap of all documents, with the found items as a count and a digest."""
    overlap = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return overlap.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated")
