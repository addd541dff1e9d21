"""Near duplicates by HyperMinHash sketches, confirmed on full shingle sets.

Each text becomes the set of its five-word shingles.  One 64-bit hash per shingle
deals the set into registers; a register keeps only the leading-zero count and a
few mantissa bits of its smallest hash, one byte in all.  Bands of registers name
the buckets in which similar texts meet.

Texts with equal sets form one class first, so copies cost nothing later.  Inside a
bucket no all-pairs list is made: every class is compared with the most central class
it meets, the one with the most company over all its buckets.  This settles most
groups at once, as edited copies resemble their original more than each other.  Only
classes of one bucket that are still in different groups are then compared, and of
those only pairs whose rarest common shingle leaves room for enough others.  Before
two texts are fetched, their similarity is estimated from the registers, corrected
for registers that agree by chance; every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.textbatches import bound_arrow_batches, mix, text_bytes, text_slices
from tidepool.llm.words import spaced_words, windows
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 64, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 4


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, _, edges = windows(*spaced_words(data, offsets), width)
    for start, end in zip(edges[:-1], edges[1:]):
        yield np.unique(hashes[start:end])


@cache
def _probes() -> tuple[np.ndarray, np.ndarray]:
    """For each register, in which order it looks for a filled one to borrow from, and each one's place in it."""
    order = np.random.default_rng(11).random((REGISTERS, REGISTERS)).argsort(1)
    return order, order.argsort(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of one sorted, non-empty set: a byte of leading zeros and mantissa per register."""
    size, low = np.uint64(REGISTERS), np.uint64(0xFFFFFFFF)
    place = ((shingles >> np.uint64(32)) * size + ((shingles & low) * size >> np.uint64(32))) >> np.uint64(32)
    first = np.r_[0, np.flatnonzero(np.diff(place)) + 1]  # hashes ascend, so a register's first is its smallest
    fraction, exponent = np.frexp((shingles[first] * size).astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 15)
    mantissa = np.minimum((fraction - 0.5) * (2 << MANTISSA_BITS), (1 << MANTISSA_BITS) - 1).clip(0)
    filled = place[first].astype(np.int64)
    out = np.zeros(REGISTERS, np.uint8)
    out[filled] = zeros << MANTISSA_BITS | mantissa.astype(np.int64)
    if len(filled) < REGISTERS:  # an empty register borrows from a filled one, each by its own order
        order, rank = _probes()
        has = np.zeros(REGISTERS, bool)
        has[filled] = True
        empty = np.flatnonzero(~has)
        if len(filled) < 24:
            out[empty] = out[filled[rank[empty][:, filled].argmin(1)]]
        else:
            source = np.zeros(REGISTERS, np.int64)
            k = 0
            while len(empty):
                found = order[empty, k]
                hit = has[found]
                source[empty[hit]] = found[hit]
                empty = empty[~hit]
                k += 1
            out[~has] = out[source[~has]]
    return out


def chance_agreement(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Probability that a register of two unrelated sets holds the same value, by their sizes."""
    zeros = np.arange(16)[:, None]
    steps = np.arange((1 << MANTISSA_BITS) + 1)
    edges = 2.0 ** -(zeros + 1) * (1 + steps / (1 << MANTISSA_BITS))

    def distribution(n: np.ndarray) -> np.ndarray:
        above = (1 - edges) ** np.maximum(n / REGISTERS, 1)[:, None, None]
        return above[..., :-1] - above[..., 1:]

    return (distribution(n_a) * distribution(n_b)).sum((1, 2))


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard estimates from rows of registers, without the agreement that chance explains."""
    chance = chance_agreement(n_a, n_b)
    return ((a == b).mean(1) - chance) / (1 - chance)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        sizes, keys, sketches = [], [], []
        for shingles in shingle_sets(data, offsets):
            sizes.append(len(shingles))
            again = mix(shingles + np.uint64(1))
            keys.append(np.array([shingles.sum(), again.sum()], np.uint64).tobytes())
            sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys), pa.array(sketches, pa.binary())],
            names=["key", "hash", "n", "same", "sketch"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and distinct shingle."""
    for batch, data, offsets in text_slices(batches):
        sets = list(shingle_sets(data, offsets))
        ids = np.repeat(batch.column(0).to_numpy(), [len(s) for s in sets])
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))],
                                         names=["id", "shingle"])


def _plausible(percent: int):
    """Keeps pairs whose estimate could still belong to a similarity of ``percent``, six deviations wide."""
    level = percent / 100

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (text_bytes(batch.column(k))[0].reshape(-1, REGISTERS) for k in (4, 5))
                n_a, n_b = (batch.column(k).to_numpy() for k in (2, 3))
                spread = np.sqrt(level * (1 - level) / np.minimum(np.minimum(n_a, n_b), REGISTERS))
                near = estimated_similarity(a, b, n_a, n_b) >= level - 6 * spread
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return keep


def _confirm(percent: int):
    """Keeps pairs whose full shingle sets are similar enough."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text_a"):
            linked = []
            for one, other in zip(shingle_sets(data, offsets),
                                  shingle_sets(*text_bytes(batch.column(batch.schema.get_field_index("text_b"))))):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return keep


def _listed_shingles(shingles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which sets of different groups may find each other, with how many of its set are left from there.

    ``shingles`` holds (id, shingle), ``sets`` (id, n, part).  All sets list their shingles in
    one order: those found in a single group first, then from rare to frequent.  ``main`` is the
    largest group at a shingle.
    """
    spread = shingles.join(sets, "id").groupBy("shingle", "part").agg(F.count("*").alias("sets")).groupBy("shingle").agg(
        F.sum("sets").alias("holders"), F.count("*").alias("parts"),
        F.max(F.struct("sets", "part"))["part"].alias("main")).where("parts > 1").drop("parts")
    from_frequent = Window.partitionBy("id").orderBy(F.desc("holders"), F.desc("shingle"))
    return shingles.join(spread, "shingle").withColumn("rest", F.row_number().over(from_frequent)).join(sets, "id").where(
        f"100 * rest >= {percent} * n").select("shingle", "main", "id", "n", "part", "rest")


def _pairs_across_groups(listed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different groups that may be similar enough, by their rarest common shingle.

    Two sets share nothing before the first common shingle, so its places in both lists bound
    their intersection.  The largest group at a shingle is never compared with itself.
    """
    others = listed.where("part <> main").drop("main").toDF("shingle", "a", "n_a", "part_a", "rest_a")
    return others.join(listed.toDF("shingle", "main", "b", "n_b", "part_b", "rest_b"), "shingle").where(
        f"""part_a <> part_b and (part_b = main or a > b)
        and {100 + percent} * least(rest_a, rest_b) >= {percent} * (n_a + n_b)""").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(texts: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose shingle sets share at least ``percent`` % of their union, directly or through others.

    A-Z count as a-z; words are what stands between white space.  A text of fewer
    than five words, but not none, is one shingle.  Null and empty texts are
    linked with nothing.  Returns a row per input row: key, n_shingles,
    component_id (smallest linked key) and kept (true for one row with that key, also
    where rows repeat it).  Different texts with the same key are compared each on
    its own.  A row without a key is linked with nothing: its component_id is null and
    it is kept.
    """
    spark = texts.sparkSession
    bound_arrow_batches(spark)
    folder = new_run_dir(spark, "near_duplicates")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Keys may repeat, so rows get a number of their own; key and hash find a row's text again.
    texts = texts.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    sketches = saved(texts.mapInArrow(_sketch, "key long, hash long, n long, same binary, sketch binary").withColumn(
        "id", F.monotonically_increasing_id()), "sketches")
    classes = saved(sketches.where("n > 0 and key is not null").groupBy("same").agg(
        F.min(F.struct("key", "id", "hash")).alias("first"), F.any_value("n").alias("n"),
        F.any_value("sketch").alias("sketch")).withColumn("id", F.col("first.id")), "classes")

    band = f"transform(sequence(0, {BANDS - 1}), k -> xxhash64(k, substring(sketch, k * {ROWS} + 1, {ROWS})))"
    buckets = classes.select("id", "n", F.explode(F.expr(band)).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(buckets.join(shared, "bucket"), "members")
    met = classes.join(members.select("id").distinct(), "id").select("id", "first.key", "first.hash")
    sources = saved(texts.join(met, ["key", "hash"]).groupBy("id").agg(F.max("text").alias("text")), "texts")
    sketch_of = classes.select("id", "n", "sketch")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        with_sketch = pairs.join(sketch_of.toDF("a", "n_a", "sketch_a"), "a").join(
            sketch_of.toDF("b", "n_b", "sketch_b"), "b").select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
        near = saved(with_sketch.mapInArrow(_plausible(percent), "a long, b long"), f"{name}_plausible")
        with_text = near.join(sources.toDF("a", "text_a"), "a").join(sources.toDF("b", "text_b"), "b")
        return saved(with_text.mapInArrow(_confirm(percent), "a long, b long"), name)

    def alike(a: str, b: str):
        return F.expr(f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})")

    company = members.groupBy("id").agg(F.sum("size").alias("company"))
    central = members.join(company, "id").groupBy("bucket").agg(
        F.max(F.struct("company", (-F.col("id")).alias("order"), "id", "n")).alias("centre"))
    first = members.join(central, "bucket").where(F.col("id") != F.col("centre.id")).where(alike("n", "centre.n")).groupBy(
        F.col("id").alias("a")).agg(F.max("centre").alias("centre")).select("a", F.col("centre.id").alias("b"))
    links = confirmed(first, "first_links")
    groups = connected_components(links, f"{folder}/first")

    grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", "n", F.coalesce("component", "id").alias("part"))
    mixed = grouped.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    unsettled = saved(grouped.join(mixed.select("bucket"), "bucket").select("id", "n", "part").distinct(), "unsettled")
    shingles = sources.join(unsettled.select("id"), "id").mapInArrow(_shingles, "id long, shingle long")
    listed = saved(_listed_shingles(shingles, unsettled, percent), "listed")
    more = confirmed(_pairs_across_groups(listed, percent), "more_links")
    components = connected_components(links.union(more), f"{folder}/all").withColumnRenamed("node", "id")

    first_of = classes.select("id", "first").join(components, "id").groupBy("component").agg(F.min("first").alias("lead"))
    leads = saved(components.join(first_of, "component").select("id", "lead"), "leads")
    by_class = classes.select("same", "id", "first").join(leads, "id", "left").select(
        "same", F.coalesce("lead", "first").alias("lead"))
    return sketches.join(by_class, "same", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("key").isNotNull(), F.coalesce("lead.key", "key")).alias("component_id"),
        (F.col("key").isNull() | F.col("lead").isNull() | (F.col("id") == F.col("lead.id"))).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
