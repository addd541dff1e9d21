"""Mix text sources to target weights, in shards that each hold a random share of every source.

The documents of a source are dealt by hash into blocks of about ``BLOCK_WORDS`` words.  A
source takes part with a quota of blocks: as many full passes over its blocks as fit its
target, and in a last pass the blocks up to the target, the final one cut between documents.

A splitting tree shares the quotas out.  Each node divides its shards in two halves and draws
the blocks of the left half from the multivariate hypergeometric distribution, so the shards
are composed as if all blocks had been shuffled together, and every quota is used up exactly.
Node draws are seeded by their place, so each task walks only to its own shards.  Every pass
goes through the blocks of a source in its own permuted order; a shard takes the next ones in
line, which no other shard takes, and orders their documents by a hash of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

BLOCK_WORDS = 1 << 15
SHARD_BLOCKS = 128
MAX_REPEATS = 3
POSITIONS_PER_SUM = 1024
BALANCED = 100


def source_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
                   max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Words to take from each source: all words shared out by weight, none more than ``max_repeats`` times its size.

    What a full source leaves is shared among the others by weight.
    """
    targets, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] >= max_repeats * sizes[s] * total}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_sources}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(max_repeats * sizes[s] for s in full)
        open_sources -= full
    return targets


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, number of words and a hash that places the document; a null text has no words."""
    return docs.select("doc_id", "source", F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"), F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))


def closest_subset(sizes: list[int], room: float) -> list[bool]:
    """Which documents to take so that their words come close to ``room``.

    Documents are taken in the given order while they fit; the last ``BALANCED`` of them
    are chosen together, by the sums that they can reach.
    """
    taken = []
    for size in sizes[:-BALANCED]:
        taken.append(size <= room)
        room -= size if taken[-1] else 0
    unit = 1 + int(room) // 50_000  # bounds the sums' length where a very long document is among them
    last, goal = [size // unit for size in sizes[-BALANCED:]], round(room / unit)
    reached = [1]  # bit n: some subset of the documents so far has n units
    for size in last:
        more = reached[-1] << size if size <= 2 * goal else 0
        reached.append((reached[-1] | more) & ((2 << 2 * goal) - 1))
    total = min((n for n, bit in enumerate(bin(reached[-1])[:1:-1]) if bit == "1"), key=lambda n: abs(n - goal))
    chosen = []
    for size, before in zip(reversed(last), reversed(reached[:-1])):
        chosen.append(not before >> total & 1)
        total -= size if chosen[-1] else 0
    return taken + chosen[::-1]


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """The documents of a source's last block that fill its target."""
    rows = rows.sort_values(["key", "doc_id"])
    taken = closest_subset(rows["size"].tolist(), rows["room"].iloc[0])
    return rows.loc[taken, ["number", "doc_id", "key"]].drop_duplicates()


def _shard_quotas(quotas: list[int], shards: int, seed: int):
    """Walk the splitting tree to the shards of each task: which blocks in line of each source a shard takes."""
    total = sum(quotas)

    def split(low: int, high: int, counts: np.ndarray) -> np.ndarray:
        middle = (low + high) // 2
        drawn = total * middle // shards - total * low // shards
        random = np.random.default_rng([seed, low, high])
        return random.multivariate_hypergeometric(counts, drawn, method="marginals")

    def leaves(low: int, high: int, counts: np.ndarray, start: np.ndarray, wanted: np.ndarray) -> Iterator[pd.DataFrame]:
        if not len(wanted):
            return
        if high - low == 1:
            yield pd.DataFrame({"number": range(len(counts)), "shard": low, "start": start, "blocks": counts})
            return
        left, middle = split(low, high, counts), (low + high) // 2
        yield from leaves(low, middle, left, start, wanted[wanted < middle])
        yield from leaves(middle, high, counts - left, start + left, wanted[wanted >= middle])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from leaves(0, shards, np.array(quotas), np.zeros(len(quotas), np.int64), batch["id"].to_numpy())

    return run


def _position(turn: Column) -> Column:
    """Place of a block in the permuted order of one pass."""
    return F.pmod(F.col("block") * turn["step"] + turn["offset"], F.col("n_blocks"))


def place_documents(measured: DataFrame, weights: Mapping[str | None, float], folder: str, seed: int = 0,
                    block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """Where the mix takes each document: ``places`` lists a shard and a sort key for every copy.

    ``measured`` is a written result of ``measure_documents``; source_size and target are
    added too.  ``weights`` names every source, so one row per source passes through the
    driver.  Documents without words have no places.  Rows with equal id and text share
    their places.  Blocks are written under ``folder``.
    """
    spark = measured.sparkSession
    sizes = {r.source: r.words for r in measured.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets, sources = source_targets(sizes, weights), []
    for number, (source, words) in enumerate(sorted(sizes.items(), key=lambda s: (s[0] is None, s[0]))):
        n_blocks, passes = max(1, -(-words // block_words)), int(targets[source] // words) if words else 0
        random, turns = np.random.default_rng([seed, number]), []
        for _ in range(passes + 1):
            step = int(random.integers(1, n_blocks + 1))
            while math.gcd(step, n_blocks) > 1:
                step = int(random.integers(1, n_blocks + 1))
            turns.append((step, int(random.integers(n_blocks))))
        sources.append((number, source, words, targets[source], n_blocks, passes, targets[source] - passes * words, turns))
    schema = ("number int, source string, source_size long, target double, n_blocks long, passes int, rest double, "
              "turns array<struct<step: long, offset: long>>")
    recipe = F.broadcast(spark.createDataFrame(sources, schema))
    dealt = measured.join(recipe.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop(
        "_source").withColumn("block", F.pmod("key", "n_blocks"))
    dealt.groupBy("number", "block").agg(F.sum("size").alias("words")).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks").join(recipe, "number")

    cuts = {r.number: r.cut for r in _last_blocks(blocks).collect()}  # one row per source
    quotas = [s[5] * s[4] + (cuts[s[0]].position + 1 if s[0] in cuts else 0) for s in sources]
    ends = F.broadcast(spark.createDataFrame(
        [(s[0], quota, cuts[s[0]].block if s[0] in cuts else None, cuts[s[0]].room if s[0] in cuts else None)
         for s, quota in zip(sources, quotas)], "number int, quota long, last_block long, room double"))
    fitted = dealt.where("size > 0").join(ends, "number").where("block = last_block").select(
        "number", "doc_id", "key", "size", "room").groupBy("number").applyInPandas(_fit, "number int, doc_id long, key long")

    shards = max(1, -(-sum(quotas) // shard_blocks))
    shares = spark.range(shards).mapInPandas(_shard_quotas(quotas, shards, seed), "number int, shard long, start long, blocks long")
    in_line = shares.where("blocks > 0").select(
        "number", "shard", F.explode(F.sequence("start", F.col("start") + F.col("blocks") - 1)).alias("draw"))
    draws = blocks.join(ends, "number").select("number", "block", "quota", "last_block", F.explode(F.transform(
        "turns", lambda turn, i: i * F.col("n_blocks") + _position(turn))).alias("draw"), "passes", "n_blocks")
    cut = (F.col("block") == F.col("last_block")) & (F.col("draw") >= F.col("passes") * F.col("n_blocks"))
    taken = draws.where("draw < quota").join(in_line, ["number", "draw"]).groupBy("number", "block").agg(
        F.collect_list(F.struct("shard", "draw", F.coalesce(cut, F.lit(False)).alias("cut"))).alias("draws"))

    placed = dealt.join(taken, ["number", "block"], "left").join(
        fitted.withColumnsRenamed({"number": "_number", "doc_id": "_doc_id", "key": "_key"}),
        (F.col("number") == F.col("_number")) & (F.col("key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
    whole = F.filter("draws", lambda d: (F.col("size") > 0) & (~d["cut"] | F.col("_key").isNotNull()))
    places = F.transform(whole, lambda d: F.struct(d["shard"].alias("shard"), F.xxhash64("key", d["draw"]).alias("order")))
    return placed.select("doc_id", "source", "key", "size", "source_size", "target", F.coalesce(
        places, F.array().cast("array<struct<shard: bigint, order: bigint>>")).alias("places"))


def _last_blocks(blocks: DataFrame) -> DataFrame:
    """For each source with a partial last pass, the block in which it reaches its target, and the words left for it.

    Words are summed within ranges of positions first, so that no task sums all blocks of a large source.
    """
    last = blocks.where("rest > 0").withColumn("position", _position(F.element_at("turns", -1)))
    last = last.withColumn("range", F.floor(F.col("position") / POSITIONS_PER_SUM))
    ranges = last.groupBy("number", "range").agg(F.sum("words").alias("in_range")).withColumn(
        "before", F.sum("in_range").over(Window.partitionBy("number").orderBy("range")) - F.col("in_range"))
    summed = last.join(ranges, ["number", "range"]).withColumn(
        "reached", F.col("before") + F.sum("words").over(Window.partitionBy("number", "range").orderBy("position")))
    return summed.where("reached >= rest").groupBy("number").agg(F.min(F.struct(
        "position", "block", (F.col("rest") - F.col("reached") + F.col("words")).alias("room"))).alias("cut"))


def write_shards(docs: DataFrame, placed: DataFrame, folder: str, seed: int = 0) -> DataFrame:
    """Write the mixed corpus, one folder per shard with its documents in shuffled order, and return it as written.

    ``docs`` and ``seed`` are those given to ``measure_documents``.
    """
    copies = placed.select("doc_id", "key", "places").distinct().select(
        F.col("doc_id").alias("_doc_id"), F.col("key").alias("_key"), F.explode("places").alias("_place"))
    mixed = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (
        F.xxhash64(F.lit(seed), "doc_id", "text") == F.col("_key"))).select(*docs.columns, "_place.shard", "_place.order")
    mixed.repartition("shard").sortWithinPartitions("shard", "order").drop("order").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, 1, ... in the order of their names."""
    folder = new_run_dir(spark, "mixture")
    measure_documents(read_table(spark, tables_dir, "documents")).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    names = sorted((r.source for r in measured.select("source").distinct().collect()), key=lambda s: (s is None, s))
    placed = place_documents(measured, {name: 1 + i % 3 for i, name in enumerate(names)}, folder)
    return placed.select("doc_id", "size", "source_size", "target", (F.size("places") * F.col("size")).alias("taken"))
