"""Keeping a keyed target in step with a change feed that arrives out of order.

Every micro-batch is reduced to the newest change per key (deletes
included, as markers) and written under ``batches/batch_id=<id>``; a replay
rewrites that same folder.  The target is the newest change per key across
the compacted base and later batches, omitted when it is a delete, so an
older change arriving late never overwrites a newer one and a deleted key
is not revived.  Every ``compact_every`` batches the batches are folded into
a new base, keeping reads proportional to the live keys.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.versions import latest_per_key


class ChangeFeedMerge:
    """Merge a streaming change feed into a keyed target, batch by batch."""

    def __init__(self, spark: SparkSession, source: DataFrame, key: str, payload: Sequence[str],
                 target_dir: str, checkpoint_dir: str, version_col: str = "_version", op_col: str = "_op",
                 compact_every: int = 20):
        self.spark = spark
        self.source = source
        self.key = key
        self.payload = list(payload)
        self.target_dir = target_dir
        self.checkpoint_dir = checkpoint_dir
        self.version_col = version_col
        self.op_col = op_col
        self.compact_every = compact_every

    @property
    def _columns(self) -> list[str]:
        return [self.key, *self.payload, self.op_col, self.version_col]

    def _merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch.select(*self._columns), [self.key], self.version_col)
        newest.write.mode("overwrite").parquet(os.path.join(self.target_dir, "batches", f"batch_id={batch_id}"))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def _changes(self) -> DataFrame:
        """The newest change per key, deletes included."""
        base_root = os.path.join(self.target_dir, "base")
        bases = self._read(base_root)
        batches = self._read(os.path.join(self.target_dir, "batches"))
        upto = -1
        parts = []
        if bases is not None:
            upto = bases.agg(F.max("through_batch")).first()[0]
            parts.append(bases.filter(F.col("through_batch") == upto).select(*self._columns))
        if batches is not None:
            parts.append(batches.filter(F.col("batch_id") > upto).select(*self._columns))
        if not parts:
            return self.spark.createDataFrame([], self.source.select(*self._columns).schema)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return latest_per_key(rows, [self.key], self.version_col)

    def compact(self, through_batch: int) -> None:
        """Fold the base and batches up to ``through_batch`` into a new base."""
        self._changes().write.mode("overwrite").parquet(
            os.path.join(self.target_dir, "base", f"through_batch={through_batch}"))

    def current(self) -> DataFrame:
        """The target: one row per live key with its payload and version."""
        live = self._changes().filter(F.col(self.op_col) != "D")
        return live.select(self.key, *self.payload, F.col(self.version_col).alias("version"))

    def start(self, interval: str | None = None, available_now: bool = False) -> StreamingQuery:
        writer = (self.source.writeStream.foreachBatch(self._merge_batch)
                  .option("checkpointLocation", self.checkpoint_dir))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
        return writer.start()
