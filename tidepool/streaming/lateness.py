"""Flag rows that arrive long after their change, each row once however often it is sent."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.streaming.state import start_with_disk_state


class LateRowLog:
    """A table of all rows of ``stream``, with ``is_late`` where ``loaded`` is over ``allowed`` after ``changed``.

    Rows equal in ``keys`` are one row, however far apart the repeats arrive, so the keys
    seen are kept for good, on disk.  The sink commits its files with the checkpoint's
    progress: a restart neither loses nor repeats rows.
    """

    def __init__(self, spark: SparkSession, stream: DataFrame, keys: Sequence[str], changed: str, loaded: str,
                 target_dir: str, checkpoint_dir: str, allowed: dt.timedelta = dt.timedelta(hours=24)):
        self.spark, self.target_dir, self.checkpoint_dir = spark, target_dir, checkpoint_dir
        late = F.col(loaded) > F.col(changed) + F.lit(allowed)
        self.flagged = stream.dropDuplicates(list(keys)).withColumn("is_late", F.coalesce(late, F.lit(False)))

    def start(self, interval: str = "1 minute", available_now: bool = False) -> StreamingQuery:
        writer = self.flagged.writeStream.format("parquet").outputMode("append").option(
            "path", self.target_dir).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return start_with_disk_state(self.spark, writer)

    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.flagged.schema).parquet(self.target_dir)
