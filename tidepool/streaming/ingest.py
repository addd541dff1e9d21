"""A standing load (a "pipe"): each file arriving in a stage loads once.

The pipe reads a stream of stage rows, one per delivery: a stage table that
grows, or a folder watched by ``folder_arrivals``.  The checkpoint keeps its
place in the stream, so a restart goes on with what arrived since.  Each
micro-batch runs the same ``copy_into`` as a manual load, with the pipe's
name on its ledger rows.  A file is known by its name: of several deliveries
the first counts, and names already in the ledger are skipped, so later
deliveries and replayed batches add nothing.  Empty files get a ledger row too.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.loading import LoadTarget, copy_into
from tidepool.session import bounded_broadcast
from tidepool.sources.stage import file_versions, stage_rows

MAX_BROADCAST_FILES = 100_000


def folder_arrivals(spark: SparkSession, stage_dir: str, file_format: str, glob: str = "*",
                    max_files_per_batch: int | None = None) -> DataFrame:
    """Files matching ``glob`` under ``stage_dir`` as a stream of stage rows; Spark's text source leaves out empty files."""
    # Seen paths are never purged by age, so a name loads once however late it is redelivered.
    reader = (spark.readStream.option("recursiveFileLookup", "true")
              .option("pathGlobFilter", glob).option("maxFileAge", "36500d"))
    if max_files_per_batch:
        # A backlog is worked off in batches of bounded size, oldest files first.
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return stage_rows(reader.text(stage_dir.rstrip("/"), wholetext=True), stage_dir, file_format)


class StagedFileIngest:
    """Load the files of ``arrivals``, a stream of stage rows, into ``target`` as they come."""

    def __init__(self, arrivals: DataFrame, target: LoadTarget, parse: Callable[[DataFrame], DataFrame],
                 checkpoint_dir: str, work_dir: str, pipe_name: str, on_error: str = "skip_file",
                 lineage: tuple[str, ...] = ("file_name", "file_modified", "line_number")):
        self.arrivals = arrivals
        self.target = target
        self.parse = parse
        self.checkpoint_dir = checkpoint_dir
        self.work_dir = work_dir
        self.pipe_name = pipe_name
        self.on_error = on_error
        self.lineage = lineage

    def _load_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Chosen from names and times alone; the contents stay where they are.
        first = batch.groupBy("file_name").agg(F.min("last_modified").alias("last_modified"))
        files = batch.join(bounded_broadcast(first, MAX_BROADCAST_FILES), ["file_name", "last_modified"], "left_semi")
        copy_into(self.target, file_versions(files), self.parse, os.path.join(self.work_dir, f"batch={batch_id}"),
                  on_error=self.on_error, pipe_name=self.pipe_name, lineage=self.lineage, identity=("file_name",))

    def start(self, interval: str | None = None, available_now: bool = False) -> StreamingQuery:
        writer = (self.arrivals.writeStream.foreachBatch(self._load_batch)
                  .option("checkpointLocation", self.checkpoint_dir))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
        return writer.start()

    def run_available(self) -> None:
        """Process every file that has arrived, then stop (a catch-up refresh)."""
        self.start(available_now=True).awaitTermination()


def ingest_status(stage: DataFrame, ledger: DataFrame, pipe_name: str) -> DataFrame:
    """Per staged file name: LOADED, LOAD_FAILED (skipped for errors) or PENDING."""
    names = stage.select("file_name").distinct()
    processed = (ledger.filter(F.col("pipe_name") == pipe_name)
                 .groupBy("file_name")
                 .agg(F.min_by(F.struct("status", "error_count", "first_error_line"), F.col("file_modified"))
                      .alias("first")))
    joined = names.join(processed, "file_name", "left")
    status = F.coalesce(F.when(F.col("first.status") == "LOADED", "LOADED"),
                        F.when(F.col("first").isNotNull(), "LOAD_FAILED"), F.lit("PENDING"))
    return joined.select("file_name", status.alias("status"), F.col("first.error_count").alias("error_count"),
                         F.col("first.first_error_line").alias("first_error_line"),
                         F.lit(pipe_name).alias("pipe_name"))
