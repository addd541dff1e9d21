"""Tables whose versions share data files, so that a merge rewrites only files with changed rows.

Each version is a manifest, a small Parquet table that names the data files it consists of.
A merge finds the files that hold updated or deleted rows, writes their other rows again
together with the new ones, and commits a manifest that keeps every other file.  The rows
are laid out by key, so changes to neighbouring keys touch few files.  Earlier versions stay readable.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.dml import MergeConflictError

ROWS_PER_FILE = 1_000_000


@dataclass
class MergeReport:
    """What one merge did: the new version, its row counts and the number of files rewritten."""

    version: int
    inserted: int
    updated: int
    deleted: int
    files_rewritten: int


class StoredTable:
    """A keyed table under ``path``, made with ``create``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], rows_per_file: int = ROWS_PER_FILE):
        self.spark, self.path, self.keys, self.rows_per_file = spark, path, list(keys), rows_per_file

    @classmethod
    def create(cls, rows: DataFrame, path: str, keys: Sequence[str], rows_per_file: int = ROWS_PER_FILE) -> StoredTable:
        """Write ``rows`` as version 1 of a new table."""
        table = cls(rows.sparkSession, path, keys, rows_per_file)
        table._commit(table._write(rows), 1)
        return table

    def version(self) -> int:
        """Number of the newest version."""
        manifests = self.spark.read.schema("file string").parquet(f"{self.path}/versions").inputFiles()
        return max(int(name.split("version=")[-1].split("/")[0]) for name in manifests)

    def files(self, version: int | None = None) -> list[str]:
        """The data files of a version, as paths within the table's folder."""
        manifest = self.spark.read.schema("file string").parquet(f"{self.path}/versions/version={version or self.version()}")
        return [row.file for row in manifest.collect()]

    def read(self, version: int | None = None) -> DataFrame:
        return self._read(self.files(version))

    def changes(self, version: int) -> DataFrame:
        """Key and action ('inserted', 'updated', 'deleted' or 'kept') of every source row merged into this version."""
        return self.spark.read.parquet(f"{self.path}/changes/version={version}")

    def merge(self, source: DataFrame, update_when: Column | None = None, delete_when: Column | None = None) -> MergeReport:
        """``MERGE`` by key: delete a matched row if ``delete_when`` holds, else update it if ``update_when`` does.

        Without ``update_when`` every other match is updated.  Source rows without a
        match are inserted.  Conditions may refer to ``t.<column>`` and ``s.<column>``.
        Repeated source rows count once, and two different ones for one key are an
        error.  NULL keys never match.
        """
        version = self.version()
        files = self.files(version)
        target = self._read(files)
        columns = target.columns
        source = self._stage(source.select(*columns).dropDuplicates())
        if not source.dropna(subset=self.keys).groupBy(*self.keys).count().where("count > 1").isEmpty():
            raise MergeConflictError("two different source rows act on one target row")
        never, always = F.lit(False), F.lit(True)
        action = (F.when(never if delete_when is None else delete_when, "deleted")
                  .when(always if update_when is None else update_when, "updated").otherwise("kept"))
        named = target.withColumn("_file", F.col("_metadata.file_name"))
        on = [F.col(f"t.{key}") == F.col(f"s.{key}") for key in self.keys]
        matched = self._stage(named.alias("t").join(source.alias("s"), on).select(
            *[F.col(f"t.{key}") for key in self.keys], "t._file", action.alias("action")))
        changed = matched.where("action <> 'kept'")
        inserts = source.join(matched, self.keys, "left_anti")
        log, counted = matched.select(*self.keys, "action").union(inserts.select(*self.keys, F.lit("inserted"))), Observation()
        counts = [F.count_if(F.col("action") == a).alias(a) for a in ("inserted", "updated", "deleted")]
        log.observe(counted, *counts).write.parquet(f"{self.path}/changes/version={version + 1}")
        report = MergeReport(version + 1, **counted.get, files_rewritten=0)

        if report.updated or report.deleted:
            names = {row._file for row in changed.select("_file").distinct().collect()}
            touched = [file for file in files if os.path.basename(file) in names]
            stay = self._read(touched).join(changed, self.keys, "left_anti").select(*columns)
            updated = source.join(matched.where("action = 'updated'"), self.keys, "left_semi")
            files = [file for file in files if file not in set(touched)] + self._write(stay.union(updated).union(inserts))
            report.files_rewritten = len(touched)
        elif report.inserted:
            files += self._write(inserts)
        self._commit(files, version + 1)
        return report

    def _read(self, files: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{file}" for file in files])

    def _stage(self, rows: DataFrame) -> DataFrame:
        folder = f"{self.path}/merges/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def _write(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` as new data files in key order and name them; no rows still give one empty file."""
        folder = f"data/{uuid.uuid4().hex}"
        (rows.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
         .write.option("maxRecordsPerFile", self.rows_per_file).parquet(f"{self.path}/{folder}"))
        return [f"{folder}/{os.path.basename(name)}" for name in self.spark.read.parquet(f"{self.path}/{folder}").inputFiles()]

    def _commit(self, files: list[str], version: int) -> None:
        manifest = self.spark.createDataFrame([(file,) for file in files], "file string")
        manifest.coalesce(1).write.parquet(f"{self.path}/versions/version={version}")
