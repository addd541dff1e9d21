"""Reading the warehouse tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table as a stream of its files, those added later included.

    The path is written as a pattern, which Spark accepts for a table in a single file as well as for a folder.
    """
    schema = read_table(spark, tables_dir, name).schema
    return spark.readStream.schema(schema).parquet(os.path.join(tables_dir, f"{name}.parque[t]"))
