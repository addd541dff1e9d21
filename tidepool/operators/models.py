"""Materializing models: a DataFrame kept as a view, a written table, or inline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Reading back cuts the lineage, so later steps start from stored files and
    survive the loss of the executors that computed ``df``.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def as_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view and return the view's DataFrame."""
    df.createOrReplaceTempView(name)
    return spark.table(name)
