"""Dense, gap-free surrogate keys in a global order, without one big task.

Rows are range-partitioned on the ordering (so a hot value of the leading
column is still split by the next one), numbered inside each range, and
shifted by the row counts of the ranges before them.  Only the per-range
counts, one row per partition, meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence as Seq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import storage_root


def number_rows(df: DataFrame, order_by: Seq[Column | str], start: int = 1, name: str = "seq",
                partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number rows ``start, start+1, ...`` in ``order_by`` order (which must be total).

    Returns the numbered rows and how many there are.
    """
    spark = df.sparkSession
    storage_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order_by).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", "_n",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    offsets = offsets.checkpoint(eager=True)
    total = int(offsets.agg(F.sum("_n")).first()[0] or 0)
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order_by))
    numbered = (ranged.withColumn("_rn", within)
                .join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                .withColumn(name, (F.lit(start - 1) + F.col("_offset") + F.col("_rn")).cast("bigint"))
                .drop("_part", "_rn", "_offset"))
    return numbered, total


class Sequence:
    """``START s INCREMENT 1``: hands out consecutive values across batches.

    With a ``path`` the next value is stored after every batch (one small
    table version per batch) and picked up again by a later run.
    """

    def __init__(self, start: int = 1, path: str | None = None, spark=None):
        self.next_value = start
        self.path = path
        self.batches = 0
        if path is not None and spark is not None:
            try:
                stored = spark.read.parquet(path).orderBy(F.col("batch").desc()).limit(1).collect()
            except AnalysisException:
                stored = []
            if stored:
                self.next_value = int(stored[0]["next_value"])
                self.batches = int(stored[0]["batch"])

    def assign(self, df: DataFrame, order_by: Seq[Column | str], name: str = "seq") -> DataFrame:
        numbered, n = number_rows(df, order_by, self.next_value, name)
        self.next_value += n
        self.batches += 1
        if self.path is not None:
            df.sparkSession.createDataFrame([(self.batches, self.next_value)], "batch int, next_value bigint") \
                .write.mode("append").parquet(self.path)
        return numbered


def running_sums(df: DataFrame, order_col: str, value_cols: Seq[str], partitions: int | None = None) -> DataFrame:
    """Add ``<col>_cum``: the sum of ``col`` over rows with ``order_col`` at or below this row's.

    ``order_col`` must be unique.  Like ``number_rows``, ranges are summed
    in parallel and shifted by the totals of the ranges before them, so no
    task ever holds the whole table.
    """
    spark = df.sparkSession
    storage_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, order_col).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                       for c in value_cols]).checkpoint(eager=True)
    within = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.select("*", *[F.sum(c).over(within).alias(f"_w_{c}") for c in value_cols])
    joined = summed.join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, *[(F.col(f"_w_{c}") + F.col(f"_o_{c}")).alias(f"{c}_cum")
                                        for c in value_cols])
