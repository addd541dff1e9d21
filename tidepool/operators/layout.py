"""Physical layout: clustering rewrites and audits of how files cover a column.

``cluster_by`` rewrites a table so each file holds one contiguous, sorted range
of the clustering column, letting Parquet min/max statistics skip files.
``clustering_information`` audits any layout from per-file min and max.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.sequence import running_sums

RANK_RANGES = 64


def cluster_by(df: DataFrame, column: str, path: str, rows_per_file: int = 1_000_000,
               min_files: int | None = None) -> DataFrame:
    """Rewrite ``df`` at ``path`` range-partitioned and sorted by ``column``.

    Equal values always land in the same range, so no two files' ranges
    overlap.  Rows whose value is NULL are written to files of their own.
    The range count is the larger of ``min_files`` (default: the session's
    shuffle partitions) and one range per ``rows_per_file`` rows.  Returns
    the rewritten table.
    """
    c = F.col(column)
    spark = df.sparkSession
    floor = min_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(c.isNull()).alias("nulls")).first()
    present = counts["n"] - counts["nulls"]
    wrote = False
    if present:
        files = max(floor, math.ceil(present / rows_per_file))
        (df.filter(c.isNotNull()).repartitionByRange(files, c).sortWithinPartitions(c)
         .write.mode("overwrite").parquet(path))
        wrote = True
    if counts["nulls"]:
        files = max(1, math.ceil(counts["nulls"] / rows_per_file))
        (df.filter(c.isNull()).repartition(files)
         .write.mode("append" if wrote else "overwrite").parquet(path))
        wrote = True
    if not wrote:
        df.limit(0).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rank_bucket(value: Column, bounds: Sequence) -> Column:
    """Place of ``value`` among the ascending ``bounds``, spread over ``RANK_RANGES`` numbers; 0 for NULL."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low * (RANK_RANGES - 1) // max(len(bounds), 1))
        middle = (low + high) // 2
        return F.when(value > F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(bounds))


def cluster_by_columns(df: DataFrame, columns: Sequence[str], path: str, rows_per_file: int = 1_000_000,
                       min_files: int = 64, sample_rows: int = 20_000) -> DataFrame:
    """Rewrite ``df`` at ``path`` so that a filter on any one of ``columns`` skips most files.

    Every column is divided into up to 64 ranges of about equally many rows,
    with bounds from a sample of about ``sample_rows`` rows; a value that
    fills several ranges has one of its own.  The files follow a Z-order
    curve through the ranges, so each covers a small part of every column.
    The bounds affect the layout only.  NULL counts as the lowest value.
    """
    rows = df.count()
    sample = df.select(*columns).sample(min(1.0, sample_rows / max(rows, 1)), seed=1).collect()
    buckets = []
    for i, column in enumerate(columns):
        values = sorted(row[i] for row in sample if row[i] is not None)
        bounds = sorted({values[len(values) * k // RANK_RANGES] for k in range(1, RANK_RANGES)}) if values else []
        buckets.append(rank_bucket(F.col(column), bounds))
    bits = [F.shiftleft(F.getbit(bucket, F.lit(bit)).cast("long"), bit * len(columns) + i)
            for bit in range((RANK_RANGES - 1).bit_length()) for i, bucket in enumerate(F.col(f"_rank_{i}") for i in range(len(columns)))]
    ranked = df.withColumns({f"_rank_{i}": bucket for i, bucket in enumerate(buckets)})
    curve = ranked.withColumn("_curve", reduce(Column.__add__, bits)).drop(*[f"_rank_{i}" for i in range(len(columns))])
    order = ["_curve", *columns]
    (curve.repartitionByRange(max(min_files, math.ceil(rows / rows_per_file)), *order).sortWithinPartitions(*order)
     .drop("_curve").write.parquet(path))
    return df.sparkSession.read.parquet(path)


def skipped_share(table: DataFrame, column: str) -> float:
    """Share of the files that a filter on one value of ``column`` skips by min and max, averaged over its values.

    Counts the values within each file's range from running sums, so no value is paired with a file.
    """
    ranges = file_ranges(table, column)
    files = table.select(F.col("_metadata.file_path")).distinct().count()
    starts = ranges.groupBy(F.col("lo").alias("v")).agg(F.count("*").alias("s"))
    ends = ranges.groupBy(F.col("hi").alias("v")).agg(F.count("*").alias("e"))
    values = table.select(F.col(column).alias("v")).where("v IS NOT NULL").distinct()
    held = running_sums(values.join(starts, "v", "left").join(ends, "v", "left").na.fill(0, ["s", "e"]), "v", ["s", "e"])
    touched = held.agg(F.avg(F.col("s_cum") - F.col("e_cum") + F.col("e"))).first()[0]
    return 1 - touched / files if files and touched is not None else 0.0


def file_ranges(table: DataFrame, column: str) -> DataFrame:
    """Min and max of ``column`` per data file; files without a value are left out."""
    c = F.col(column)
    return (table.select(c.alias("v"), F.col("_metadata.file_path").alias("file"))
            .filter(F.col("v").isNotNull())
            .groupBy("file").agg(F.min("v").alias("lo"), F.max("v").alias("hi")))


def clustering_information(table: DataFrame, column: str) -> DataFrame:
    """Depth histogram with file count, constant files, average overlaps and depth.

    A file's overlaps are the other files whose range meets its range; its
    depth is the number of files whose range contains its minimum.  Both
    come from running counts of range starts and ends over the distinct
    boundary values (computed range by range in parallel), so no pair of
    files is ever formed and no task holds every boundary.
    """
    ranges = file_ranges(table, column)
    totals = ranges.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("lo") == F.col("hi")).alias("c")).first()
    n, constant = int(totals["n"]), int(totals["c"])
    if n == 0:
        return table.sparkSession.createDataFrame(
            [], "depth int, files bigint, total_files bigint, constant_files bigint, "
                "average_overlaps double, average_depth double")
    starts = ranges.groupBy(F.col("lo").alias("v")).agg(F.count(F.lit(1)).alias("s"))
    ends = ranges.groupBy(F.col("hi").alias("v")).agg(F.count(F.lit(1)).alias("e"))
    bounds = starts.join(ends, "v", "full_outer").na.fill(0, ["s", "e"])
    cum = running_sums(bounds, "v", ["s", "e"]).select(
        "v", F.col("s_cum").alias("starts_le"), (F.col("e_cum") - F.col("e")).alias("ends_lt"))
    at_lo = cum.select(F.col("v").alias("lo"), F.col("starts_le").alias("starts_le_lo"),
                       F.col("ends_lt").alias("ends_lt_lo"))
    at_hi = cum.select(F.col("v").alias("hi"), F.col("starts_le").alias("starts_le_hi"))
    per_file = ranges.join(at_lo, "lo").join(at_hi, "hi").select(
        "file", (F.lit(n - 1) - (F.lit(n) - F.col("starts_le_hi")) - F.col("ends_lt_lo")).alias("overlaps"),
        (F.col("starts_le_lo") - F.col("ends_lt_lo")).alias("depth"))
    averages = per_file.agg(F.avg("overlaps").alias("ao"), F.avg("depth").alias("ad")).first()
    return (per_file.groupBy(F.col("depth").cast("int").alias("depth"))
            .agg(F.count(F.lit(1)).alias("files"))
            .select("depth", "files", F.lit(n).cast("bigint").alias("total_files"),
                    F.lit(constant).cast("bigint").alias("constant_files"),
                    F.lit(float(averages["ao"])).alias("average_overlaps"),
                    F.lit(float(averages["ad"])).alias("average_depth")))


def distinct_value_profile(table: DataFrame, columns: list[str]) -> DataFrame:
    """Per candidate column: distinct non-NULL values, NULL rows, rows, ratio and rank.

    Each column is grouped by itself, so a task holds single values and never rows of all columns.
    """
    def profile(column: str) -> DataFrame:
        values = table.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(F.count("v").alias("distinct_values"),
                          F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
                          F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows")).select(
            F.lit(column).alias("column_name"), "distinct_values", "null_rows", "total_rows")

    long = reduce(DataFrame.unionByName, map(profile, columns))
    order = Window.orderBy(F.col("distinct_values").asc(), F.col("column_name").asc())
    return long.select("column_name", "distinct_values", "null_rows", "total_rows",
                       (F.col("distinct_values") / F.col("total_rows")).cast("double").alias("ratio"),
                       F.row_number().over(order).cast("int").alias("rank"))


def files_touched(table: DataFrame, column: str, lo, hi) -> int:
    """How many data files a filter ``lo <= column <= hi`` can not skip by min/max."""
    ranges = file_ranges(table, column)
    return ranges.filter((F.col("hi") >= F.lit(lo)) & (F.col("lo") <= F.lit(hi))).count()


def one_file_per_key(df: DataFrame, key: Column, path: str) -> DataFrame:
    """Write one file per distinct ``key`` value (a layout to audit)."""
    # Partitioned by the key, so that merged shuffle partitions still write separate files.
    (df.withColumn("_file_key", key).repartition("_file_key")
     .write.mode("overwrite").partitionBy("_file_key").parquet(path))
    return df.sparkSession.read.parquet(path).drop("_file_key")
