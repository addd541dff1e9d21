"""Declared column tests: ``unique`` and ``not_null``.

All not-null tests of a table share one scan; each unique test is one
grouped count on its column (partial aggregation keeps a skewed value cheap).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "table_name string, column_name string, test string, failures bigint"


def run_column_tests(spark: SparkSession, tables: dict[str, DataFrame],
                     tests: Iterable[tuple[str, str, str]]) -> DataFrame:
    """One row per (table, column, test) with its failure count and status.

    ``unique`` fails once per distinct non-NULL value seen in more than one
    row; ``not_null`` fails once per NULL row.
    """
    tests = list(tests)
    parts: list[DataFrame] = []
    by_table: dict[str, list[str]] = {}
    for table, column, test in tests:
        if test == "not_null":
            by_table.setdefault(table, []).append(column)
        elif test == "unique":
            dup = (tables[table].filter(F.col(column).isNotNull()).groupBy(column).count()
                   .filter(F.col("count") > 1)
                   .agg(F.count(F.lit(1)).alias("failures")))
            parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                    F.lit("unique").alias("test"), "failures"))
        else:
            raise ValueError(f"unknown test {test!r}")
    for table, columns in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures"))
                                    for c in columns]))
        parts.append(counts.select(stack.alias("r")).select(
            F.lit(table).alias("table_name"), "r.column_name", F.lit("not_null").alias("test"), "r.failures"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("table_name", "column_name", "test", F.col("failures").cast("bigint"),
                         F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))
