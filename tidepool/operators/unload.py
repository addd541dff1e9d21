"""Unloading tables to files in a stage folder, and reading them back.

Writers and readers share one set of options, so a round trip keeps every
row: NULL is an empty unquoted field, an empty string is a quoted one, blanks
are never trimmed, and texts may hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true", "sep": ",", "lineSep": "\n", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Unquoted empty fields are read as a noncharacter that stands for NULL, which keeps quoted ones apart.
CSV_READ_OPTIONS = {"nullValue": "\uffff", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def unload_csv(df: DataFrame, path: str, single: bool = False, max_records_per_file: int | None = None,
               compression: str = "gzip") -> None:
    """Write CSV part files under ``path``; ``single`` writes exactly one file.

    ``max_records_per_file`` caps file size by rows.  One file means one
    writing task, so ``single`` is only for outputs known to be small.
    """
    out = df.coalesce(1) if single else df
    writer = out.write.mode("overwrite").options(**CSV_OPTIONS).option("compression", compression)
    if max_records_per_file and not single:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.csv(path)


def read_unloaded_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The unloaded rows with their types.  A file is read by one task: cap its rows when writing."""
    reader = spark.read.options(**CSV_OPTIONS | CSV_READ_OPTIONS)
    return reader.schema(schema).csv(path)


def unload_json(df: DataFrame, path: str, keep_nulls: bool = False) -> None:
    """One JSON object per line from a single struct, map or variant column.

    NULL fields are left out of each object unless ``keep_nulls``, which
    writes them as JSON null.  More than one column is refused: build the
    object first.
    """
    if len(df.columns) != 1:
        raise ValueError("JSON unload takes exactly one column; build an object column first")
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    df.select(F.to_json(F.col(df.columns[0]), options).alias("value")).write.mode("overwrite").text(path)


def read_unloaded_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Lines parsed back to columns, plus ``key_count``, the number of keys in each object."""
    lines = spark.read.text(path)
    parsed = lines.select(F.from_json("value", schema).alias("r"),
                          F.size(F.json_object_keys("value")).cast("int").alias("key_count"))
    return parsed.select("r.*", "key_count")


def unload_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
