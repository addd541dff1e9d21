"""Bulk loading of staged files into a table, once per file, under an error policy.

``parse_delimited`` turns staged text files into typed records with an array
of errors each: a wrong field count, a value that does not convert, or text
longer than its column.  ``copy_into`` chooses the files the target's ledger
has not seen, persists the full parse once (so counting and writing read the
same rows), applies the policy, then commits in order: data under a new
``load_id`` folder, the ledger rows, and finally the commit log entry.
Readers only see load ids that the log makes live, so a failure part way
leaves the table as it was.

Policies: ``abort`` (one bad record anywhere loads nothing), ``continue``
(good records load, bad ones are rejected), ``skip_file`` and
``skip_file_<n>`` (a file with any, or more than n, bad records loads
nothing).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

from tidepool.functions.dates import wall_time
from tidepool.operators.evaluation import evaluate_once
from tidepool.sources.stage import FILE_KEY, delimited_records, unquote

LOADED, PARTIALLY_LOADED, LOAD_FAILED = "LOADED", "PARTIALLY_LOADED", "LOAD_FAILED"


@dataclass(frozen=True)
class ColumnSpec:
    """A target column: name, Spark SQL type and, for text, a maximum length."""

    name: str
    data_type: str
    max_length: int | None = None


# Accepted spellings of values before they are cast.
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def convert(raw: Column, data_type: str) -> Column:
    """Cast text to ``data_type``; NULL when the text is not a valid value."""
    t = data_type.lower()
    if t in ("bigint", "int", "integer", "smallint", "tinyint", "long"):
        shape = _INTEGER
    elif t.startswith("decimal") or t in ("double", "float"):
        shape = _DECIMAL
    elif t == "date":
        shape = _DATE
    else:
        return raw.cast(data_type)
    return F.when(raw.rlike(shape), raw.try_cast(data_type))


def typed_record(values: Sequence[Column], columns: Sequence[ColumnSpec], n_fields: Column,
                 truncate_columns: bool = False) -> tuple[list[Column], Column]:
    """Typed columns and an ``errors`` array for one record's field values.

    A wrong field count is one ``column_count`` error and nothing else;
    otherwise each failing field gives a ``cast`` or ``length`` error with the
    column name and the raw text.
    """
    typed, checks = [], []
    for value, spec in zip(values, columns, strict=True):
        if spec.max_length is not None:
            too_long = F.length(value) > spec.max_length
            if truncate_columns:
                out = F.substr(value, F.lit(1), F.lit(spec.max_length))
                fail = F.lit(None).cast("string")
            else:
                out = value
                fail = F.when(too_long, F.lit("length"))
            typed.append(out.cast(spec.data_type).alias(spec.name))
        else:
            out = convert(value, spec.data_type)
            fail = F.when(value.isNotNull() & out.isNull(), F.lit("cast"))
            typed.append(out.alias(spec.name))
        error = F.struct(F.lit(spec.name).alias("column_name"), fail.alias("error_kind"),
                         value.alias("raw_value"))
        checks.append(F.when(fail.isNotNull(), F.array(error)).otherwise(F.array().cast(
            "array<struct<column_name:string,error_kind:string,raw_value:string>>")))
    # Concatenating zero-or-one-element arrays stays in generated code (no lambda).
    field_errors = F.flatten(F.array(*checks))
    count_error = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                                   F.lit("column_count").alias("error_kind"),
                                   F.lit(None).cast("string").alias("raw_value")))
    errors = F.when(n_fields != len(columns), count_error).otherwise(field_errors)
    return typed, errors


def field_values(raw_fields: Column, count: int, null_tokens: Sequence[str] = ("", "NULL", "\\N"),
                 trim: bool = True) -> list[Column]:
    """The first ``count`` fields unquoted, with NULL tokens mapped to NULL."""
    out = []
    for i in range(count):
        text = unquote(F.get(raw_fields, i), trim)
        out.append(F.when(~text.isin(*null_tokens), text))
    return out


NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"


def strict_totals(files: DataFrame, values: DataFrame, order: str) -> DataFrame:
    """Total of the text column ``value`` per file, by strict conversion.

    One value that is no number fails its whole file, which then reports the first
    such value by ``order``; other files are not affected.  NULL values are skipped.
    """
    value, number = F.col("value"), F.col("value").rlike(NUMBER_PATTERN)
    totals = values.groupBy(*FILE_KEY).agg(
        F.sum(F.when(number, value.cast("decimal(38,10)"))).alias("total"),
        F.min_by(value, F.when(~number, F.col(order))).alias("bad"))
    return files.select(*FILE_KEY).join(totals, FILE_KEY, "left").select(
        *FILE_KEY, F.when(F.col("bad").isNull(), "SUCCEEDED").otherwise("FAILED").alias("status"),
        F.when(F.col("bad").isNull(), F.col("total").cast("decimal(38,2)")).alias("total"),
        F.concat(F.lit("Numeric value '"), "bad", F.lit("' is not recognized")).alias("error_message"))


def parse_delimited(files: DataFrame, columns: Sequence[ColumnSpec], *, skip_header: int = 1,
                    delimiter: str = ",", null_tokens: Sequence[str] = ("", "NULL", "\\N"),
                    trim: bool = True, truncate_columns: bool = False) -> DataFrame:
    """Records of delimited files bound to ``columns`` by position, with errors.

    Field text is computed once per field in its own projection, then typed
    and checked from those columns, so no field is unquoted or matched twice.
    """
    records = delimited_records(files, skip_header, delimiter)
    values = field_values(F.col("raw_fields"), len(columns), null_tokens, trim)
    keep = [*FILE_KEY, "line_number", "n_fields"]
    texts = evaluate_once(records, keep, {f"_t{i}": v for i, v in enumerate(values)})
    typed, errors = typed_record([F.col(f"_t{i}") for i in range(len(columns))], columns,
                                 F.col("n_fields"), truncate_columns)
    computed = {c.name: t for c, t in zip(columns, typed, strict=True)}
    computed["errors"] = errors
    return evaluate_once(texts, [*FILE_KEY, "line_number"], computed)


def record_schema(columns: Sequence[ColumnSpec], lineage: Sequence[tuple[str, str]]) -> StructType:
    fields = [StructField(n, _parse_datatype_string(t)) for n, t in lineage]
    fields += [StructField(c.name, _parse_datatype_string(c.data_type)) for c in columns]
    return StructType(fields)


# ---------------------------------------------------------------------------

class LoadAborted(RuntimeError):
    """An abort-policy load met a bad record; nothing was written."""


class LoadTarget:
    """A table fed by loads, with its load ledger.

    Rows live under ``data/load_id=<id>``; the ledger holds one row per file
    and load and is the commit point: a load's rows become visible once its
    ledger rows are written.  Deletes and truncates are recorded in a small
    maintenance log.  Every change is a new file; nothing already written is
    rewritten, so readers of an older state are never disturbed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, name: str = "target"):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.name = name
        self._events: list[tuple[int, str, str | None]] | None = None

    # -- history of commits -----------------------------------------------
    def _read(self, folder: str, schema) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(os.path.join(self.path, folder))
        except AnalysisException:
            return None

    def _history(self) -> list[tuple[int, str, str | None]]:
        """(seq, action, load_id) of every append, delete and truncate, in order.

        Read once per target object and then kept in step by this object's
        own commits (a table has one writer).
        """
        if self._events is None:
            events = []
            ledger = self._read("_ledger", LEDGER_SCHEMA)
            if ledger is not None:
                events += [(r["seq"], "append", r["load_id"])
                           for r in ledger.select("seq", "load_id").distinct().collect()]
            log = self._read("_log", LOG_SCHEMA)
            if log is not None:
                events += [(r["seq"], r["action"], None) for r in log.collect()]
            self._events = sorted(events)
        return self._events

    def _next_seq(self) -> int:
        history = self._history()
        return (history[-1][0] if history else 0) + 1

    def _reset_seq(self, actions: Sequence[str]) -> int:
        resets = [seq for seq, action, _ in self._history() if action in actions]
        return max(resets) if resets else 0

    def live_load_ids(self) -> list[str]:
        since = self._reset_seq(("delete_all", "truncate"))
        return [lid for seq, action, lid in self._history() if action == "append" and seq > since]

    # -- reading ----------------------------------------------------------
    def rows(self) -> DataFrame:
        live = self.live_load_ids()
        if not live:
            return self.spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema.fields, StructField("load_id", StringType())])
        data = self.spark.read.schema(stored).parquet(os.path.join(self.path, "data"))
        return data.filter(F.col("load_id").isin(*live)).drop("load_id")

    def load_rows(self, load_id: str) -> DataFrame:
        """Rows written by one load (none when every file was skipped)."""
        stored = StructType([*self.schema.fields, StructField("load_id", StringType())])
        data = self._read("data", stored)
        if data is None:
            return self.spark.createDataFrame([], self.schema)
        return data.filter(F.col("load_id") == load_id).drop("load_id")

    def ledger(self) -> DataFrame:
        """Load history: truncates clear manual entries, keep those of standing ingests."""
        ledger = self._read("_ledger", LEDGER_SCHEMA)
        if ledger is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        cleared = self._reset_seq(("truncate",))
        return ledger.filter(F.col("pipe_name").isNotNull() | (F.col("seq") > cleared))

    # -- changes ----------------------------------------------------------
    def append(self, rows: DataFrame, ledger_rows: DataFrame, load_id: str) -> None:
        """Write the data, then the ledger rows that make it live."""
        rows.select(*[f.name for f in self.schema.fields]).withColumn("load_id", F.lit(load_id)) \
            .write.mode("append").partitionBy("load_id").parquet(os.path.join(self.path, "data"))
        seq = self._next_seq()
        ledger_rows.withColumn("seq", F.lit(seq).cast("bigint")).select(*LEDGER_SCHEMA.fieldNames()) \
            .write.mode("append").parquet(os.path.join(self.path, "_ledger"))
        self._events = [*self._history(), (seq, "append", load_id)]

    def _maintain(self, action: str) -> None:
        seq = self._next_seq()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(seq, action, None, now)], LOG_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(os.path.join(self.path, "_log"))
        self._events = [*self._history(), (seq, action, None)]

    def delete_all(self) -> None:
        """``DELETE FROM t``: rows go, load history stays."""
        self._maintain("delete_all")

    def truncate(self) -> None:
        """``TRUNCATE t``: rows go, and so do ledger rows of manual loads."""
        self._maintain("truncate")


LOG_SCHEMA = "seq bigint, action string, load_id string, at timestamp_ntz"

LEDGER_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("table_name", "string"), ("file_name", "string"), ("file_modified", "timestamp_ntz"),
        ("status", "string"), ("row_count", "long"), ("error_count", "long"),
        ("first_error", "string"), ("first_error_line", "integer"), ("pipe_name", "string"),
        ("load_id", "string"), ("last_load_time", "timestamp_ntz"), ("seq", "long")]]})


@dataclass
class LoadResult:
    """Outcome of one ``copy_into``: per-file report, loaded rows, rejects."""

    load_id: str
    files: DataFrame
    loaded: DataFrame
    rejects: DataFrame


def _named_once(files: DataFrame) -> DataFrame:
    """The key of each file, which is in every one of its rows if it was read by lines."""
    keys = files.select(*FILE_KEY)
    return keys.distinct() if "line" in files.columns else keys


def file_report(parsed: DataFrame, chosen: DataFrame, record_col: str = "line_number") -> DataFrame:
    """Per chosen file: good and bad record counts, first bad record and its first error.

    Files without any record (empty files) are listed with zero counts.
    """
    bad = F.size("errors") > 0
    first_err = F.min_by(F.struct(F.col("errors")[0]["column_name"].alias("column_name"),
                                  F.col("errors")[0]["error_kind"].alias("error_kind")),
                         F.when(bad, F.col(record_col)))
    per_file = parsed.groupBy(*FILE_KEY).agg(
        F.count_if(~bad).alias("good"), F.count_if(bad).alias("bad"),
        F.min(F.when(bad, F.col(record_col))).alias("first_error_line"), first_err.alias("_first"))
    first_error = F.when(F.col("_first.error_kind").isNotNull(),
                         F.concat_ws(" ", F.col("_first.error_kind"), F.col("_first.column_name")))
    return (_named_once(chosen).join(per_file, FILE_KEY, "left")
            .select(*FILE_KEY, F.coalesce("good", F.lit(0)).cast("bigint").alias("good"),
                    F.coalesce("bad", F.lit(0)).cast("bigint").alias("bad"),
                    F.col("first_error_line").cast("int").alias("first_error_line"),
                    first_error.alias("first_error")))


def _skip_threshold(on_error: str) -> int | None:
    if on_error == "skip_file":
        return 0
    if on_error.startswith("skip_file_"):
        return int(on_error[len("skip_file_"):])
    return None


def copy_into(target: LoadTarget, files: DataFrame, parse, run_dir: str, *, on_error: str = "abort",
              force: bool = False, pipe_name: str | None = None,
              lineage: Sequence[str] = ("file_name", "file_modified", "line_number"),
              identity: Sequence[str] = tuple(FILE_KEY)) -> LoadResult:
    """Load staged ``files`` into ``target`` once each, under ``on_error``.

    ``files`` are whole files, or the lines of ``read_stage_lines`` where single files are large.

    ``parse(files)`` returns records with the target's columns plus an
    ``errors`` array.  ``identity`` names the columns that make a file the
    same file: name and modification time for manual loads, the name alone
    for a standing pipe.  The returned report lists every candidate file,
    including those skipped because the ledger already holds them
    (``rows_loaded`` 0, status ``SKIPPED``).
    """
    spark = files.sparkSession
    load_id = uuid.uuid4().hex
    candidates = files.select(*FILE_KEY, *[c for c in files.columns if c not in FILE_KEY])
    if force:
        chosen = candidates
    else:
        # Manual loads and each standing pipe keep their own load history.
        ledger = target.ledger().filter((F.col("table_name") == target.name)
                                        & F.col("pipe_name").eqNullSafe(F.lit(pipe_name).cast("string")))
        seen = ledger.select(*identity).distinct()
        chosen = candidates.join(seen, list(identity), "left_anti")
    chosen = chosen.select(*candidates.columns)
    parsed = parse(chosen)
    parsed.write.mode("overwrite").parquet(os.path.join(run_dir, "parsed"))
    parsed = spark.read.schema(parsed.schema).parquet(os.path.join(run_dir, "parsed"))
    report = file_report(parsed, chosen, lineage[-1])
    report.write.mode("overwrite").parquet(os.path.join(run_dir, "report"))
    report = spark.read.schema(report.schema).parquet(os.path.join(run_dir, "report"))

    if on_error == "abort":
        first_bad = (report.filter(F.col("bad") > 0).orderBy(*FILE_KEY).limit(1).collect())
        if first_bad:
            r = first_bad[0]
            raise LoadAborted(f"bad record in {r['file_name']} ({r['file_modified']}) "
                              f"at line {r['first_error_line']}: {r['first_error']}")
        skipped_files = report.filter(F.lit(False))
    else:
        threshold = _skip_threshold(on_error)
        if threshold is None and on_error != "continue":
            raise ValueError(f"unknown error policy {on_error!r}")
        skipped_files = (report.filter(F.col("bad") > threshold) if threshold is not None
                         else report.filter(F.lit(False)))
    skip_keys = skipped_files.select(*FILE_KEY)
    good = (parsed.filter(F.size("errors") == 0).drop("errors")
            .join(skip_keys, FILE_KEY, "left_anti"))
    skipped = F.col("_skipped")
    flagged = report.join(skip_keys.withColumn("_skipped", F.lit(True)), FILE_KEY, "left") \
        .withColumn("_skipped", F.coalesce(skipped, F.lit(False)))
    rows_loaded = F.when(skipped, F.lit(0)).otherwise(F.col("good"))
    status = (F.when(F.col("bad") == 0, F.lit(LOADED))
              .when(skipped | (F.col("good") == 0), F.lit(LOAD_FAILED))
              .otherwise(F.lit(PARTIALLY_LOADED)))
    now = wall_time(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    ledger_rows = flagged.select(
        F.lit(target.name).alias("table_name"), *FILE_KEY, status.alias("status"),
        rows_loaded.cast("bigint").alias("row_count"), F.col("bad").alias("error_count"),
        "first_error", "first_error_line", F.lit(pipe_name).cast("string").alias("pipe_name"),
        F.lit(load_id).alias("load_id"), now.alias("last_load_time"))
    rejects = (parsed.join(skip_keys, FILE_KEY, "left_anti").filter(F.size("errors") > 0)
               .select(*lineage, F.col("errors")[0].alias("e"), "errors")
               .select(*lineage, "e.column_name", "e.error_kind", "e.raw_value", "errors"))
    rejects.write.parquet(os.path.join(target.path, "_rejects", f"load_id={load_id}"))
    target.append(good, ledger_rows, load_id)
    data = target.load_rows(load_id)
    everything = _named_once(candidates).join(
        ledger_rows.select(*FILE_KEY, "status", "row_count", "error_count", "first_error_line"), FILE_KEY, "left")
    outcome = everything.select(*FILE_KEY, F.coalesce("status", F.lit("SKIPPED")).alias("status"),
                                F.coalesce("row_count", F.lit(0)).cast("bigint").alias("rows_loaded"),
                                "error_count", "first_error_line")
    return LoadResult(load_id, outcome, data, spark.read.parquet(
        os.path.join(target.path, "_rejects", f"load_id={load_id}")))
