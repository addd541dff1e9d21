"""Loading the staff files of the stage, and inspecting the stage itself.

Staff records arrive as CSV (header ``EMPNO,ENAME,JOB,MGR,HIREDATE,SAL,COMM,
DEPTNO``, optional double quotes, LF or CRLF) and as XML (``ROWSET`` of
``ROW`` elements).  Each job reads the stage listing ``stage_files`` from the
tables folder and writes its targets, ledgers and rejects under a fresh run
folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.dates import wall_time
from tidepool.operators import dml
from tidepool.operators.loading import (ColumnSpec, LoadAborted, LoadTarget, convert, copy_into,
                                        field_values, parse_delimited, record_schema, strict_totals)
from tidepool.operators.evaluation import evaluate_once
from tidepool.operators.models import write_table
from tidepool.session import new_run_dir
from tidepool.sources import stage as stg
from tidepool.sources.stage import FILE_KEY
from tidepool.sources.tables import read_table

# The staff record layout, by position: name, type, maximum text length.
STAFF_COLUMNS = (
    ColumnSpec("empno", "bigint"), ColumnSpec("ename", "string", 10), ColumnSpec("job", "string", 9),
    ColumnSpec("mgr", "bigint"), ColumnSpec("hiredate", "date"), ColumnSpec("sal", "decimal(7,2)"),
    ColumnSpec("comm", "decimal(7,2)"), ColumnSpec("deptno", "int"),
)
STAFF_FIELDS = [c.name for c in STAFF_COLUMNS]
CSV_LINEAGE = [("file_name", "string"), ("file_modified", "timestamp_ntz"), ("line_number", "int")]
XML_LINEAGE = [("file_name", "string"), ("file_modified", "timestamp_ntz"), ("row_number", "int")]


def stage_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stg.spread_listing(read_table(spark, tables_dir, "stage_files"))


def csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stg.file_versions(stage_listing(spark, tables_dir), ["csv"])


def parse_staff_csv(files: DataFrame, truncate_columns: bool = False) -> DataFrame:
    return parse_delimited(files, STAFF_COLUMNS, truncate_columns=truncate_columns)


def staff_target(spark: SparkSession, path: str, lineage=CSV_LINEAGE, name: str = "staff") -> LoadTarget:
    return LoadTarget(spark, path, record_schema(STAFF_COLUMNS, lineage), name)


def _output(rows: DataFrame, lineage=CSV_LINEAGE) -> DataFrame:
    return rows.select(*[n for n, _ in lineage], *STAFF_FIELDS)


# ---------------------------------------------------------------------------
# CSV loads

def load_staff_csv(spark: SparkSession, tables_dir: str, on_error: str = "continue",
                   truncate_columns: bool = False, file_pattern: str | None = None) -> DataFrame:
    """Load every staged staff CSV file version once; return the loaded rows.

    Good records are appended to the staff target, bad ones written as
    rejects with file, line, column and error kind, and one ledger row is
    recorded per file.  Loading the same stage again loads nothing.
    """
    run = new_run_dir(spark, "staff_csv")
    target = staff_target(spark, os.path.join(run, "staff"))
    files = csv_files(spark, tables_dir)
    if file_pattern is not None:
        files = stg.matching_files(files, file_pattern)
    result = copy_into(target, files, lambda f: parse_staff_csv(f, truncate_columns),
                       os.path.join(run, "load1"), on_error=on_error)
    return _output(result.loaded)


def load_staff_csv_or_abort(spark: SparkSession, tables_dir: str, file_pattern: str = ".*") -> DataFrame:
    """Abort policy: any bad record in the chosen files loads nothing at all.

    On abort the error (naming the first bad file and line) is kept as
    ``aborted`` on the returned, unchanged and empty, target.
    """
    run = new_run_dir(spark, "staff_csv_abort")
    target = staff_target(spark, os.path.join(run, "staff"))
    files = stg.matching_files(csv_files(spark, tables_dir), file_pattern)
    try:
        result = copy_into(target, files, parse_staff_csv, os.path.join(run, "load1"), on_error="abort")
        out = _output(result.loaded)
        out.aborted = None
    except LoadAborted as error:
        out = _output(target.rows())
        out.aborted = str(error)
    return out


def load_staff_csv_skip_files(spark: SparkSession, tables_dir: str, n: int = 0) -> DataFrame:
    """SKIP_FILE (n = 0) or SKIP_FILE_n: skip files with more than n bad records."""
    policy = "skip_file" if n == 0 else f"skip_file_{n}"
    return load_staff_csv(spark, tables_dir, on_error=policy)


def load_staff_csv_truncating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue policy, with over-long names and jobs cut to their column length."""
    return load_staff_csv(spark, tables_dir, truncate_columns=True)


def validation_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: every error with file, line, column and kind; nothing is written."""
    parsed = parse_staff_csv(csv_files(spark, tables_dir))
    return (parsed.select(*FILE_KEY, "line_number", F.explode("errors").alias("e"))
            .select(*FILE_KEY, "line_number", "e.column_name", "e.error_kind", "e.raw_value"))


def preview_records(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` parsed records, good or bad, as trimmed text; nothing is written."""
    records = stg.delimited_records(csv_files(spark, tables_dir))
    values = field_values(F.col("raw_fields"), len(STAFF_COLUMNS))
    rows = records.select("file_name", "file_modified", "line_number",
                          *[v.alias(c) for v, c in zip(values, STAFF_FIELDS, strict=True)])
    order = [F.col("file_name"), F.col("file_modified"), F.col("line_number")]
    first = rows.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                        "file_name", "line_number", *STAFF_FIELDS)


def repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, load again, then force: files load once unless forced."""
    run = new_run_dir(spark, "staff_idempotent")
    target = staff_target(spark, os.path.join(run, "staff"))
    files = csv_files(spark, tables_dir)
    outcomes = []
    for i, force in enumerate((False, False, True), start=1):
        result = copy_into(target, files, parse_staff_csv, os.path.join(run, f"load{i}"),
                           on_error="continue", force=force)
        total = target.rows().count()
        outcomes.append(result.files.select(F.lit(i).alias("run"), *FILE_KEY, "rows_loaded",
                                            F.lit(total).cast("bigint").alias("target_rows")))
    out = outcomes[0]
    for o in outcomes[1:]:
        out = out.unionByName(o)
    return write_table(out, os.path.join(run, "report"))


def reload_after_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load; load again; delete all rows then load; truncate then load."""
    run = new_run_dir(spark, "staff_truncate")
    target = staff_target(spark, os.path.join(run, "staff"))
    files = csv_files(spark, tables_dir)
    steps = []

    def load(step: int, action: str) -> None:
        result = copy_into(target, files, parse_staff_csv, os.path.join(run, f"step{step}"),
                           on_error="continue")
        loaded = result.files.agg(F.sum("rows_loaded")).first()[0] or 0
        steps.append((step, action, int(loaded), target.rows().count()))

    load(1, "load")
    load(2, "load again")
    target.delete_all()
    load(3, "delete then load")
    target.truncate()
    load(4, "truncate then load")
    return spark.createDataFrame(steps, "step int, action string, rows_loaded bigint, target_rows bigint")


def load_history(spark: SparkSession, tables_dir: str,
                 start_time: dt.datetime = dt.datetime(2000, 1, 1)) -> DataFrame:
    """One load of every CSV file, then its history from ``start_time``."""
    run = new_run_dir(spark, "staff_history")
    target = staff_target(spark, os.path.join(run, "staff"))
    copy_into(target, csv_files(spark, tables_dir), parse_staff_csv, os.path.join(run, "load1"),
              on_error="continue")
    history = target.ledger().filter(F.col("last_load_time") >= wall_time(start_time))
    return history.select(*FILE_KEY, "status", "row_count", "error_count", "first_error_line",
                          "pipe_name", "last_load_time")


def load_and_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stage's current CSV files and purge those that loaded completely.

    The stage listing is versioned: the purge writes the next listing
    without the LOADED files, only after the rows and the ledger are written.
    Returns the CSV files still staged, with their status and error count.
    """
    run = new_run_dir(spark, "staff_purge")
    listing = write_table(stg.current_files(stage_listing(spark, tables_dir)).withColumnRenamed(
        "file_modified", "last_modified"), os.path.join(run, "stage/v=1"))
    target = staff_target(spark, os.path.join(run, "staff"))
    csv = stg.file_versions(listing, ["csv"])
    result = copy_into(target, csv, parse_staff_csv, os.path.join(run, "load1"), on_error="continue")
    purged = result.files.filter(F.col("status") == "LOADED").select("file_name")
    remaining = write_table(listing.join(purged, "file_name", "left_anti"), os.path.join(run, "stage/v=2"))
    return (stg.file_versions(remaining, ["csv"]).select(*FILE_KEY)
            .join(result.files, FILE_KEY).select("file_name", "status", "error_count"))


# ---------------------------------------------------------------------------
# Looking at staged files without loading them

def positional_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files read in place by field position, raw: no trimming, NULL only for empty fields."""
    records = stg.delimited_records(csv_files(spark, tables_dir))
    fields = []
    for i in range(8):
        raw = F.get(F.col("raw_fields"), i)
        fields.append(F.when(raw != "", stg.unquote(raw, trim=False)).alias(f"c{i + 1}"))
    return records.select(*FILE_KEY, "line_number", F.col("n_fields").cast("int"), *fields)


def files_matching_pattern(spark: SparkSession, tables_dir: str,
                           pattern: str = "staff/2024/.*[.]csv") -> DataFrame:
    """Data record counts of every file version whose whole name matches ``pattern``."""
    chosen = stg.matching_files(stg.file_versions(stage_listing(spark, tables_dir)), pattern)
    counts = (stg.file_lines(chosen).filter(F.col("line_number") > 1)
              .groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("record_count")))
    return (chosen.select(*FILE_KEY).join(counts, FILE_KEY, "left")
            .select(*FILE_KEY, F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count")))


def stage_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per staged file: UTF-8 size, MD5 and modification time (empty files too)."""
    current = stg.current_files(stage_listing(spark, tables_dir))
    return current.select("file_name", F.octet_length("content").cast("bigint").alias("size"),
                          F.md5(F.col("content")).alias("md5"), F.col("file_modified").alias("last_modified"))


def _external_rows(files: DataFrame) -> DataFrame:
    """Records of CSV files as an object ``value`` of c1..cN plus typed columns."""
    records = stg.delimited_records(files)
    values = F.transform(F.col("raw_fields"), lambda x: F.when(stg.unquote(x) != "", stg.unquote(x)))
    keys = F.transform(F.sequence(F.lit(1), F.col("n_fields")), lambda i: F.concat(F.lit("c"), i.cast("string")))
    value = F.parse_json(F.to_json(F.map_from_arrays(keys, values)))

    def c(i: int):
        return F.get(values, i - 1)

    return records.select(*FILE_KEY, "line_number", value.alias("value"),
                          convert(F.trim(c(1)), "bigint").alias("empno"), c(2).alias("ename"),
                          convert(F.trim(c(5)), "date").alias("hiredate"),
                          convert(F.trim(c(6)), "decimal(7,2)").alias("sal"))


def external_staff_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-only table over the stage's current CSV files, bad records included."""
    rows = _external_rows(stg.current_files(stage_listing(spark, tables_dir), ["csv"]))
    return rows.select("file_name", "line_number", "value", "empno", "ename", "hiredate", "sal")


def listing_as_of(stage: DataFrame, before: dt.datetime | None = None,
                  formats: list[str] | None = None) -> DataFrame:
    """Per file name, the latest version delivered before ``before`` (all when None)."""
    rows = stage if before is None else stage.filter(F.col("last_modified") < wall_time(before))
    return stg.current_files(rows, formats).select("file_name", "file_modified")


def refresh_registry(registered: DataFrame, listing: DataFrame) -> DataFrame:
    """Registry changes that bring ``registered`` to ``listing``."""
    a = registered.select("file_name", F.col("file_modified").alias("a"))
    b = listing.select("file_name", F.col("file_modified").alias("b"))
    joined = a.join(b, "file_name", "full_outer")
    action = (F.when(F.col("a").isNull(), "REGISTERED_NEW").when(F.col("b").isNull(), "UNREGISTERED")
              .when(F.col("a") != F.col("b"), "REGISTERED_UPDATE"))
    return (joined.withColumn("action", action).filter(F.col("action").isNotNull())
            .select("file_name", F.coalesce("b", "a").alias("last_modified"), "action"))


def refresh_external_registry(spark: SparkSession, tables_dir: str,
                              registered_before: dt.datetime = dt.datetime(2024, 1, 1),
                              removed_before: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    """Refresh a registry holding an older listing to the current one.

    Files whose latest delivery is older than ``removed_before`` count as
    removed from the stage.  The registry is written before and after.
    """
    run = new_run_dir(spark, "external_registry")
    stage = stage_listing(spark, tables_dir)
    registered = write_table(listing_as_of(stage, registered_before), os.path.join(run, "registry/v=1"))
    current = listing_as_of(stage).filter(F.col("file_modified") >= wall_time(removed_before))
    changes = write_table(refresh_registry(registered, current), os.path.join(run, "changes"))
    write_table(current, os.path.join(run, "registry/v=2"))
    return changes


def insert_only_file_stream(spark: SparkSession, tables_dir: str,
                            created_at: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Records of CSV file versions registered after the stream was created.

    The registry first holds the latest version of each CSV file delivered
    before ``created_at``; a refresh registers the latest version of every
    file.  The stream returns the data lines of newly registered versions,
    and its offset (the registry version it has read) moves past them.
    """
    run = new_run_dir(spark, "insert_only_stream")
    stage = stage_listing(spark, tables_dir)
    before = write_table(listing_as_of(stage, created_at, ["csv"]), os.path.join(run, "registry/v=1"))
    after = write_table(listing_as_of(stage, None, ["csv"]), os.path.join(run, "registry/v=2"))
    new = after.join(before, FILE_KEY, "left_anti")
    files = stg.file_versions(stage, ["csv"]).join(new, FILE_KEY, "left_semi")
    rows = _external_rows(files).select(*FILE_KEY, "line_number", "empno", "ename")
    out = write_table(rows, os.path.join(run, "consumed"))
    spark.createDataFrame([(2,)], "registry_version int").write.parquet(os.path.join(run, "offset"))
    return out


# ---------------------------------------------------------------------------
# XML

def parse_staff_xml(files: DataFrame) -> DataFrame:
    """ROW elements of staff XML files as typed records; a bad value is an error."""
    rows = stg.xml_elements(files, "ROW")
    tags = [c.name.upper() for c in STAFF_COLUMNS]
    keep = [*FILE_KEY, "row_number"]
    texts = evaluate_once(rows, keep, {f"_x{i}": stg.xml_child_text(F.col("element"), "ROW", t)
                                       for i, t in enumerate(tags)})
    values = [F.col(f"_x{i}") for i in range(len(tags))]
    typed, checks = [], []
    for value, spec in zip(values, STAFF_COLUMNS, strict=True):
        if spec.data_type == "string":
            typed.append(value.alias(spec.name))
            continue
        out = convert(F.trim(value), spec.data_type)
        typed.append(out.alias(spec.name))
        checks.append(F.when(value.isNotNull() & out.isNull(),
                             F.struct(F.lit(spec.name).alias("column_name"), F.lit("cast").alias("error_kind"),
                                      value.alias("raw_value"))))
    errors = F.filter(F.array(*checks), lambda e: e.isNotNull())
    computed = {spec.name: t for spec, t in zip(STAFF_COLUMNS, typed, strict=True)}
    computed["errors"] = errors
    return evaluate_once(texts, keep, computed)


def load_staff_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every staged staff XML file version (one-row files included)."""
    run = new_run_dir(spark, "staff_xml")
    target = staff_target(spark, os.path.join(run, "staff"), XML_LINEAGE)
    files = stg.file_versions(stage_listing(spark, tables_dir), ["xml"])
    result = copy_into(target, files, parse_staff_xml, os.path.join(run, "load1"), on_error="continue",
                       lineage=[n for n, _ in XML_LINEAGE])
    return _output(result.loaded, XML_LINEAGE)


def strict_salary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary total of every CSV and XML staff file version; one value that is no number fails the file."""
    files = stg.file_versions(stage_listing(spark, tables_dir), ["csv", "xml"])
    position = STAFF_FIELDS.index("sal")
    records = stg.delimited_records(files.filter(F.col("file_format") == "csv"))
    fields = field_values(F.col("raw_fields"), position + 1)
    elements = stg.xml_elements(files.filter(F.col("file_format") == "xml"), "ROW")
    values = records.select(*FILE_KEY, F.col("line_number").alias("place"), fields[position].alias("value")).unionByName(
        elements.select(*FILE_KEY, F.col("row_number").alias("place"),
                        F.trim(stg.xml_child_text(F.col("element"), "ROW", "SAL")).alias("value")))
    return strict_totals(files, values, "place").withColumnRenamed("total", "total_sal")


def stage_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and date in the file name: files, repeated deliveries, files that are now empty, and the last arrival.

    The date is the eight characters after the first underscore of the name behind the
    last slash; NULL if these are no calendar date.
    """
    name = F.element_at(F.split("file_name", "/"), -1)
    digits = F.when(F.position(F.lit("_"), name) > 0, F.substr(name, F.position(F.lit("_"), name) + 1, F.lit(8)))
    date = F.when(digits.rlike("^[0-9]{8}$"), F.try_to_date(digits, "yyyyMMdd"))
    files = read_table(spark, tables_dir, "stage_files").groupBy("file_name").agg(
        F.count("*").alias("deliveries"), F.max_by(F.col("content") == "", "last_modified").alias("is_empty"),
        F.max("last_modified").alias("last_modified"))
    return files.groupBy(F.split_part("file_name", F.lit("/"), F.lit(1)).alias("feed"), date.alias("delivery_date")).agg(
        F.count("*").alias("files"), F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        F.count_if("is_empty").alias("empty_files"), F.max("last_modified").alias("last_arrival"))


STAGE_DELIVERIES_SQL = r"""
WITH n AS (SELECT file_name, COUNT(*) AS d, arg_max(content = '', last_modified) AS e, MAX(last_modified) AS m,
                  regexp_extract(file_name, '^(?:.*/)?[^/_]*_([^/]{8})[^/]*$', 1) AS t FROM stage_files GROUP BY file_name)
SELECT split_part(file_name, '/', 1) AS feed,
       CASE WHEN regexp_matches(t, '^[0-9]{8}$') THEN CAST(try_strptime(t, '%Y%m%d') AS DATE) END AS delivery_date,
       COUNT(*) AS files, CAST(SUM(d - 1) AS BIGINT) AS redeliveries, COUNT(*) FILTER (e) AS empty_files,
       MAX(m) AS last_arrival
FROM n GROUP BY 1, 2
"""


def refresh_staff_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff master after all staged CSV and XML files: the newest delivered record of an employee updates or adds them.

    Newest is the record of the latest file, then of the greatest file name, then the last
    one in its file.  Exit date and e-mail come from the master alone.  The new master is
    written, and ``rejects`` on the result holds the bad records with file and position.
    """
    run, listing = new_run_dir(spark, "staff_master"), stage_listing(spark, tables_dir)
    records = parse_staff_csv(stg.file_versions(listing, ["csv"])).withColumnRenamed("line_number", "place").unionByName(
        parse_staff_xml(stg.file_versions(listing, ["xml"])).withColumnRenamed("row_number", "place"))
    records = write_table(records, os.path.join(run, "records"))
    rejects = write_table(records.filter(F.size("errors") > 0).select(*FILE_KEY, "place", "errors"), os.path.join(run, "rejects"))
    updated = [c for c in STAFF_FIELDS if c != "empno"]
    newest = records.filter((F.size("errors") == 0) & F.col("empno").isNotNull()).groupBy("empno").agg(
        F.max_by(F.struct(*updated, F.col("file_name").alias("source_file")),
                 F.struct("file_modified", "file_name", "place")).alias("new"))
    merged = read_table(spark, tables_dir, "staff").join(newest, "empno", "full_outer").select("empno", *[
        F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in updated],
        "doe", "email", "new.source_file")
    master = write_table(merged, os.path.join(run, "staff"))
    master.rejects = rejects
    return master


def xml_navigation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root tag, row count and selected values of each XML file, by name and position."""
    files = stg.file_versions(stage_listing(spark, tables_dir), ["xml"])
    doc = F.col("content")

    def text_at(path: str):
        return F.when(F.xpath_boolean(doc, F.lit(f"boolean({path})")), F.xpath_string(doc, F.lit(path)))

    return files.select(
        *FILE_KEY, F.xpath_string(doc, F.lit("name(/*)")).alias("root_tag"),
        F.xpath_int(doc, F.lit("count(/*/ROW)")).alias("rows"),
        text_at("/*/ROW[1]/ENAME").alias("first_ename"),
        convert(F.trim(text_at("/*/ROW[3]/EMPNO")), "bigint").alias("third_empno"),
        F.xpath_boolean(doc, F.lit("boolean(//row)")).alias("lower_case_hit"))


def insert_new_hires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert XML-staged hires missing from staff; omitted columns take defaults.

    Per new empno the first staged occurrence wins.  empno and ename are NOT
    NULL: one violation fails the insert before anything is written.
    """
    staff = read_table(spark, tables_dir, "staff")
    files = stg.file_versions(stage_listing(spark, tables_dir), ["xml"])
    good = parse_staff_xml(files).filter(F.size("errors") == 0)
    fresh = good.filter(F.col("empno").isNotNull()).join(staff.select("empno"), "empno", "left_anti")
    first = (fresh.groupBy("empno")
             .agg(F.min_by(F.struct("ename", "job", "hiredate", "deptno"),
                           F.struct(*FILE_KEY, "row_number")).alias("r"))
             .select("empno", "r.ename", "r.job", "r.hiredate", "r.deptno"))
    unkeyed = good.filter(F.col("empno").isNull()).select("empno", "ename", "job", "hiredate", "deptno")
    inserted = dml.insert_rows(staff, first.unionByName(unkeyed),
                               defaults={"comm": F.lit(0).cast("decimal(7,2)")}, not_null=("empno", "ename"))
    return write_table(inserted, new_run_dir(spark, "staff_insert"))


def ragged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every CSV file version whose field count is not the staff layout's."""
    records = stg.delimited_records(csv_files(spark, tables_dir))
    return (records.filter(F.col("n_fields") != len(STAFF_COLUMNS))
            .select(*FILE_KEY, "line_number", F.col("n_fields").cast("int").alias("n_fields"),
                    F.lit(len(STAFF_COLUMNS)).alias("expected_fields")))


def trimmed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV record in place, fields trimmed and the tokens '', NULL and \\N read as NULL."""
    records = stg.delimited_records(csv_files(spark, tables_dir))
    values = field_values(F.col("raw_fields"), len(STAFF_COLUMNS))
    return records.select(*FILE_KEY, "line_number",
                          *[v.alias(c) for v, c in zip(values, STAFF_FIELDS, strict=True)])
