"""Jobs over the HR staff master, departments and the model run log.

Stored procedures that looped over cursors are re-expressed as set-based
updates: one projection decides every row, and counts come from ``observe``.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.functions import dates, macros, udfs
from tidepool.operators import dml
from tidepool.operators.models import write_table
from tidepool.operators.quality import run_column_tests
from tidepool.operators.sequence import number_rows
from tidepool.session import bounded_broadcast, new_run_dir
from tidepool.sources.tables import read_table


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff")


def _view(spark: SparkSession, df: DataFrame, prefix: str) -> str:
    """A uniquely named temp view; jobs drop it once their query is analyzed."""
    name = f"{prefix}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(name)
    return name


# ---------------------------------------------------------------------------
# Updates and schema changes

def raise_department(spark: SparkSession, tables_dir: str, deptno: int = 30) -> DataFrame:
    """``UPDATE staff SET sal = sal * 1.10, comm = sal * 0.05 WHERE deptno = 30``.

    Both assignments read the old salary; results round half away from zero.
    The updated row count is recorded while the new state is written.
    """
    staff = _staff(spark, tables_dir)
    sal = F.col("sal")
    change = dml.update_where(staff, {"sal": F.round(sal * F.lit(Decimal("1.10")), 2),
                                      "comm": F.round(sal * F.lit(Decimal("0.05")), 2)},
                              F.col("deptno") == deptno)
    written = write_table(change.rows, new_run_dir(spark, "staff_raise"))
    result = written.select("empno", "deptno", "sal", "comm")
    result.updated_rows = change.affected()
    return result


RAISE_DEPARTMENT_SQL = """
SELECT empno, deptno,
  CASE WHEN deptno = 30 THEN CAST(round(sal * 1.10, 2) AS DECIMAL(7,2)) ELSE sal END AS sal,
  CASE WHEN deptno = 30 THEN CAST(round(sal * 0.05, 2) AS DECIMAL(7,2)) ELSE comm END AS comm
FROM staff
"""

EVOLVED_STAFF_SCHEMA = (
    "empno bigint, ename string, job string, mgr bigint, hiredate date, sal decimal(9,2), "
    "comm decimal(9,2), deptno bigint, doe date, gratuity bigint")


def evolve_staff_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform staff rows to a new schema: add gratuity, drop email, widen types."""
    return dml.conform_schema(_staff(spark, tables_dir), StructType.fromDDL(EVOLVED_STAFF_SCHEMA))


EVOLVE_STAFF_SQL = """
SELECT empno, ename, job, mgr, hiredate, CAST(sal AS DECIMAL(9,2)) AS sal, CAST(comm AS DECIMAL(9,2)) AS comm,
       CAST(deptno AS BIGINT) AS deptno, doe, CAST(NULL AS BIGINT) AS gratuity FROM staff
"""

# Staff column -> HR target column; the target's declared order follows.
HR_RENAMES = {"empno": "employee_id", "ename": "full_name", "job": "job_title", "mgr": "manager_id",
              "hiredate": "hire_date", "sal": "monthly_salary", "comm": "commission", "deptno": "department_id"}
HR_TARGET_SCHEMA = (
    "department_id int, employee_id bigint, full_name string, job_title string, manager_id bigint, "
    "hire_date date, monthly_salary decimal(9,2), commission decimal(9,2)")


def ingest_into_hr_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append staff to an existing HR table, matching columns by a rename map."""
    schema = StructType.fromDDL(HR_TARGET_SCHEMA)
    path = os.path.join(new_run_dir(spark, "hr_target"), "hr_employees")
    spark.createDataFrame([], schema).write.parquet(path)
    mapped = _staff(spark, tables_dir).withColumnsRenamed(HR_RENAMES).to(schema)
    mapped.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


INGEST_HR_SQL = """
SELECT deptno AS department_id, empno AS employee_id, ename AS full_name, job AS job_title, mgr AS manager_id,
       hiredate AS hire_date, CAST(sal AS DECIMAL(9,2)) AS monthly_salary, CAST(comm AS DECIMAL(9,2)) AS commission
FROM staff
"""


# ---------------------------------------------------------------------------
# Functions, sorts and aggregates

def hire_date_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hire dates as DD-Mon-YYYY and D-MON-YYYY text, parsed back to dates."""
    d = F.col("hiredate")
    short = F.upper(F.date_format(d, "d-MMM-yyyy"))
    return _staff(spark, tables_dir).select(
        "empno", "hiredate", F.date_format(d, "dd-MMM-yyyy").alias("hire_text"), short.alias("short_text"),
        F.to_date(short, "d-MMM-yyyy").alias("parsed"))


HIRE_DATE_TEXTS_SQL = """
SELECT empno, hiredate, strftime(hiredate, '%d-%b-%Y') AS hire_text,
       upper(strftime(hiredate, '%-d-%b-%Y')) AS short_text, hiredate AS parsed FROM staff
"""


def department_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: sorted name list text, sorted distinct jobs, job head-count map.

    A first aggregate by (department, job) keeps the per-department step
    small: it sees one row per job instead of one per employee.
    """
    staff = _staff(spark, tables_dir).filter(F.col("deptno").isNotNull())
    per_job = staff.groupBy("deptno", "job").agg(F.count(F.lit(1)).alias("n"),
                                                 F.collect_list("ename").alias("names"))
    return per_job.groupBy("deptno").agg(
        F.array_join(F.array_sort(F.flatten(F.collect_list("names"))), ", ").alias("names"),
        F.array_sort(F.collect_list("job")).alias("jobs"),
        F.map_from_entries(F.collect_list(F.struct("job", "n"))).alias("job_counts"))


DEPARTMENT_COLLECTIONS_SQL = """
WITH j AS (SELECT deptno, job, COUNT(*) AS n FROM staff WHERE deptno IS NOT NULL GROUP BY 1, 2)
SELECT s.deptno, s.names, j.jobs, j.job_counts FROM
  (SELECT deptno, string_agg(ename, ', ' ORDER BY ename) AS names
   FROM staff WHERE deptno IS NOT NULL GROUP BY deptno) s
JOIN (SELECT deptno, list(job ORDER BY job) AS jobs, map(list(job ORDER BY job), list(n ORDER BY job)) AS job_counts
      FROM j GROUP BY deptno) j ON s.deptno = j.deptno
"""


def staff_by_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff ordered by salary, unknown salaries last, ties by empno, with positions."""
    staff = _staff(spark, tables_dir).select("empno", "sal")
    numbered, _ = number_rows(staff, [F.col("sal").asc_nulls_last(), F.col("empno").asc()], 1, "position")
    return numbered.select("position", "empno", "sal")


STAFF_BY_SALARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sal ASC NULLS LAST, empno) AS BIGINT) AS position, empno, sal FROM staff
"""


def pay_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly pay with its band, and the job family of the title."""
    yearly = (F.col("sal") * 12).cast("decimal(12,2)")
    return _staff(spark, tables_dir).select(
        "empno", "job", yearly.alias("yearly_pay"), macros.salary_band(yearly).alias("salary_band"),
        macros.job_family(F.col("job")).alias("job_family"))


PAY_BANDS_SQL = """
SELECT empno, job, CAST(sal * 12 AS DECIMAL(12,2)) AS yearly_pay,
  CASE WHEN sal * 12 >= 80000 THEN 'High' WHEN sal * 12 >= 60000 THEN 'Medium' ELSE 'Low' END AS salary_band,
  CASE WHEN job IN ('SALESMAN', 'MANAGER') THEN 'Commercial'
       WHEN job IN ('CLERK', 'ANALYST', 'ENGINEER') THEN 'Operations' ELSE 'Other' END AS job_family
FROM staff
"""


# ---------------------------------------------------------------------------
# Data tests

DECLARED_TESTS = (
    ("shop_customers", "customer_id", "unique"), ("shop_customers", "customer_id", "not_null"),
    ("shop_orders", "order_id", "unique"), ("shop_orders", "order_id", "not_null"),
    ("payments", "id", "unique"), ("payments", "id", "not_null"),
    ("staff", "empno", "unique"), ("staff", "empno", "not_null"),
    ("shop_orders", "customer_id", "not_null"), ("payments", "amount", "not_null"),
    ("staff", "sal", "not_null"), ("crm_changes", "cust_id", "unique"),
)


def declared_column_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the declared unique and not-null tests; one row per test."""
    names = {t for t, _, _ in DECLARED_TESTS}
    tables = {n: read_table(spark, tables_dir, n) for n in names}
    return run_column_tests(spark, tables, DECLARED_TESTS)


def _test_sql(table: str, column: str, test: str) -> str:
    if test == "unique":
        failures = (f"(SELECT COUNT(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
                    f"GROUP BY 1 HAVING COUNT(*) > 1))")
    else:
        failures = f"(SELECT COUNT(*) FROM {table} WHERE {column} IS NULL)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test, "
            f"CAST({failures} AS BIGINT) AS failures, CASE WHEN {failures} = 0 THEN 'pass' ELSE 'fail' END AS status")


DECLARED_TESTS_SQL = "\nUNION ALL\n".join(_test_sql(*t) for t in DECLARED_TESTS)


# ---------------------------------------------------------------------------
# User-defined functions

def masked_staff_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff e-mails masked by the scripted (pandas) function."""
    staff = _staff(spark, tables_dir)
    return staff.select("empno", "email", udfs.mask_email(F.col("email")).alias("masked_email"))


MASKED_STAFF_EMAILS_SQL = """
SELECT empno, email, CASE WHEN len(string_split(email, '@')) = 2
  THEN left(string_split(email, '@')[1], 2) || '****@' || string_split(email, '@')[2] ELSE email END AS masked_email
FROM staff
"""


def annual_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL scalar function ``annual_salary`` applied to every employee."""
    view = _view(spark, _staff(spark, tables_dir), "staff")
    fn = udfs.register_annual_salary(spark)
    out = spark.sql(f"SELECT empno, sal, {fn}(sal) AS annual_salary FROM {view}")
    spark.catalog.dropTempView(view)
    return out


ANNUAL_SALARIES_SQL = "SELECT empno, sal, CAST(sal * 12 AS DECIMAL(9,2)) AS annual_salary FROM staff"


def manager_net_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup function ``net_sal`` applied to each employee's manager."""
    view = _view(spark, _staff(spark, tables_dir), "staff")
    fn = udfs.register_net_salary_lookup(spark, view)
    out = spark.sql(f"SELECT empno, mgr, {fn}(mgr) AS manager_net_sal FROM {view}")
    spark.sql(f"DROP TEMPORARY FUNCTION {fn}")  # it reads the view, so both go
    spark.catalog.dropTempView(view)
    return out


MANAGER_NET_SALARIES_SQL = """
SELECT s.empno, s.mgr, CAST(m.sal + COALESCE(m.comm, 0) AS DECIMAL(8,2)) AS manager_net_sal
FROM staff s LEFT JOIN staff m ON m.empno = s.mgr
"""


def department_staff_calls(spark: SparkSession, tables_dir: str, departments: tuple[int, ...] = (10, 30)) -> DataFrame:
    """The table function ``dept_staff`` called with named arguments."""
    view = _view(spark, _staff(spark, tables_dir), "staff")
    fn = udfs.register_department_staff(spark, view)
    calls = " UNION ALL ".join(
        f"SELECT CAST({d} AS INT) AS deptno_arg, * FROM {fn}(p_deptno => {d})" for d in departments)
    out = spark.sql(calls)
    spark.sql(f"DROP TEMPORARY FUNCTION {fn}")
    spark.catalog.dropTempView(view)
    return out


DEPARTMENT_STAFF_SQL = """
SELECT CAST(deptno AS INT) AS deptno_arg, empno, ename, sal FROM staff WHERE deptno IN (10, 30)
"""


# ---------------------------------------------------------------------------
# Procedures as set-based jobs

def gratuity_payout(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 1, 1),
                    empno: int | None = None, deptno: int | None = None) -> DataFrame:
    """Gratuity for leavers with five or more years: round(15 * sal * years / 26).

    ``as_of`` stands in for the current date so results repeat.  The gratuity
    is written back to the whole staff table; ``empno`` and ``deptno`` limit
    only the report.
    """
    staff = _staff(spark, tables_dir)
    years = dates.date_diff("year", F.col("hiredate"), F.lit(as_of))
    eligible = (years >= 5) & F.col("doe").isNotNull()
    gratuity = F.when(eligible, F.round(F.lit(15) * F.col("sal") * years / F.lit(26), 0).cast("bigint"))
    decided = staff.select("*", years.alias("years"), F.when(eligible, "Y").otherwise("N").alias("eligible"),
                           gratuity.alias("gratuity"))
    written = write_table(decided.drop("years", "eligible"), new_run_dir(spark, "gratuity"))
    if empno is not None:
        decided = decided.filter(F.col("empno") == empno)
    if deptno is not None:
        decided = decided.filter(F.col("deptno") == deptno)
    report = decided.select(
        "empno", "years", "eligible",
        F.when(F.col("eligible") == "Y", "Eligible for Gratuity").otherwise("Not eligible for Gratuity")
        .alias("message"), "gratuity")
    report.staff_table = written
    return report


GRATUITY_SQL = """
SELECT empno, CAST(2025 - year(hiredate) AS INT) AS years,
  CASE WHEN 2025 - year(hiredate) >= 5 AND doe IS NOT NULL THEN 'Y' ELSE 'N' END AS eligible,
  CASE WHEN 2025 - year(hiredate) >= 5 AND doe IS NOT NULL THEN 'Eligible for Gratuity'
       ELSE 'Not eligible for Gratuity' END AS message,
  CASE WHEN 2025 - year(hiredate) >= 5 AND doe IS NOT NULL
       THEN CAST(round(15 * sal * (2025 - year(hiredate)) / 26.0, 0) AS BIGINT) END AS gratuity
FROM staff
"""


def net_pay_and_raise(spark: SparkSession, tables_dir: str, department: str = "SALES",
                      percent: int = 15) -> DataFrame:
    """Set net pay for every department's staff, then raise one named department.

    Returns the staff rows; the message with the raised count is attached as
    ``message`` and the new staff state is written.
    """
    staff = _staff(spark, tables_dir)
    depts = bounded_broadcast(read_table(spark, tables_dir, "departments").select("deptno", "dname"), 10_000)
    joined = staff.join(depts, "deptno", "left")
    net = F.when(F.col("dname").isNotNull(),
                 (F.coalesce("sal", F.lit(0)) + F.coalesce("comm", F.lit(0))).cast("decimal(8,2)"))
    with_net = joined.withColumn("net_sal", net)
    factor = F.lit(Decimal(100 + percent) / Decimal(100))
    change = dml.update_where(with_net.withColumn("new_sal", F.col("sal")),
                              {"new_sal": F.round(F.col("sal") * factor, 2)},
                              F.col("dname") == department)
    table = change.rows.select(*(F.col("new_sal").alias("sal") if c == "sal" else c for c in staff.columns), "net_sal")
    written = write_table(table, new_run_dir(spark, "net_pay"))
    report = written.select("empno", "deptno", "net_sal", F.col("sal").alias("new_sal"))
    report.message = f"Updated {change.affected()} employees in {department}"
    report.staff_table = written
    return report


NET_PAY_SQL = """
SELECT s.empno, s.deptno,
  CASE WHEN d.deptno IS NOT NULL THEN CAST(COALESCE(s.sal, 0) + COALESCE(s.comm, 0) AS DECIMAL(8,2)) END AS net_sal,
  CASE WHEN d.dname = 'SALES' THEN CAST(round(s.sal * 1.15, 2) AS DECIMAL(7,2)) ELSE s.sal END AS new_sal
FROM staff s LEFT JOIN departments d ON d.deptno = s.deptno
"""

SALARY_RULE_CODE = -20002
SALARY_RULE_MESSAGE = "-20002----Employee salary is <1000.."
SUCCESS_MESSAGE = "procedure completed successfully"


class RuleViolation(RuntimeError):
    def __init__(self, code: int, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


def salary_rule_check(spark: SparkSession, tables_dir: str, requested: DataFrame | None = None,
                      strict: bool = False) -> DataFrame:
    """Coded error for salaries under 1,000, else a success message, per requested empno.

    Every requested empno must find exactly one staff row (``SELECT INTO``).
    In strict mode the first coded error is raised instead of returned.
    """
    staff = _staff(spark, tables_dir)
    requested = (staff.select("empno") if requested is None else requested.select("empno")).distinct()
    matches = staff.groupBy("empno").agg(F.count(F.lit(1)).alias("rows"))
    checked = requested.join(matches, "empno", "left")
    if not checked.filter(F.coalesce(F.col("rows"), F.lit(0)) != 1).isEmpty():
        raise LookupError("a requested empno matches no row or several rows")
    found = requested.join(staff.select("empno", "sal"), "empno")
    failing = F.col("sal") < 1000
    result = found.select("empno",
                          F.when(failing, F.lit(SALARY_RULE_CODE)).cast("int").alias("error_code"),
                          F.when(failing, F.lit(SALARY_RULE_MESSAGE)).otherwise(F.lit(SUCCESS_MESSAGE)).alias("result"))
    if strict:
        first = result.filter(F.col("error_code").isNotNull()).orderBy("empno").limit(1).collect()
        if first:
            raise RuleViolation(SALARY_RULE_CODE, SALARY_RULE_MESSAGE)
    return result


SALARY_RULE_SQL = f"""
SELECT empno, CASE WHEN sal < 1000 THEN -20002 END AS error_code,
       CASE WHEN sal < 1000 THEN '{SALARY_RULE_MESSAGE}' ELSE '{SUCCESS_MESSAGE}' END AS result FROM staff
"""


# ---------------------------------------------------------------------------
# Seeds

def load_seed(spark: SparkSession, path: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """A CSV seed with a header: types inferred, then ``column_types`` forced."""
    seed = spark.read.option("header", True).option("inferSchema", True).csv(path)
    for column, data_type in (column_types or {}).items():
        seed = seed.withColumn(column, F.col(column).cast(data_type))
    return seed


def department_headcount(seed: DataFrame, staff: DataFrame) -> DataFrame:
    """Seed rows with their staff head-count and leavers (0 when none)."""
    counts = (staff.filter(F.col("deptno").isNotNull()).groupBy("deptno")
              .agg(F.count(F.lit(1)).alias("headcount"), F.count("doe").alias("leavers")))
    return (seed.join(counts, "deptno", "left")
            .select("deptno", "dname", "loc", "budget",
                    F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"),
                    F.coalesce("leavers", F.lit(0)).cast("bigint").alias("leavers")))


# ---------------------------------------------------------------------------
# Run log

def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: model, start, end, duration in seconds and state."""
    log = read_table(spark, tables_dir, "run_log")
    started = F.min(F.when(F.col("audit_type") == "started", F.col("created_date")))
    ended = F.max(F.when(F.col("audit_type") == "ended", F.col("created_date")))
    runs = log.groupBy("invocation_id").agg(F.min("model_name").alias("model_name"),
                                            started.alias("started_at"), ended.alias("ended_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at"))
    return runs.select("invocation_id", "model_name", "started_at", "ended_at",
                       (micros / F.lit(1_000_000.0)).alias("duration_seconds"),
                       F.when(F.col("ended_at").isNotNull(), "SUCCEEDED").otherwise("INCOMPLETE").alias("state"))


RUN_DURATIONS_SQL = """
SELECT invocation_id, MIN(model_name) AS model_name,
  MIN(CASE WHEN audit_type = 'started' THEN created_date END) AS started_at,
  MAX(CASE WHEN audit_type = 'ended' THEN created_date END) AS ended_at,
  date_diff('microsecond', MIN(CASE WHEN audit_type = 'started' THEN created_date END),
            MAX(CASE WHEN audit_type = 'ended' THEN created_date END)) / 1000000.0 AS duration_seconds,
  CASE WHEN MAX(CASE WHEN audit_type = 'ended' THEN created_date END) IS NOT NULL
       THEN 'SUCCEEDED' ELSE 'INCOMPLETE' END AS state
FROM run_log GROUP BY invocation_id
"""


def run_times_in_zones(spark: SparkSession, tables_dir: str,
                       zones: tuple[str, str] = ("Asia/Kolkata", "America/Los_Angeles")) -> DataFrame:
    """Run log times (UTC wall time) as wall times in two zones."""
    log = read_table(spark, tables_dir, "run_log")
    t = F.col("created_date")
    return log.select("id", "created_date", dates.to_local_wall_time(t, zones[0]).alias("ist_time"),
                      dates.to_local_wall_time(t, zones[1]).alias("la_time"))


RUN_TIMES_IN_ZONES_SQL = """
SELECT id, created_date,
  CAST(timezone('Asia/Kolkata', timezone('UTC', created_date)) AS TIMESTAMP) AS ist_time,
  CAST(timezone('America/Los_Angeles', timezone('UTC', created_date)) AS TIMESTAMP) AS la_time
FROM run_log
"""


# ---------------------------------------------------------------------------
# Payroll

def department_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly pay of every department's present staff; an unknown salary or commission counts as zero."""
    paid = F.zeroifnull(F.col("sal")) + F.zeroifnull(F.col("comm"))
    earned = F.nullif(F.col("comm"), F.lit(0))
    staff = read_table(spark, tables_dir, "staff").filter(F.col("doe").isNull()).groupBy("deptno").agg(
        F.count("*").alias("headcount"), F.sum(paid).alias("payroll"), F.count(earned).alias("on_commission"),
        F.sum(earned).alias("commission"))

    def money(amount):
        return amount.cast("decimal(38,2)")

    counts = read_table(spark, tables_dir, "departments").select("deptno", "dname").join(staff, "deptno", "left")
    return counts.select(
        "deptno", "dname", F.zeroifnull(F.col("headcount")).alias("headcount"),
        money(F.coalesce("payroll", F.lit(0))).alias("payroll"),
        money(F.round(F.col("payroll") / F.nullif(F.col("headcount"), F.lit(0)), 2)).alias("pay_per_head"),
        F.zeroifnull(F.col("on_commission")).alias("on_commission"),
        money(F.round(F.col("commission") / F.nullif(F.col("on_commission"), F.lit(0)), 2)).alias("avg_commission"))


DEPARTMENT_PAYROLL_SQL = """
WITH s AS (SELECT deptno, COUNT(*) AS n, CAST(SUM(100 * (COALESCE(sal, 0) + COALESCE(comm, 0))) AS HUGEINT) AS p,
                  COUNT(*) FILTER (comm <> 0) AS k, CAST(SUM(100 * comm) AS HUGEINT) AS c
           FROM staff WHERE doe IS NULL GROUP BY deptno)
SELECT deptno, dname, COALESCE(n, 0) AS headcount, CAST(COALESCE(p, 0) / 100 AS DECIMAL(38,2)) AS payroll,
       CAST((2 * p + n) // (2 * n) / 100 AS DECIMAL(38,2)) AS pay_per_head, COALESCE(k, 0) AS on_commission,
       CASE WHEN k > 0 THEN CAST((2 * c + k) // (2 * k) / 100 AS DECIMAL(38,2)) END AS avg_commission
FROM departments LEFT JOIN s USING (deptno)
"""
