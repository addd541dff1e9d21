from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tidepool.functions import udfs
from tidepool.plans import hr

CASES = [
    (hr.raise_department, hr.RAISE_DEPARTMENT_SQL),
    (hr.evolve_staff_schema, hr.EVOLVE_STAFF_SQL),
    (hr.ingest_into_hr_target, hr.INGEST_HR_SQL),
    (hr.hire_date_texts, hr.HIRE_DATE_TEXTS_SQL),
    (hr.department_collections, hr.DEPARTMENT_COLLECTIONS_SQL),
    (hr.staff_by_salary, hr.STAFF_BY_SALARY_SQL),
    (hr.pay_bands, hr.PAY_BANDS_SQL),
    (hr.declared_column_tests, hr.DECLARED_TESTS_SQL),
    (hr.masked_staff_emails, hr.MASKED_STAFF_EMAILS_SQL),
    (hr.annual_salaries, hr.ANNUAL_SALARIES_SQL),
    (hr.manager_net_salaries, hr.MANAGER_NET_SALARIES_SQL),
    (hr.department_staff_calls, hr.DEPARTMENT_STAFF_SQL),
    (hr.gratuity_payout, hr.GRATUITY_SQL),
    (hr.net_pay_and_raise, hr.NET_PAY_SQL),
    (hr.salary_rule_check, hr.SALARY_RULE_SQL),
    (hr.run_durations, hr.RUN_DURATIONS_SQL),
    (hr.run_times_in_zones, hr.RUN_TIMES_IN_ZONES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_scripted_mask_equals_builtin_twin(spark):
    # Made-up addresses for the test, including malformed ones.
    rows = [("ab@x.io",), ("a@x.io",), ("nobody",), ("a@@b",), ("@lead",), (None,), ("  pad@x",), ("x@y@z",)]
    df = spark.createDataFrame(rows, "email string")
    got = df.select(udfs.mask_email(F.col("email")).alias("a"), udfs.mask_email_builtin(F.col("email")).alias("b"))
    pairs = got.collect()
    assert all(r.a == r.b for r in pairs)
    assert [r.a for r in pairs] == ["ab****@x.io", "a****@x.io", "nobody", "a@@b", "****@lead", None,
                                    "  ****@x", "x@y@z"]


def test_gratuity_example_and_scoping(spark, tables_dir):
    full = {r.empno: r for r in hr.gratuity_payout(spark, tables_dir).collect()}
    one = next(iter(full))
    assert hr.gratuity_payout(spark, tables_dir, empno=one).collect()[0] == full[one]
    example = spark.createDataFrame([(Decimal("100000.00"), 6)], "sal decimal(9,2), years int")
    value = example.select(F.round(F.lit(15) * F.col("sal") * F.col("years") / F.lit(26), 0).cast("bigint")).first()[0]
    assert value == 346154


def test_net_pay_message_counts_department(spark, tables_dir):
    result = hr.net_pay_and_raise(spark, tables_dir)
    assert result.message.startswith("Updated ") and result.message.endswith(" employees in SALES")


def test_strict_rule_check_raises(spark, tables_dir):
    with pytest.raises(hr.RuleViolation):
        hr.salary_rule_check(spark, tables_dir, strict=True)
    missing = spark.createDataFrame([(-1,)], "empno bigint")
    with pytest.raises(LookupError):
        hr.salary_rule_check(spark, tables_dir, requested=missing)
    first = spark.read.parquet(f"{tables_dir}/staff.parquet").select("empno").limit(1)
    twice = first.unionAll(first)
    assert hr.salary_rule_check(spark, tables_dir, requested=twice).count() == 1


def test_raise_counts_updated_rows(spark, tables_dir):
    out = hr.raise_department(spark, tables_dir)
    assert out.updated_rows == out.filter("deptno = 30").count() > 0
