import os

import pytest

from tests.oracle import assert_matches_sql
from tidepool.plans import customers, orders, shop

CASES = [
    (orders.order_status_transitions, orders.ORDER_STATUS_TRANSITIONS_SQL),
    (orders.daily_order_calendar, orders.DAILY_ORDER_CALENDAR_SQL),
    (customers.clean_contacts, customers.CLEAN_CONTACTS_SQL),
    (shop.orders_by_country_and_status, shop.ORDERS_BY_COUNTRY_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_matches_sql(job(spark, odd), sql, odd)


def test_ragged_and_trimmed_scans(spark, tables_dir):
    import pandas as pd
    from tests import staff_csv_reference as ref
    from tidepool.plans import staging
    stage = pd.read_parquet(os.path.join(tables_dir, "stage_files.parquet"))
    records = list(ref.records(stage))
    ragged = {(a, b, c): len(f) for a, b, c, f in records if len(f) != 8}
    got = {(r.file_name, r.file_modified, r.line_number): r.n_fields for r in staging.ragged_records(spark, tables_dir).collect()}
    assert got == ragged
    trimmed = {(r.file_name, r.file_modified, r.line_number): tuple(r)[3:] for r in staging.trimmed_fields(spark, tables_dir).collect()}
    for a, b, c, fields in records:
        want = [ref.unquote(raw) for raw, _ in fields[:8]] + [None] * (8 - len(fields))
        want = tuple(None if w in ("", "NULL", "\\N") else w for w in want)
        assert trimmed[(a, b, c)] == want


MORE = [
    (shop.large_successful_payments, shop.LARGE_SUCCESSFUL_PAYMENTS_SQL),
    (shop.payment_amount_breakdown, shop.PAYMENT_AMOUNT_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_match_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_distinct_contacts(spark, tables_dir):
    from tidepool.plans import crm
    assert_matches_sql(crm.distinct_contact_emails(spark, tables_dir), crm.DISTINCT_CONTACT_EMAILS_SQL, tables_dir)


def test_synthetic_payments_are_partition_independent(spark, tables_dir):
    import datetime as dt
    from pyspark.sql import functions as F
    from tidepool.functions.synthetic import uniform_int
    a = spark.range(0, 2000, 1, 1).select("id", uniform_int(3, 9, F.col("id"), 7, "x").alias("v"))
    b = spark.range(0, 2000, 1, 7).select("id", uniform_int(3, 9, F.col("id"), 7, "x").alias("v"))
    assert sorted(a.collect()) == sorted(b.collect())
    values = [r.v for r in a.collect()]
    assert set(values) == set(range(3, 10))
    out = shop.synthetic_payments(spark, tables_dir)
    real = spark.read.parquet(os.path.join(tables_dir, "payments.parquet"))
    stats = real.agg(F.min("amount"), F.max("amount"), F.min("created"), F.max("created")).first()
    assert out.count() == real.count()
    got = out.agg(F.min("amount"), F.max("amount"), F.min("created"), F.max("created")).first()
    assert stats[0] <= got[0] and got[1] <= stats[1] and stats[2] <= got[2] and got[3] <= stats[3]
    assert {r.paymentmethod for r in out.select("paymentmethod").distinct().collect()} == set(shop.PAYMENT_METHODS)
