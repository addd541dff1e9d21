import os

import pytest

from tests.oracle import assert_matches_sql
from tidepool.operators.refresh import DynamicTable
from tidepool.plans import customers
from tidepool.sources.tables import read_table

CASES = [
    (customers.customers_per_email_domain, customers.EMAIL_DOMAINS_SQL),
    (customers.email_and_phone_checks, customers.EMAIL_AND_PHONE_SQL),
    (customers.likely_duplicate_customers, customers.LIKELY_DUPLICATES_SQL),
    (customers.constant_masked_customers, customers.CONSTANT_MASKED_SQL),
    (customers.partially_masked_phones, customers.PARTIAL_PHONES_SQL),
    (customers.hashed_emails, customers.HASHED_EMAILS_SQL),
    (customers.customers_by_mapped_role, customers.MAPPED_ROLE_SQL),
    (customers.customers_by_static_rule, customers.STATIC_RULE_SQL),
    (customers.governed_country_summary, customers.GOVERNED_SUMMARY_SQL),
    (customers.customer_keys_in_batches, customers.CUSTOMER_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_duplicates_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert_matches_sql(customers.likely_duplicate_customers(spark, odd), customers.LIKELY_DUPLICATES_SQL, odd)


def test_surrogates_preserve_the_report(spark, tables_dir):
    from tidepool.plans import shop
    masked = customers.surrogate_keyed_report(spark, tables_dir)
    real = shop.customer_orders_report(spark, tables_dir)
    ids = [r[0] for r in masked.select("masked_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    key = ["first_name", "last_name", "number_of_orders"]
    assert sorted(masked.select(*key).collect()) == sorted(real.select(*key).collect())


def test_surrogate_map_is_stable_and_extends(spark, tmp_path):
    ids = spark.createDataFrame([(i,) for i in [5, 3, 9, 1]], "id long")
    m = customers.SurrogateMap(str(tmp_path / "map"))
    first = {r.real_id: r.masked_id for r in m.extend(ids, "id").collect()}
    more = spark.createDataFrame([(i,) for i in [3, 7, None]], "id long")
    second = {r.real_id: r.masked_id for r in m.extend(more, "id").collect()}
    assert all(second[k] == v for k, v in first.items())
    assert second[7] == 5 and sorted(second.values()) == [1, 2, 3, 4, 5]


def test_dynamic_table_refresh_reports_changes(spark, tables_dir, tmp_path):
    from pyspark.sql import functions as F
    inputs = {"role_map": read_table(spark, tables_dir, "role_map"),
              "shop_customers": read_table(spark, tables_dir, "shop_customers")}
    table = DynamicTable("role_name", customers.visible_customers_per_role,
                         customers.ROLE_SUMMARY_AFFECTED, str(tmp_path / "dt"))
    before = {r.role_name: r for r in table.build(inputs).collect()}
    table.refresh(inputs)
    assert table.last_refresh["mode"] == "NO_DATA"
    changed = dict(inputs, role_map=inputs["role_map"].filter(
        ~((F.col("role_name") == "sales_asia") & (F.col("country_code") == "IN"))))
    after = {r.role_name: r for r in table.refresh(changed).collect()}
    assert table.last_refresh == {"mode": "INCREMENTAL", "rows_inserted": 1, "rows_deleted": 1}
    full = {r.role_name: r for r in customers.visible_customers_per_role(changed).collect()}
    assert after == full
    assert {k for k in before if before[k] != after.get(k)} == {"sales_asia"}
