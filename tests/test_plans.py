import pytest

from tests.plan_checks import assert_no_pair_joins, formatted_plan, python_evaluated
from tidepool.plans import crm, customers, documents, hr, orders, shop, staging

LAZY_JOBS = [
    shop.payments_by_country_and_method, shop.customers_with_successful_payment, shop.orphan_payments,
    shop.frequent_buyers, shop.payment_split_by_method, shop.top_customers_by_orders, shop.revenue_by_month,
    shop.open_orders_of_month, shop.payments_above_average, shop.orders_by_country_and_status,
    crm.snapshot_changes, crm.standard_stream, crm.state_as_of, crm.contact_emails,
    customers.likely_duplicate_customers, customers.customers_by_mapped_role, customers.clean_contacts,
    orders.order_status_history, orders.calendar_facts, orders.daily_order_calendar,
    hr.department_collections, hr.manager_net_salaries, hr.department_staff_calls, hr.run_durations,
    staging.validation_errors, staging.positional_fields, documents.top_level_keys, documents.inferred_schema,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_pairwise_joins_and_no_python(spark, small_tables_dir, job):
    df = job(spark, small_tables_dir)
    assert_no_pair_joins(df)
    assert not python_evaluated(df)


def test_only_the_scripted_mask_runs_python(spark, small_tables_dir):
    assert python_evaluated(hr.masked_staff_emails(spark, small_tables_dir))


@pytest.mark.parametrize("job,pushed", [
    (shop.payments_by_country_and_method, "EqualTo(status,success)"),
    (shop.open_orders_of_month, "In(status, [placed,shipped])"),
    (crm.standard_stream, "LessThanOrEqual(_version,2000)"),
    (shop.customer_orders_by_parameters, "EqualTo(customer_id,100001)"),
])
def test_filters_reach_the_scan(spark, small_tables_dir, job, pushed):
    assert pushed in formatted_plan(job(spark, small_tables_dir))


def test_scan_reads_only_needed_columns(spark, small_tables_dir):
    from tidepool.plans import layout
    plan = formatted_plan(layout.december_orders_in_place(spark, small_tables_dir))
    assert "ReadSchema: struct<order_id:bigint,order_date:date,status:string>" in plan
    assert "GreaterThanOrEqual(order_date,2024-12-01)" in plan


def test_parse_tokenizes_each_line_once_under_filters(spark, small_tables_dir):
    from pyspark.sql import functions as F
    from tests.plan_checks import physical_plan
    parsed = staging.parse_staff_csv(staging.csv_files(spark, small_tables_dir))
    assert physical_plan(parsed.filter(F.size("errors") > 0)).count("regexp_extract_all") == 1
    assert physical_plan(staging.validation_errors(spark, small_tables_dir)).count("regexp_extract_all") == 1
