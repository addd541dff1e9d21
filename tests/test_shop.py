import pytest

from tests.oracle import assert_matches_sql
from tidepool.plans import shop

CASES = [
    (shop.customer_orders_report, shop.CUSTOMER_ORDERS_SQL),
    (shop.payments_by_country_and_method, shop.PAYMENTS_BY_COUNTRY_SQL),
    (shop.customers_with_successful_payment, shop.CUSTOMERS_WITH_SUCCESSFUL_PAYMENT_SQL),
    (shop.orphan_payments, shop.ORPHAN_PAYMENTS_SQL),
    (shop.payment_statistics, shop.PAYMENT_STATISTICS_SQL),
    (shop.frequent_buyers, shop.FREQUENT_BUYERS_SQL),
    (shop.payment_method_distinct_counts, shop.PAYMENT_METHOD_DISTINCT_SQL),
    (shop.payment_split_by_method, shop.PAYMENT_SPLIT_SQL),
    (shop.top_customers_by_orders, shop.TOP_CUSTOMERS_SQL),
    (shop.revenue_by_month, shop.REVENUE_BY_MONTH_SQL),
    (shop.order_payments_model, shop.ORDER_PAYMENTS_SQL),
    (shop.open_orders_of_month, shop.OPEN_ORDERS_SQL),
    (shop.customers_by_name_pattern, shop.NAME_PATTERN_SQL),
    (shop.payments_above_average, shop.PAYMENTS_ABOVE_AVERAGE_SQL),
    (shop.customer_orders_by_parameters, shop.ORDERS_BY_PARAMETERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_odd_tables(spark, data_root, job, sql):
    import os
    odd = os.path.join(data_root, "odd")
    assert_matches_sql(job(spark, odd), sql, odd)
