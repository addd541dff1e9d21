"""Reports and models over the online shop: customers, orders and payments.

Orders arrive as versions (a newer ``updated_at`` for the same ``order_id``)
and as replayed copies, so every model first decides whether it counts
distinct order ids or reads the latest version of each order.  One reseller
account places a large share of all orders; grouping by customer therefore
always aggregates map-side before any join on the customer key.

Each job takes the folder holding the tables and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.money import cents_to_units, sum_cents_as_units
from tidepool.operators.models import write_table
from tidepool.operators.versions import latest_per_key
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table


def latest_orders(orders: DataFrame) -> DataFrame:
    """Latest version of every order (rows equal in id and time are copies)."""
    return latest_per_key(orders, ["order_id"], "updated_at")


# ---------------------------------------------------------------------------
# Customer report (the flagship model)

def customer_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer with first and latest order date and distinct order count.

    Orders are aggregated per customer before the join, so the customer key is
    unique on both sides of the join however skewed the orders are.  The
    report is written as a table model and read back.
    """
    customers = read_table(spark, tables_dir, "shop_customers")
    orders = read_table(spark, tables_dir, "shop_orders")
    per_customer = (orders.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("most_recent_order_date"),
                         F.count_distinct("order_id").alias("number_of_orders")))
    report = (customers.select("customer_id", "first_name", "last_name")
              .join(per_customer, "customer_id", "left")
              .select("customer_id", "first_name", "last_name", "first_order_date",
                      "most_recent_order_date",
                      F.coalesce("number_of_orders", F.lit(0)).cast("bigint").alias("number_of_orders")))
    return write_table(report, new_run_dir(spark, "customer_orders"))


CUSTOMER_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name,
       MIN(o.order_date) AS first_order_date, MAX(o.order_date) AS most_recent_order_date,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS number_of_orders
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""


# ---------------------------------------------------------------------------
# Star query

def payments_by_country_and_method(spark: SparkSession, tables_dir: str,
                                   year: int = 2024) -> DataFrame:
    """Successful payment totals for one order year by country and method.

    Plan: payments join the latest order versions on ``order_id`` (both sides
    hash-partitioned by it); the result is pre-aggregated per (customer,
    method) before meeting the customer dimension, so the reseller account's
    share of orders never becomes one skewed join partition.
    """
    payments = (read_table(spark, tables_dir, "payments")
                .filter((F.col("status") == "success") & F.col("amount").isNotNull())
                .select(F.col("orderid").alias("order_id"), "paymentmethod", "amount"))
    orders = (latest_orders(read_table(spark, tables_dir, "shop_orders")
                            .select("order_id", "customer_id", "order_date", "updated_at"))
              .filter((F.col("order_date") >= F.lit(dt.date(year, 1, 1)))
                      & (F.col("order_date") < F.lit(dt.date(year + 1, 1, 1)))
                      & F.col("customer_id").isNotNull())
              .select("order_id", "customer_id"))
    per_customer = (payments.join(orders, "order_id")
                    .groupBy("customer_id", "paymentmethod")
                    .agg(F.count(F.lit(1)).alias("payments"),
                         F.sum(F.col("amount").cast("decimal(38,0)")).alias("cents")))
    customers = read_table(spark, tables_dir, "shop_customers").select("customer_id", "country_code")
    return (per_customer.join(customers, "customer_id")
            .groupBy("country_code", "paymentmethod")
            .agg(F.sum("payments").cast("bigint").alias("payments"),
                 cents_to_units(F.sum("cents")).alias("amount")))


PAYMENTS_BY_COUNTRY_SQL = """
WITH o AS (SELECT * FROM shop_orders
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT c.country_code, p.paymentmethod, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(CAST(SUM(p.amount) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS amount
FROM payments p JOIN o ON p.orderid = o.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE p.status = 'success' AND p.amount IS NOT NULL
  AND o.order_date >= DATE '2024-01-01' AND o.order_date < DATE '2025-01-01'
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Semi and anti joins

def customers_with_successful_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers having at least one order with a successful payment (EXISTS)."""
    paid = (read_table(spark, tables_dir, "payments").filter(F.col("status") == "success")
            .select(F.col("orderid").alias("order_id")))
    buyers = (read_table(spark, tables_dir, "shop_orders").select("order_id", "customer_id")
              .join(paid, "order_id", "left_semi")
              .select("customer_id").distinct())
    return (read_table(spark, tables_dir, "shop_customers")
            .select("customer_id", "first_name", "last_name")
            .join(buyers, "customer_id", "left_semi"))


CUSTOMERS_WITH_SUCCESSFUL_PAYMENT_SQL = """
SELECT c.customer_id, c.first_name, c.last_name FROM shop_customers c
WHERE EXISTS (SELECT 1 FROM shop_orders o JOIN payments p ON p.orderid = o.order_id
              WHERE o.customer_id = c.customer_id AND p.status = 'success')
"""


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose order id matches no order row (reconciliation)."""
    orders = read_table(spark, tables_dir, "shop_orders").select(F.col("order_id").alias("orderid"))
    return (read_table(spark, tables_dir, "payments")
            .select("id", "orderid", "paymentmethod", "status", "amount", "created")
            .join(orders, "orderid", "left_anti")
            .select("id", "orderid", "paymentmethod", "status", "amount", "created"))


ORPHAN_PAYMENTS_SQL = """
SELECT id, orderid, paymentmethod, status, amount, created FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.orderid)
"""


# ---------------------------------------------------------------------------
# Aggregations

def payment_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of whole-table payment statistics (partial then final aggregate)."""
    p = read_table(spark, tables_dir, "payments")
    return p.agg(F.count(F.lit(1)).alias("rows"), F.count("amount").alias("amounts"),
                 F.sum("amount").cast("bigint").alias("total"),
                 (F.sum("amount") / F.count("amount")).cast("double").alias("average"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))


PAYMENT_STATISTICS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(amount) AS BIGINT) AS amounts,
       CAST(SUM(amount) AS BIGINT) AS total, CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS average,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount FROM payments
"""


def frequent_buyers(spark: SparkSession, tables_dir: str, min_orders: int = 10) -> DataFrame:
    """Customers with at least ``min_orders`` distinct orders (HAVING)."""
    return (read_table(spark, tables_dir, "shop_orders")
            .filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
            .filter(F.col("orders") >= min_orders))


FREQUENT_BUYERS_SQL = """
SELECT customer_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       MIN(order_date) AS first_date, MAX(order_date) AS last_date
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING COUNT(DISTINCT order_id) >= 10
"""


def payment_method_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment method: rows, distinct orders and distinct (order, amount) pairs."""
    return (read_table(spark, tables_dir, "payments").groupBy("paymentmethod")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("orderid").alias("distinct_orders"),
                 F.count_distinct("orderid", "amount").alias("distinct_order_amounts")))


def payment_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of distinct payment status values, as stored."""
    return read_table(spark, tables_dir, "payments").select("status").distinct()


PAYMENT_METHOD_DISTINCT_SQL = """
SELECT paymentmethod, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(COUNT(DISTINCT orderid) AS BIGINT) AS distinct_orders,
       CAST(COUNT(DISTINCT CASE WHEN orderid IS NOT NULL AND amount IS NOT NULL
                           THEN (orderid, amount) END) AS BIGINT) AS distinct_order_amounts
FROM payments GROUP BY paymentmethod
"""

PAYMENT_METHODS = ("credit_card", "bank_transfer", "coupon", "gift_card")


def payment_split_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, conditional sums of cents by method and of successful payments."""
    p = read_table(spark, tables_dir, "payments")
    sums = [F.sum(F.when(F.col("paymentmethod") == m, F.col("amount"))).cast("bigint").alias(f"{m}_amount")
            for m in PAYMENT_METHODS]
    success = F.sum(F.when(F.col("status") == "success", F.col("amount"))).cast("bigint").alias("success_amount")
    return p.groupBy("orderid").agg(*sums, success)


PAYMENT_SPLIT_SQL = """
SELECT orderid,
  CAST(SUM(CASE WHEN paymentmethod = 'credit_card' THEN amount END) AS BIGINT) AS credit_card_amount,
  CAST(SUM(CASE WHEN paymentmethod = 'bank_transfer' THEN amount END) AS BIGINT) AS bank_transfer_amount,
  CAST(SUM(CASE WHEN paymentmethod = 'coupon' THEN amount END) AS BIGINT) AS coupon_amount,
  CAST(SUM(CASE WHEN paymentmethod = 'gift_card' THEN amount END) AS BIGINT) AS gift_card_amount,
  CAST(SUM(CASE WHEN status = 'success' THEN amount END) AS BIGINT) AS success_amount
FROM payments GROUP BY orderid
"""


def top_customers_by_orders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` customers by distinct orders, ties by id, with their position.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition; the limit is the report itself.
    """
    counts = (read_table(spark, tables_dir, "shop_orders")
              .filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders")))
    top = counts.orderBy(F.col("orders").desc(), F.col("customer_id").asc()).limit(k)
    return top.select(
        F.row_number().over(_window_over_top()).cast("int").alias("position"),
        "customer_id", "orders")


def _window_over_top():
    from pyspark.sql import Window
    # Only the k rows of the limited result are ordered here.
    return Window.orderBy(F.col("orders").desc(), F.col("customer_id").asc())


TOP_CUSTOMERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY orders DESC, customer_id) AS INT) AS position, customer_id, orders
FROM (SELECT customer_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders FROM shop_orders
      WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY orders DESC, customer_id LIMIT 10)
"""


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue of successful payments, payment counts and paid orders."""
    p = read_table(spark, tables_dir, "payments").filter(F.col("status") == "success")
    return (p.groupBy(F.trunc("created", "month").alias("month"))
            .agg(F.coalesce(sum_cents_as_units(F.col("amount")), F.lit(0).cast("decimal(38,2)"))
                 .cast("decimal(38,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("orderid").alias("paid_orders")))


REVENUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created) AS DATE) AS month,
       CAST(COALESCE(CAST(SUM(amount) AS DECIMAL(38,0)) * 0.01, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS payments, CAST(COUNT(DISTINCT orderid) AS BIGINT) AS paid_orders
FROM payments WHERE status = 'success' GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Order payments model

def staged_payments(payments: DataFrame) -> DataFrame:
    """Staging model: renamed payment columns, amount in currency units."""
    return payments.select(F.col("id").alias("payment_id"), F.col("orderid").alias("order_id"),
                           F.col("paymentmethod").alias("payment_method"), "status",
                           cents_to_units(F.col("amount")).alias("amount"),
                           F.col("created").alias("created_at"))


def order_payments_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its latest customer and date and its successful payment total.

    The staged payments are kept as the view ``stg_payments``; the final model
    is written as a table.  Payments are summed per order before the join.
    """
    staged = staged_payments(read_table(spark, tables_dir, "payments"))
    staged.createOrReplaceTempView("stg_payments")
    paid = (spark.table("stg_payments").filter(F.col("status") == "success")
            .groupBy("order_id").agg(F.sum("amount").alias("paid")))
    orders = latest_orders(read_table(spark, tables_dir, "shop_orders")
                           .select("order_id", "customer_id", "order_date", "updated_at"))
    model = (orders.join(paid, "order_id", "left")
             .select("order_id", "customer_id", "order_date",
                     F.coalesce("paid", F.lit(0)).cast("decimal(38,2)").alias("amount")))
    return write_table(model, new_run_dir(spark, "order_payments"))


ORDER_PAYMENTS_SQL = """
WITH o AS (SELECT * FROM shop_orders
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
p AS (SELECT orderid, SUM(CAST(amount AS DECIMAL(38,0)) * 0.01) AS paid FROM payments
      WHERE status = 'success' GROUP BY orderid)
SELECT o.order_id, o.customer_id, o.order_date, CAST(COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS amount
FROM o LEFT JOIN p ON p.orderid = o.order_id
"""


# ---------------------------------------------------------------------------
# Filters

def open_orders_of_month(spark: SparkSession, tables_dir: str,
                         statuses: tuple[str, ...] = ("placed", "shipped"),
                         first_day: dt.date = dt.date(2024, 3, 1), last_day: dt.date = dt.date(2024, 3, 31),
                         excluded_customers: tuple[int, ...] = (100001,)) -> DataFrame:
    """IN, BETWEEN, NOT IN and NULL tests; unknown outcomes drop the row."""
    o = read_table(spark, tables_dir, "shop_orders")
    cond = (F.col("status").isin(*statuses)
            & F.col("order_date").between(F.lit(first_day), F.lit(last_day))
            & F.col("customer_id").isNotNull()
            & ~F.col("customer_id").isin(*excluded_customers))
    return o.filter(cond).select("order_id", "customer_id", "order_date", "status", "updated_at")


OPEN_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, status, updated_at FROM shop_orders
WHERE status IN ('placed', 'shipped') AND order_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
  AND customer_id IS NOT NULL AND customer_id NOT IN (100001)
"""


def customers_by_name_pattern(spark: SparkSession, tables_dir: str,
                              first_like: str = "Ka%", last_ilike: str = "%tar%") -> DataFrame:
    """LIKE (case-sensitive) on first name and ILIKE on last name."""
    c = read_table(spark, tables_dir, "shop_customers")
    return (c.filter(F.col("first_name").like(first_like) & F.col("last_name").ilike(last_ilike))
            .select("customer_id", "first_name", "last_name"))


NAME_PATTERN_SQL = """
SELECT customer_id, first_name, last_name FROM shop_customers
WHERE first_name LIKE 'Ka%' AND last_name ILIKE '%tar%'
"""


def payments_above_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments above the exact average amount, via scalar subqueries.

    ``amount > total / n`` is tested as ``amount * n > total`` in decimals, so
    no rounding of the average can move a payment across the line.
    """
    p = read_table(spark, tables_dir, "payments")
    stats = p.agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("total"),
                  F.count("amount").cast("decimal(38,0)").alias("n"))
    total = stats.select("total").scalar()
    n = stats.select("n").scalar()
    return (p.filter(F.col("amount").cast("decimal(38,0)") * n > total)
            .select("id", "orderid", "amount"))


PAYMENTS_ABOVE_AVERAGE_SQL = """
SELECT id, orderid, amount FROM payments
WHERE amount > (SELECT AVG(CAST(amount AS DECIMAL(38,10))) FROM payments)
"""


def customer_orders_by_parameters(spark: SparkSession, tables_dir: str, customer: int = 100001,
                                  since: dt.date = dt.date(2024, 6, 1),
                                  status: str = "completed") -> DataFrame:
    """Orders of one customer chosen by bound parameters, never pasted into SQL text."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return spark.sql(
        "SELECT order_id, order_date, status, updated_at FROM {orders} "
        "WHERE customer_id = :customer AND order_date >= :since AND status = :status",
        args={"customer": customer, "since": since, "status": status}, orders=orders)


ORDERS_BY_PARAMETERS_SQL = """
SELECT order_id, order_date, status, updated_at FROM shop_orders
WHERE customer_id = 100001 AND order_date >= DATE '2024-06-01' AND status = 'completed'
"""


def orders_by_country_and_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest orders per customer country and cleaned status; unknown customers as country NULL.

    Orders are counted per (customer, status) before the customer join, so
    the join sees one row per customer and status.
    """
    latest = latest_orders(read_table(spark, tables_dir, "shop_orders")
                           .select("order_id", "customer_id", "status", "updated_at"))
    per_customer = (latest.select("customer_id", F.lower(F.trim("status")).alias("status"))
                    .groupBy("customer_id", "status").agg(F.count(F.lit(1)).alias("orders")))
    customers = read_table(spark, tables_dir, "shop_customers").select("customer_id", "country_code")
    return (per_customer.join(customers, "customer_id", "left")
            .groupBy("country_code", "status").agg(F.sum("orders").cast("bigint").alias("orders")))


ORDERS_BY_COUNTRY_STATUS_SQL = """
WITH o AS (SELECT * FROM shop_orders
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT c.country_code, lower(trim(o.status)) AS status, CAST(COUNT(*) AS BIGINT) AS orders
FROM o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
GROUP BY 1, 2
"""


def large_successful_payments(spark: SparkSession, tables_dir: str, min_cents: int = 10_000) -> DataFrame:
    """Projection and filter: successful payments of at least ``min_cents``, in currency units."""
    p = read_table(spark, tables_dir, "payments")
    return (p.filter((F.col("status") == "success") & (F.col("amount") >= min_cents))
            .select("id", F.col("orderid").alias("order_id"), "paymentmethod",
                    cents_to_units(F.col("amount")).alias("amount"), "created"))


LARGE_SUCCESSFUL_PAYMENTS_SQL = """
SELECT id, orderid AS order_id, paymentmethod, CAST(CAST(amount AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS amount,
       created FROM payments WHERE status = 'success' AND amount >= 10000
"""


def payment_amount_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arithmetic on payment amounts: units, whole and rounded units, cents part, distance and square."""
    p = read_table(spark, tables_dir, "payments").filter(F.col("amount").isNotNull())
    units = cents_to_units(F.col("amount"))
    return p.select("id", units.alias("amount"),
                    F.floor(units).cast("bigint").alias("floor_units"),
                    F.ceil(units).cast("bigint").alias("ceil_units"),
                    F.round(units, 0).cast("bigint").alias("rounded_units"),
                    (F.col("amount") % 100).cast("int").alias("cents_part"),
                    F.abs(F.col("amount") - 5000).alias("distance_from_50"),
                    F.pow(F.col("amount") / 100.0, 2).alias("units_squared"))


PAYMENT_AMOUNT_BREAKDOWN_SQL = """
SELECT id, CAST(CAST(amount AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS amount,
  CAST(floor(CAST(amount AS DECIMAL(38,0)) * 0.01) AS BIGINT) AS floor_units,
  CAST(ceil(CAST(amount AS DECIMAL(38,0)) * 0.01) AS BIGINT) AS ceil_units,
  CAST(round(CAST(amount AS DECIMAL(38,0)) * 0.01, 0) AS BIGINT) AS rounded_units,
  CAST(amount % 100 AS INT) AS cents_part, abs(amount - 5000) AS distance_from_50,
  power(amount / 100.0, 2) AS units_squared
FROM payments WHERE amount IS NOT NULL
"""


def synthetic_payments(spark: SparkSession, tables_dir: str, seed: int = 42, scale: float = 1.0) -> DataFrame:
    """Synthetic load-test payments shaped like the real ones.

    As many rows as the payments table (times ``scale``), ids from
    ``spark.range`` split over tasks, and amounts, methods and dates drawn
    uniformly within the observed ranges from a seeded hash of the row id.
    """
    from tidepool.functions.synthetic import uniform_int
    p = read_table(spark, tables_dir, "payments")
    stats = p.agg(F.count(F.lit(1)).alias("n"), F.min("amount").alias("lo"), F.max("amount").alias("hi"),
                  F.min("created").alias("first"), F.max("created").alias("last")).first()
    n = int(stats["n"] * scale)
    if n == 0:
        return spark.createDataFrame([], "id bigint, paymentmethod string, amount bigint, created date")
    row = F.col("id")
    days = (stats["last"] - stats["first"]).days
    methods = F.array(*[F.lit(m) for m in PAYMENT_METHODS])
    return spark.range(n).select(
        "id", F.element_at(methods, uniform_int(1, len(PAYMENT_METHODS), row, seed, "method").cast("int")).alias("paymentmethod"),
        uniform_int(stats["lo"] or 0, stats["hi"] or 0, row, seed, "amount").alias("amount"),
        F.date_add(F.lit(stats["first"]), uniform_int(0, days, row, seed, "created").cast("int")).alias("created"))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and successful payments of every customer, zero for those who never paid; written as a table.

    Payments are summed per order and orders per customer before the joins, so a customer
    with very many orders is one row in the last.
    """
    orders = read_table(spark, tables_dir, "shop_orders").groupBy("order_id").agg(
        F.max_by("customer_id", "updated_at").alias("customer_id"))
    paid = read_table(spark, tables_dir, "payments").filter(F.col("status") == "success").groupBy(
        F.col("orderid").alias("order_id")).agg(F.sum("amount").alias("cents"), F.max("created").alias("last_payment"),
                                                F.lit(True).alias("paid"))
    totals = orders.join(paid, "order_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.count("paid").alias("paid_orders"), F.sum("cents").alias("cents"),
        F.max("last_payment").alias("last_payment"))
    value = read_table(spark, tables_dir, "shop_customers").select("customer_id").join(totals, "customer_id", "left").select(
        "customer_id", F.zeroifnull(F.col("orders")).alias("orders"), F.zeroifnull(F.col("paid_orders")).alias("paid_orders"),
        (F.zeroifnull(F.col("cents")).cast("decimal(34,0)") / 100).cast("decimal(38,2)").alias("lifetime_value"), "last_payment")
    return write_table(value, new_run_dir(spark, "customer_lifetime_value"))


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH o AS (SELECT order_id, arg_max_null(customer_id, updated_at) AS customer_id FROM shop_orders GROUP BY order_id),
p AS (SELECT orderid, SUM(amount) AS cents, MAX(created) AS last_payment FROM payments WHERE status = 'success' GROUP BY orderid)
SELECT c.customer_id, COUNT(o.order_id) AS orders, COUNT(p.orderid) AS paid_orders,
       CAST(COALESCE(SUM(cents), 0) / 100 AS DECIMAL(38,2)) AS lifetime_value, MAX(last_payment) AS last_payment
FROM shop_customers c LEFT JOIN o ON o.customer_id = c.customer_id LEFT JOIN p ON p.orderid = o.order_id
GROUP BY c.customer_id
"""
