"""Layout and unload jobs over the shop tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import layout, unload
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table, table_path


def orders_clustered_by_date(spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the orders table clustered by order date; returns the rewritten rows."""
    path = os.path.join(new_run_dir(spark, "cluster_orders"), "shop_orders")
    return layout.cluster_by(read_table(spark, tables_dir, "shop_orders"), "order_date", path, rows_per_file)


def orders_clustered_by_date_and_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the orders so that a filter on order date or on customer alone skips most files; names each row's file."""
    path = os.path.join(new_run_dir(spark, "cluster_orders_by_two"), "shop_orders")
    written = layout.cluster_by_columns(read_table(spark, tables_dir, "shop_orders"), ["order_date", "customer_id"], path)
    return written.select("*", "_metadata.file_name")


def order_file_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit order-date clustering of orders written one file per load month."""
    orders = read_table(spark, tables_dir, "shop_orders")
    path = os.path.join(new_run_dir(spark, "monthly_orders"), "shop_orders")
    monthly = layout.one_file_per_key(orders, F.date_format("_loaded_at", "yyyy-MM"), path)
    return layout.clustering_information(monthly, "order_date")


CLUSTERING_CANDIDATES = ["order_id", "customer_id", "order_date", "status", "updated_at", "_loaded_at"]


def order_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank candidate clustering columns of orders by distinct values."""
    return layout.distinct_value_profile(read_table(spark, tables_dir, "shop_orders"), CLUSTERING_CANDIDATES)


ORDER_KEY_PROFILE_SQL = (
    "WITH p AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS d, COUNT(*) - COUNT({c}) AS nn, COUNT(*) AS t "
        "FROM shop_orders" for c in CLUSTERING_CANDIDATES) + ") "
    "SELECT column_name, CAST(d AS BIGINT) AS distinct_values, CAST(nn AS BIGINT) AS null_rows, "
    "CAST(t AS BIGINT) AS total_rows, d / t AS ratio, "
    "CAST(row_number() OVER (ORDER BY d, column_name) AS INT) AS rank FROM p")


def december_orders_in_place(spark: SparkSession, tables_dir: str,
                             first: dt.date = dt.date(2024, 12, 1), last: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Query the orders Parquet files in place: three typed columns, one month.

    Only the three columns are read, and the date filter is pushed to the
    scan so row groups outside the month are skipped.
    """
    orders = spark.read.parquet(table_path(tables_dir, "shop_orders"))
    d = F.col("order_date").cast("date")
    return (orders.filter((d >= F.lit(first)) & (d <= F.lit(last)))
            .select(F.col("order_id").cast("bigint"), F.col("status").cast("string"), d.alias("order_date")))


DECEMBER_ORDERS_SQL = """
SELECT order_id, status, order_date FROM shop_orders
WHERE order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
"""

# Type names in generated statements, by Spark's type.
COLUMN_TYPES = {
    "tinyint": "NUMBER(38, 0)", "smallint": "NUMBER(38, 0)", "int": "NUMBER(38, 0)", "bigint": "NUMBER(38, 0)",
    "float": "REAL", "double": "REAL", "string": "TEXT", "boolean": "BOOLEAN", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP_NTZ", "timestamp": "TIMESTAMP_LTZ", "binary": "BINARY",
}


def parquet_columns(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Columns of the Parquet files in each folder, with type and extraction expression.

    Only file footers are read, by tasks, and merged: a column that some files lack
    appears too.  Nested columns are reported as VARIANT.
    """
    rows = []
    for table, folder in folders.items():
        for position, field in enumerate(spark.read.option("mergeSchema", "true").parquet(folder).schema, 1):
            kind = field.dataType.simpleString()
            if kind.startswith("decimal"):
                kind = f"NUMBER({field.dataType.precision}, {field.dataType.scale})"
            else:
                kind = COLUMN_TYPES.get(kind, "VARIANT")
            rows.append((table, position, field.name, kind, field.nullable, f"$1:{field.name}::{kind}"))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, type string, nullable boolean, expression string")


def staged_table_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred columns of the shop and staff tables, from which typed selects can be written."""
    return parquet_columns(spark, {name: table_path(tables_dir, name)
                                   for name in ("shop_customers", "payments", "staff", "departments")})


ORDER_SCHEMA = ("order_id bigint, customer_id bigint, order_date date, status string, "
                "updated_at timestamp_ntz, _loaded_at timestamp_ntz")


def orders_csv_round_trip(spark: SparkSession, tables_dir: str, single: bool = False) -> DataFrame:
    """Unload orders to gzip CSV part files and read them back with their types."""
    path = os.path.join(new_run_dir(spark, "unload_orders"), "orders_csv")
    unload.unload_csv(read_table(spark, tables_dir, "shop_orders"), path, single=single,
                      max_records_per_file=500_000)
    return unload.read_unloaded_csv(spark, path, ORDER_SCHEMA)


ORDERS_ROUND_TRIP_SQL = "SELECT * FROM shop_orders"

CUSTOMER_JSON_SCHEMA = ("customer_id bigint, first_name string, last_name string, email string, city string, "
                        "credit_score int")


def customers_json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unload customers as JSON lines (NULL keys omitted) and read them back."""
    path = os.path.join(new_run_dir(spark, "unload_customers"), "customers_json")
    cols = ["customer_id", "first_name", "last_name", "email", "city", "credit_score"]
    customers = read_table(spark, tables_dir, "shop_customers").select(F.struct(*cols).alias("customer"))
    unload.unload_json(customers, path)
    return unload.read_unloaded_json(spark, path, CUSTOMER_JSON_SCHEMA)


CUSTOMERS_JSON_SQL = """
SELECT customer_id, first_name, last_name, email, city, credit_score,
  CAST(6 - (CASE WHEN email IS NULL THEN 1 ELSE 0 END) - (CASE WHEN city IS NULL THEN 1 ELSE 0 END)
         - (CASE WHEN credit_score IS NULL THEN 1 ELSE 0 END) AS INT) AS key_count
FROM shop_customers
"""


def customer_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One object per customer with every chosen column as a member, NULL ones as JSON null."""
    members = ["customer_id", "first_name", "last_name", "email", "phone", "city", "credit_score"]
    customers = read_table(spark, tables_dir, "shop_customers")
    return customers.select("customer_id", F.to_variant_object(F.struct(*members)).alias("customer"))


def payments_parquet_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unload payments to Parquet files and read them back with types intact."""
    path = os.path.join(new_run_dir(spark, "unload_payments"), "payments")
    return unload.unload_parquet(read_table(spark, tables_dir, "payments"), path)


PAYMENTS_ROUND_TRIP_SQL = "SELECT * FROM payments"
