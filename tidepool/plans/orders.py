"""Jobs that maintain and reshape the shop's orders table.

Upserts, incremental models, layered models, deletes, CREATE TABLE AS and
type 2 status history.  Every job that changes a table writes the new state
under a fresh run folder and returns it read back from storage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import dates
from tidepool.operators import dml
from tidepool.operators.models import as_view, write_table
from tidepool.operators.scd import scd2_by_timestamp
from tidepool.operators.stored import StoredTable
from tidepool.operators.versions import latest_per_key
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.lateness import LateRowLog

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "updated_at"]


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.select(*ORDER_COLUMNS), ["order_id"], "updated_at", ORDER_COLUMNS[1:])


def _latest_sql(where: str = "TRUE") -> str:
    return (f"SELECT order_id, customer_id, order_date, status, updated_at FROM shop_orders WHERE {where} "
            "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1")


# ---------------------------------------------------------------------------

def upsert_new_orders(spark: SparkSession, tables_dir: str,
                      split: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Merge orders loaded since ``split`` into the target built from earlier loads.

    Matched orders take the source row only when it is newer; unmatched ones
    are inserted.  The merge rewrites only the files that hold updated orders.
    """
    orders = _orders(spark, tables_dir)
    table = StoredTable.create(_latest(orders.filter(F.col("_loaded_at") < dates.wall_time(split))),
                               new_run_dir(spark, "orders_upsert"), ["order_id"])
    source = _latest(orders.filter(F.col("_loaded_at") >= dates.wall_time(split)))
    table.merge(source, update_when=F.col("s.updated_at") > F.col("t.updated_at"))
    return table.read()


UPSERT_NEW_ORDERS_SQL = f"""
WITH t AS ({_latest_sql("_loaded_at < TIMESTAMP '2024-07-01'")}),
s AS ({_latest_sql("_loaded_at >= TIMESTAMP '2024-07-01'")}),
j AS (SELECT t.order_id AS t_id, s.order_id AS s_id, t.updated_at AS t_u, s.updated_at AS s_u,
             t.customer_id AS t_c, s.customer_id AS s_c, t.order_date AS t_d, s.order_date AS s_d,
             t.status AS t_s, s.status AS s_s
      FROM t FULL OUTER JOIN s ON t.order_id = s.order_id),
k AS (SELECT *, (t_id IS NULL OR (s_id IS NOT NULL AND s_u > t_u)) AS take_s FROM j)
SELECT CASE WHEN take_s THEN s_id ELSE t_id END AS order_id,
       CASE WHEN take_s THEN s_c ELSE t_c END AS customer_id,
       CASE WHEN take_s THEN s_d ELSE t_d END AS order_date,
       CASE WHEN take_s THEN s_s ELSE t_s END AS status,
       CASE WHEN take_s THEN s_u ELSE t_u END AS updated_at FROM k
"""


def merge_order_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed of order changes into the orders: cancelled orders go, newer versions replace, unknown ones come.

    Returns every order of both sides with what happened to it and its values after the
    merge, for a deleted order those before.  ``merge_report`` on the result counts the
    inserted, updated and deleted rows.
    """
    table = StoredTable.create(_latest(_orders(spark, tables_dir)),
                               new_run_dir(spark, "orders_merge"), ["order_id"])
    report = table.merge(_latest(read_table(spark, tables_dir, "order_updates")),
                         update_when=F.col("s.updated_at") > F.col("t.updated_at"),
                         delete_when=F.col("s.status") == "cancelled")
    changes = table.changes(report.version)
    deleted = table.read(1).join(changes.where("action = 'deleted'"), "order_id")
    present = table.read().join(changes, "order_id", "left").withColumn("action", F.coalesce("action", F.lit("kept")))
    result = present.unionByName(deleted).select("order_id", "action", *ORDER_COLUMNS[1:])
    result.merge_report = report
    return result


MERGE_ORDER_UPDATES_SQL = f"""
WITH t AS ({_latest_sql()}), s AS ({_latest_sql().replace("shop_orders", "order_updates")}),
j AS (SELECT t, s, CASE WHEN t.order_id IS NULL THEN 'inserted' WHEN s.order_id IS NULL THEN 'kept'
                        WHEN s.status = 'cancelled' THEN 'deleted' WHEN s.updated_at > t.updated_at THEN 'updated'
                        ELSE 'kept' END AS action
      FROM t FULL OUTER JOIN s ON t.order_id = s.order_id),
r AS (SELECT action, CASE WHEN action IN ('inserted', 'updated') THEN s ELSE t END AS o FROM j)
SELECT o.order_id, action, o.customer_id, o.order_date, o.status, o.updated_at FROM r
"""


def late_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows loaded per day, and how many of them arrived more than a day after their update.

    The orders are read as a stream into a table that flags late rows.
    """
    run = new_run_dir(spark, "late_orders")
    log = LateRowLog(spark, stream_table(spark, tables_dir, "shop_orders"), ["order_id", "updated_at"], "updated_at", "_loaded_at",
                     os.path.join(run, "rows"), os.path.join(run, "checkpoint"))
    log.start(available_now=True).awaitTermination()
    return log.rows().groupBy(F.to_date("_loaded_at").alias("load_date")).agg(
        F.count("*").alias("order_rows"), F.count_if("is_late").alias("late_rows"))


LATE_ORDER_COUNTS_SQL = """
SELECT CAST(_loaded_at AS DATE) AS load_date, COUNT(*) AS order_rows,
       COUNT(*) FILTER (_loaded_at > updated_at + INTERVAL 24 HOURS) AS late_rows
FROM (SELECT DISTINCT ON (order_id, updated_at) * FROM shop_orders) GROUP BY 1
"""


def incremental_orders_model(spark: SparkSession, tables_dir: str,
                             first_run_loaded_before: dt.datetime = dt.datetime(2024, 1, 1),
                             lookback: dt.timedelta | None = None) -> DataFrame:
    """Incremental model: a full first build, then only rows above the high-water mark.

    Run 2 takes rows whose ``updated_at`` is greater than the target's
    maximum (minus an optional ``lookback``), keeps the newest per order and
    swaps those keys in; files without any of these keys stay as they are.
    Late rows at or below the mark are missed unless a lookback is given.
    """
    orders = _orders(spark, tables_dir)
    table = StoredTable.create(_latest(orders.filter(F.col("_loaded_at") < dates.wall_time(first_run_loaded_before))),
                               new_run_dir(spark, "orders_incremental"), ["order_id"])
    mark = table.read().agg(F.max("updated_at")).first()[0]
    if lookback is not None and mark is not None:
        mark = mark - lookback
    table.merge(_latest(orders if mark is None else orders.filter(F.col("updated_at") > dates.wall_time(mark))))
    return table.read()


INCREMENTAL_ORDERS_SQL = f"""
WITH t AS ({_latest_sql("_loaded_at < TIMESTAMP '2024-01-01'")}),
d AS ({_latest_sql("updated_at > (SELECT MAX(updated_at) FROM (" + _latest_sql("_loaded_at < TIMESTAMP '2024-01-01'") + "))")})
SELECT * FROM t WHERE order_id NOT IN (SELECT order_id FROM d)
UNION ALL SELECT * FROM d
"""


def staged_orders(orders: DataFrame) -> DataFrame:
    """Staging model: latest version per order, status trimmed and lower-cased."""
    latest = _latest(orders)
    return latest.withColumn("status", F.lower(F.trim("status")))


def monthly_status_mart(staging: DataFrame) -> DataFrame:
    """Mart: orders per month of order date and status."""
    return (staging.filter(F.col("order_date").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("order_month"), "status")
            .agg(F.count(F.lit(1)).alias("orders")))


def layered_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart over the staging model kept as a view, a table, and inline.

    All three must give identical rows; the table-backed mart is returned.
    """
    run = new_run_dir(spark, "order_layers")
    orders = _orders(spark, tables_dir)
    inline = monthly_status_mart(staged_orders(orders))
    as_table = monthly_status_mart(write_table(staged_orders(orders), os.path.join(run, "stg_orders")))
    as_viewed = monthly_status_mart(as_view(spark, staged_orders(orders), "stg_orders"))
    mart = write_table(as_table, os.path.join(run, "mart"))
    for other in (inline, as_viewed):
        if not mart.exceptAll(other).isEmpty() or not other.exceptAll(mart).isEmpty():
            raise AssertionError("materializations of the staging model disagree")
    return mart


LAYERED_MODELS_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, lower(trim(status)) AS status,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM ({_latest_sql()}) WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def delete_old_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``DELETE FROM shop_orders WHERE status = 'returned' AND order_date < 2024-01-01``.

    Rows whose condition is unknown stay; the deleted count is recorded while
    the new state is written.
    """
    orders = _orders(spark, tables_dir)
    change = dml.delete_where(orders, (F.col("status") == "returned")
                              & (F.col("order_date") < F.lit(dt.date(2024, 1, 1))))
    written = write_table(change.rows, new_run_dir(spark, "orders_delete"))
    written.deleted_rows = change.affected()
    return written


DELETE_OLD_RETURNS_SQL = """
SELECT * FROM shop_orders
WHERE NOT COALESCE(status = 'returned' AND order_date < DATE '2024-01-01', false)
"""


def completed_orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``CREATE OR REPLACE TABLE completed_orders AS SELECT * EXCLUDE ... RENAME ...``.

    Also creates an empty table of the same schema (``WHERE 1 = 2``).
    """
    warehouse = os.path.join(new_run_dir(spark, "ctas"), "warehouse")
    selected = (_orders(spark, tables_dir).filter(F.col("status") == "completed")
                .drop("_loaded_at").withColumnsRenamed({"status": "order_status"}))
    table = write_table(selected, os.path.join(warehouse, "completed_orders"), mode="overwrite")
    write_table(selected.filter(F.lit(False)), os.path.join(warehouse, "completed_orders_empty"),
                mode="overwrite")
    return table


COMPLETED_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, status AS order_status, updated_at FROM shop_orders
WHERE status = 'completed'
"""

SNAPSHOT_TIMES = tuple(dt.datetime(y, m, 1) for y, m in
                       [(2023, 4), (2023, 7), (2023, 10), (2024, 1), (2024, 4), (2024, 7),
                        (2024, 10), (2025, 1)])


def order_status_history(spark: SparkSession, tables_dir: str,
                         run_times: tuple[dt.datetime, ...] = SNAPSHOT_TIMES) -> DataFrame:
    """Type 2 status history of orders, timestamp strategy, over the given runs."""
    return scd2_by_timestamp(_orders(spark, tables_dir), "order_id", "updated_at", "_loaded_at",
                             ["customer_id", "order_date", "status"], run_times)


def calendar_facts(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Date facts of each order's latest order date."""
    d = F.col("order_date")
    ref = F.lit(as_of)
    latest = _latest(_orders(spark, tables_dir)).filter(d.isNotNull())
    return latest.select(
        "order_id", "order_date", F.year(d).alias("year"), F.month(d).alias("month"),
        F.dayofyear(d).alias("day_of_year"), dates.month_abbreviation(d).alias("month_name"),
        dates.month_start(d).alias("month_start"), F.last_day(d).alias("month_end"),
        dates.days_left_in_year(d).alias("days_left_in_year"),
        dates.date_add("month", 1, d).alias("next_month"),
        dates.date_diff("day", d, ref).alias("days_to_as_of"),
        dates.date_diff("year", d, ref).alias("years_to_as_of"))


CALENDAR_FACTS_SQL = f"""
SELECT order_id, order_date, CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
  CAST(dayofyear(order_date) AS INT) AS day_of_year, strftime(order_date, '%b') AS month_name,
  CAST(date_trunc('month', order_date) AS DATE) AS month_start, last_day(order_date) AS month_end,
  CAST(date_diff('day', order_date, make_date(year(order_date), 12, 31)) AS INT) AS days_left_in_year,
  CAST(order_date + INTERVAL 1 MONTH AS DATE) AS next_month,
  CAST(date_diff('day', order_date, DATE '2025-01-01') AS INT) AS days_to_as_of,
  CAST(2025 - year(order_date) AS INT) AS years_to_as_of
FROM ({_latest_sql()}) WHERE order_date IS NOT NULL
"""


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct version of each order, numbered by time, with the status it replaced.

    Exact copies collapse first.  The window is partitioned by order, so it
    holds only that order's few versions, never a whole customer's orders.
    """
    from pyspark.sql import Window
    versions = _orders(spark, tables_dir).select(*ORDER_COLUMNS).distinct()
    w = Window.partitionBy("order_id").orderBy("updated_at")
    return versions.select(
        "order_id", F.row_number().over(w).cast("int").alias("version"), "updated_at",
        F.lag("status").over(w).alias("previous_status"), F.col("status"))


ORDER_STATUS_TRANSITIONS_SQL = """
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY updated_at) AS INT) AS version,
       updated_at, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at) AS previous_status, status
FROM (SELECT DISTINCT order_id, customer_id, order_date, status, updated_at FROM shop_orders)
"""


def daily_order_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first to the last order date with its distinct orders, zero when none.

    The day range is generated with ``spark.range`` (split over tasks) from
    the table's own date span, then left-joined to the per-day counts.
    """
    latest = _latest(_orders(spark, tables_dir)).filter(F.col("order_date").isNotNull())
    span = latest.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "day date, orders bigint")
    days = (span["hi"] - span["lo"]).days + 1
    calendar = spark.range(days).select(F.date_add(F.lit(span["lo"]), F.col("id").cast("int")).alias("day"))
    counts = latest.groupBy(F.col("order_date").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    return (calendar.join(counts, "day", "left")
            .select("day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


DAILY_ORDER_CALENDAR_SQL = f"""
WITH o AS ({_latest_sql()}),
d AS (SELECT CAST(range AS DATE) AS day FROM range(
        (SELECT MIN(order_date) FROM o WHERE order_date IS NOT NULL)::TIMESTAMP,
        (SELECT MAX(order_date) FROM o WHERE order_date IS NOT NULL)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY))
SELECT d.day, CAST(COUNT(o.order_id) AS BIGINT) AS orders FROM d LEFT JOIN o ON o.order_date = d.day GROUP BY d.day
"""
