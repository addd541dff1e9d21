import datetime as dt


import pandas as pd
import pytest

from tests.oracle import assert_matches_sql, duckdb_rows, normalized
from tidepool.plans import orders

CASES = [
    (orders.upsert_new_orders, orders.UPSERT_NEW_ORDERS_SQL),
    (orders.incremental_orders_model, orders.INCREMENTAL_ORDERS_SQL),
    (orders.merge_order_updates, orders.MERGE_ORDER_UPDATES_SQL),
    (orders.late_order_counts, orders.LATE_ORDER_COUNTS_SQL),
    (orders.layered_models, orders.LAYERED_MODELS_SQL),
    (orders.delete_old_returns, orders.DELETE_OLD_RETURNS_SQL),
    (orders.completed_orders_table, orders.COMPLETED_ORDERS_SQL),
    (orders.calendar_facts, orders.CALENDAR_FACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_delete_counts_rows(spark, tables_dir):
    kept = orders.delete_old_returns(spark, tables_dir)
    _, total = duckdb_rows("SELECT COUNT(*) FROM shop_orders", tables_dir)
    assert kept.deleted_rows + kept.count() == total[0][0]
    assert kept.deleted_rows > 0


def test_delete_keeps_rows_of_unknown_condition(spark, tmp_path):
    rows = [(1, "returned", dt.date(2023, 12, 31)), (1, "returned", dt.date(2023, 12, 31)),
            (2, "returned", dt.date(2024, 1, 1)), (3, "completed", dt.date(2023, 1, 1)),
            (4, None, dt.date(2023, 1, 1)), (5, "returned", None), (None, "returned", dt.date(2023, 1, 1))]
    spark.createDataFrame(rows, "order_id bigint, status string, order_date date").write.parquet(
        str(tmp_path / "shop_orders.parquet"))
    kept = orders.delete_old_returns(spark, str(tmp_path))
    assert sorted(r.order_id for r in kept.collect()) == [2, 3, 4, 5]
    assert kept.deleted_rows == 3


def brute_force_timestamp_snapshots(frame: pd.DataFrame, run_times) -> list[tuple]:
    """Run the snapshot job once per run time, exactly as described, row by row."""
    open_versions: dict = {}
    closed = []
    for t in run_times:
        visible = frame[frame["_loaded_at"] < t]
        latest = visible.sort_values("updated_at").groupby("order_id").tail(1)
        for r in latest.itertuples():
            cur = open_versions.get(r.order_id)
            if cur is None:
                open_versions[r.order_id] = (r.customer_id, r.order_date, r.status, r.updated_at)
            elif r.updated_at > cur[3]:
                closed.append((r.order_id, *cur[:3], cur[3], r.updated_at))
                open_versions[r.order_id] = (r.customer_id, r.order_date, r.status, r.updated_at)
    rows = closed + [(k, *v[:3], v[3], None) for k, v in open_versions.items()]
    return [tuple(None if pd.isna(x) else (x.to_pydatetime() if isinstance(x, pd.Timestamp) else x)
                  for x in row) for row in rows]


def test_timestamp_snapshots_match_run_by_run(spark, small_tables_dir):
    got = orders.order_status_history(spark, small_tables_dir)
    assert got.columns == ["order_id", "customer_id", "order_date", "status", "valid_from", "valid_to"]
    frame = pd.read_parquet(f"{small_tables_dir}/shop_orders.parquet")
    want = brute_force_timestamp_snapshots(frame, orders.SNAPSHOT_TIMES)
    assert normalized(tuple(r) for r in got.collect()) == normalized(want)
