import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tidepool.operators import layout
from tidepool.plans import layout as jobs

CASES = [
    (jobs.orders_clustered_by_date, jobs.ORDERS_ROUND_TRIP_SQL),
    (jobs.order_key_profile, jobs.ORDER_KEY_PROFILE_SQL),
    (jobs.december_orders_in_place, jobs.DECEMBER_ORDERS_SQL),
    (jobs.orders_csv_round_trip, jobs.ORDERS_ROUND_TRIP_SQL),
    (jobs.customers_json_round_trip, jobs.CUSTOMERS_JSON_SQL),
    (jobs.payments_parquet_round_trip, jobs.PAYMENTS_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_clustered_files_do_not_overlap_and_prune(spark, tables_dir):
    clustered = jobs.orders_clustered_by_date(spark, tables_dir, rows_per_file=2_000)
    ranges = sorted((r.lo, r.hi) for r in layout.file_ranges(clustered, "order_date").collect())
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    null_files = (clustered.filter(F.col("order_date").isNull()).select("_metadata.file_path").distinct())
    dated_files = (clustered.filter(F.col("order_date").isNotNull()).select("_metadata.file_path").distinct())
    assert null_files.join(dated_files, "file_path").count() == 0
    original = spark.read.parquet(f"{tables_dir}/shop_orders.parquet").repartition(8)
    from tidepool.session import new_run_dir
    scattered = layout.cluster_by(original, "order_id", new_run_dir(spark, "scattered"), 2_000)
    month = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    assert layout.files_touched(clustered, "order_date", *month) < layout.files_touched(scattered, "order_date", *month)


def test_clustering_audit_matches_pairwise_count(spark, tmp_path):
    rows = [(i, dt.date(2024, 1, 1) + dt.timedelta(days=d), g) for i, (d, g) in enumerate(
        [(0, "a"), (5, "a"), (3, "b"), (9, "b"), (9, "c"), (9, "c"), (20, "d"), (25, "d"), (12, "e"), (30, "e"),
         (14, "f"), (14, "f")])]
    df = spark.createDataFrame(rows, "id int, d date, g string")
    table = layout.one_file_per_key(df, F.col("g"), str(tmp_path / "t"))
    ranges = [(r.lo, r.hi) for r in layout.file_ranges(table, "d").collect()]
    n = len(ranges)
    overlaps = [sum(1 for j, b in enumerate(ranges) if j != i and b[0] <= a[1] and b[1] >= a[0])
                for i, a in enumerate(ranges)]
    depths = [sum(1 for b in ranges if b[0] <= a[0] <= b[1]) for a in ranges]
    got = layout.clustering_information(table, "d").collect()
    hist = {r.depth: r.files for r in got}
    assert hist == {d: depths.count(d) for d in set(depths)}
    assert {r.total_files for r in got} == {n}
    assert {r.constant_files for r in got} == {sum(1 for a in ranges if a[0] == a[1])}
    assert {round(r.average_overlaps, 9) for r in got} == {round(sum(overlaps) / n, 9)}
    assert {round(r.average_depth, 9) for r in got} == {round(sum(depths) / n, 9)}


def test_monthly_layout_audit_runs(spark, tables_dir):
    got = jobs.order_file_clustering(spark, tables_dir).collect()
    assert got and sum(r.files for r in got) == got[0].total_files


def test_single_csv_file_and_refused_json(spark, tables_dir, tmp_path):
    import glob
    from tidepool.operators import unload
    df = spark.read.parquet(f"{tables_dir}/payments.parquet")
    unload.unload_csv(df, str(tmp_path / "one"), single=True)
    assert len(glob.glob(str(tmp_path / "one" / "part-*.csv.gz"))) == 1
    with pytest.raises(ValueError):
        unload.unload_json(df, str(tmp_path / "j"))


def test_key_profile_groups_one_column_at_a_time(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, None), (None, None)], "k int, s string")
    profile = layout.distinct_value_profile(rows, ["k", "s"])
    assert [tuple(r) for r in profile.orderBy("rank").collect()] == [("s", 1, 3, 4, 0.25, 1), ("k", 2, 1, 4, 0.5, 2)]
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
