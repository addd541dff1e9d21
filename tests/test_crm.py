import pytest

from tests.oracle import assert_matches_sql
from tidepool.plans import crm

CASES = [
    (crm.snapshot_changes, crm.SNAPSHOT_CHANGES_SQL),
    (crm.standard_stream, crm.STANDARD_STREAM_SQL),
    (crm.append_only_stream, crm.APPEND_ONLY_STREAM_SQL),
    (crm.merge_change_feed, crm.MERGE_CHANGE_FEED_SQL),
    (crm.state_as_of, crm.STATE_AS_OF_SQL),
    (crm.states_around_statement, crm.STATES_AROUND_STATEMENT_SQL),
    (crm.restore_deleted, crm.RESTORE_DELETED_SQL),
    (crm.retain_history, crm.RETAIN_HISTORY_SQL),
    (crm.serve_two_consumers, crm.SERVE_TWO_CONSUMERS_SQL),
    (crm.maintained_city_counts, crm.MAINTAINED_CITY_COUNTS_SQL),
    (crm.contact_emails, crm.CONTACT_EMAILS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def brute_force_check_snapshots(frame, run_times):
    """Run the check-strategy snapshot once per run time, key by key."""
    import pandas as pd
    open_versions, closed = {}, []
    for t in run_times:
        seen = frame[frame["_commit_ts"] < pd.Timestamp(t)].sort_values("_version").groupby("cust_id").tail(1)
        for r in seen.itertuples():
            if r._6 == "D":
                continue
            payload = tuple(None if pd.isna(x) else x for x in (r.cust_name, r.city, r.email))
            cur = open_versions.get(r.cust_id)
            if cur is None:
                open_versions[r.cust_id] = (payload, t)
            elif cur[0] != payload:
                closed.append((r.cust_id, *cur[0], cur[1], t))
                open_versions[r.cust_id] = (payload, t)
    return closed + [(k, *v[0], v[1], None) for k, v in open_versions.items()]


def test_check_snapshots_match_run_by_run(spark, small_tables_dir):
    import pandas as pd
    from tests.oracle import normalized
    frame = pd.read_parquet(f"{small_tables_dir}/crm_changes.parquet")
    frame = frame[["cust_id", "cust_name", "city", "email", "_version", "_op", "_commit_ts"]]
    got = crm.customer_snapshots(spark, small_tables_dir)
    assert got.columns == ["cust_id", "cust_name", "city", "email", "valid_from", "valid_to", "scd_id"]
    rows = [tuple(r)[:6] for r in got.collect()]
    assert normalized(rows) == normalized(brute_force_check_snapshots(frame, crm.SNAPSHOT_TIMES))
    assert got.select("scd_id").distinct().count() == got.count()
