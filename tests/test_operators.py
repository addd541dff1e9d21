import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidepool.functions import dates
from tidepool.operators import changes, dml, sequence
from tidepool.operators.loading import ColumnSpec, LoadAborted, LoadTarget, copy_into, parse_delimited, record_schema
from tidepool.operators.refresh import MaintainedAggregate
from tidepool.operators.scd import scd2_from_states
from tidepool.session import bounded_broadcast, new_run_dir
from tidepool.sources import stage

HISTORY = "cust_id long, cust_name string, city string, email string, _op string, _version long, _commit_ts timestamp_ntz"
PAYLOAD = ["cust_name", "city", "email"]


def history(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    full = [(k, n, c, e, op, v, t0 + dt.timedelta(days=v)) for k, n, c, e, op, v in rows]
    return spark.createDataFrame(full, HISTORY)


def net(spark, rows, lo, hi):
    return sorted((r.cust_id, r.action, r.is_update, r.cust_name)
                  for r in changes.net_changes(history(spark, rows), "cust_id", PAYLOAD, lo, hi).collect())


def test_one_insert_one_update_one_delete(spark):
    rows = [(2, "b", "x", None, "I", 0), (3, "c", "y", None, "I", 0),
            (1, "a", "x", None, "I", 1), (2, "b2", "x", None, "U", 1), (3, None, None, None, "D", 1)]
    assert len(net(spark, rows, 0, 1)) == 4
    assert changes.append_only_changes(history(spark, rows), "cust_id", PAYLOAD, 0, 1).count() == 1


def test_insert_then_update_is_one_insert(spark):
    rows = [(1, "a", "x", None, "I", 1), (1, "a2", "x", None, "U", 2)]
    assert net(spark, rows, 0, 2) == [(1, "INSERT", False, "a2")]


def test_insert_update_delete_is_nothing(spark):
    rows = [(1, "a", "x", None, "I", 1), (1, "a2", "x", None, "U", 2), (1, None, None, None, "D", 3)]
    assert net(spark, rows, 0, 3) == []


def test_two_updates_are_one_pair_and_undo_is_nothing(spark):
    rows = [(1, "a", "x", None, "I", 0), (1, "a2", "x", None, "U", 1), (1, "a3", "x", None, "U", 2),
            (2, "b", "x", None, "I", 0), (2, "b2", "x", None, "U", 1), (2, "b", "x", None, "U", 2)]
    assert net(spark, rows, 0, 2) == [(1, "DELETE", True, "a"), (1, "INSERT", True, "a3")]


def test_delete_then_reinsert_is_update(spark):
    rows = [(1, "a", "x", None, "I", 0), (1, None, None, None, "D", 1), (1, "a", "z", None, "I", 2)]
    assert [a for _, a, u, _ in net(spark, rows, 0, 2)] == ["DELETE", "INSERT"]


def test_old_state_plus_net_changes_is_new_state(spark):
    rows = [(k, f"n{k}", "c", None, "I", 0) for k in range(20)]
    rows += [(k, f"m{k}", "c", None, "U", 1) for k in range(0, 20, 3)]
    rows += [(k, None, None, None, "D", 2) for k in range(1, 20, 4)]
    rows += [(100 + k, "new", "c", None, "I", 2) for k in range(3)]
    h = history(spark, rows)
    from tidepool.operators.versions import state_of_history
    old = state_of_history(h.filter("_version <= 0"), "cust_id", PAYLOAD)
    new = state_of_history(h, "cust_id", PAYLOAD)
    feed = changes.net_changes(h, "cust_id", PAYLOAD, 0, 2)
    merged = changes.apply_net_changes(old, feed, "cust_id", PAYLOAD)
    assert sorted(merged.collect()) == sorted(new.collect())


def test_snapshot_diff_of_two_tables(spark):
    old = spark.createDataFrame([(1, "a", None, None), (2, "b", "x", None), (3, "c", None, None)], "cust_id long, cust_name string, city string, email string")
    new = spark.createDataFrame([(1, "a", None, None), (2, "b", "y", None), (4, "d", None, None)], old.schema)
    got = sorted((r.cust_id, r.change) for r in changes.snapshot_diff(old, new, "cust_id", PAYLOAD).collect())
    assert got == [(2, "UPDATE"), (3, "DELETE"), (4, "INSERT")]


def test_status_changing_twice_gives_three_versions(spark):
    rows = [(1, "open", "x", None, "I", 0), (1, "pending", "x", None, "U", 40), (1, "closed", "x", None, "U", 80)]
    times = [dt.datetime(2024, 1, 2), dt.datetime(2024, 3, 1), dt.datetime(2024, 5, 1), dt.datetime(2024, 7, 1)]
    versions = scd2_from_states(history(spark, rows), "cust_id", PAYLOAD, times).collect()
    assert len(versions) == 3 and sum(1 for v in versions if v.valid_to is None) == 1
    spans = sorted((v.valid_from, v.valid_to) for v in versions)
    assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_group_inserted_again_doubles(spark, tmp_path):
    base = spark.createDataFrame([(1, "Leeds", "a@x"), (2, "Leeds", None)], "cust_id long, city string, email string")
    agg = MaintainedAggregate("city", {"customers": None, "with_email": F.col("email").isNotNull()}, str(tmp_path / "a"))
    agg.build(base)
    feed = base.withColumn("action", F.lit("INSERT")).withColumn("cust_id", F.col("cust_id") + 10)
    row = agg.apply_changes(feed).collect()[0]
    assert (row.customers, row.with_email) == (4, 2)
    with pytest.raises(ValueError):
        MaintainedAggregate("city", {"n": None}, str(tmp_path / "b"), sources=("a", "b"))


def test_merge_conflicts_and_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (None, "n")], "k long, v string")
    dup = spark.createDataFrame([(1, "x"), (1, "y")], target.schema)
    with pytest.raises(dml.MergeConflictError):
        dml.merge_upsert(target, dup, ["k"])
    copies = spark.createDataFrame([(1, "x"), (1, "x"), (None, "m")], target.schema)
    got = sorted(dml.merge_upsert(target, copies, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0, r.v))
    assert [(r.k, r.v) for r in got] == [(1, "x"), (None, "m"), (None, "n")]


def test_delete_keeps_unknown_and_update_reads_old_values(spark):
    t = spark.createDataFrame([(1, Decimal("100.00"), None), (2, None, None), (3, Decimal("5.00"), None)],
                              "id long, sal decimal(7,2), comm decimal(7,2)")
    change = dml.delete_where(t, F.col("sal") > 50)
    assert sorted(r.id for r in change.rows.collect()) == [2, 3] and change.affected() == 1
    upd = dml.update_where(t, {"sal": F.col("sal") * 2, "comm": F.col("sal")}, F.lit(True))
    rows = {r.id: r for r in upd.rows.collect()}
    assert rows[1].sal == Decimal("200.00") and rows[1].comm == Decimal("100.00") and rows[2].comm is None


def test_insert_defaults_and_not_null(spark):
    table = spark.createDataFrame([(1, "a", Decimal("1.00"))], "id long, name string, comm decimal(7,2)")
    rows = spark.createDataFrame([(2, "b")], "id long, name string")
    out = dml.insert_rows(table, rows, defaults={"comm": F.lit(0)}, not_null=("id", "name"))
    assert sorted(out.collect())[1].comm == Decimal("0.00")
    with pytest.raises(dml.ConstraintError):
        dml.insert_rows(table, spark.createDataFrame([(3, None)], rows.schema), not_null=("name",))


def test_numbering_and_running_sums_match_brute_force(spark):
    values = [(i, (i * 7919) % 13, (i * 31) % 5 - 2) for i in range(500)]
    df = spark.createDataFrame(values, "id long, grp long, v long")
    numbered, n = sequence.number_rows(df, [F.col("grp"), F.col("id").desc()], 10, "seq", partitions=7)
    want = {row[0]: 10 + i for i, row in enumerate(sorted(values, key=lambda r: (r[1], -r[0])))}
    assert n == 500 and {r.id: r.seq for r in numbered.collect()} == want
    sums = {r.id: r.v_cum for r in sequence.running_sums(df, "id", ["v"], partitions=7).collect()}
    total = 0
    for i, _, v in values:
        total += v
        assert sums[i] == total


def test_bounded_broadcast_only_below_bound(spark):
    small = spark.range(5)
    assert "ResolvedHint" in small.hint("broadcast")._jdf.queryExecution().analyzed().toString()
    assert bounded_broadcast(spark.range(50), 10)._jdf.queryExecution().analyzed().toString().count("ResolvedHint") == 0




def test_calendar_examples(spark):
    row = spark.createDataFrame([(dt.date(2022, 12, 26), dt.date(2024, 2, 10), dt.date(2020, 3, 24), dt.date(2025, 3, 24),
                                  dt.date(2024, 12, 31), dt.date(2025, 1, 1))], "a date, b date, s date, e date, y1 date, y2 date")
    got = row.select(F.dayofyear("a"), F.last_day("b"), dates.date_diff("year", F.col("s"), F.col("e")),
                     dates.date_diff("month", F.col("s"), F.col("e")), dates.date_diff("day", F.col("s"), F.col("e")),
                     dates.date_diff("year", F.col("y1"), F.col("y2"))).first()
    assert tuple(got) == (360, dt.date(2024, 2, 29), 5, 60, 1826, 1)


def small_stage(spark, files):
    rows = [(name, "csv", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), text) for i, (name, text) in enumerate(files)]
    return spark.createDataFrame(rows, "file_name string, file_format string, last_modified timestamp_ntz, content string")


COLUMNS = [ColumnSpec("id", "bigint"), ColumnSpec("name", "string", 5), ColumnSpec("amount", "decimal(7,2)")]


def test_continue_loads_95_of_100_and_abort_loads_none(spark):
    lines = ["ID,NAME,AMOUNT"] + [f"{i},n{i},{'x' if i % 20 == 0 else i}.5" for i in range(100)]
    files = stage.file_versions(small_stage(spark, [("a.csv", "\r\n".join(lines) + "\r\n")]))

    def parse(f):
        return parse_delimited(f, COLUMNS)

    target = LoadTarget(spark, new_run_dir(spark, "t"), record_schema(COLUMNS, [("file_name", "string"), ("file_modified", "timestamp_ntz"), ("line_number", "int")]))
    result = copy_into(target, files, parse, new_run_dir(spark, "w"), on_error="continue")
    assert result.loaded.count() == 95 and result.rejects.count() == 5
    aborting = LoadTarget(spark, new_run_dir(spark, "t"), target.schema)
    with pytest.raises(LoadAborted):
        copy_into(aborting, files, parse, new_run_dir(spark, "w"), on_error="abort")
    assert aborting.rows().count() == 0


def test_quoted_fields_and_column_counts(spark):
    # Made-up records for the test: a comma and doubled quotes inside quotes, blanks, a ragged line.
    text = 'ID,NAME,AMOUNT\n1,"a,b",2\n 2 , "x""y" ,NULL\n3,toolongname,1\n4,z\n5,"",\\N\n'
    parsed = {r.line_number: r for r in parse_delimited(stage.file_versions(small_stage(spark, [("f.csv", text)])), COLUMNS).collect()}
    assert parsed[2].name == "a,b" and parsed[2].errors == []
    assert parsed[3].id == 2 and parsed[3].name == 'x"y' and parsed[3].amount is None
    assert [e.error_kind for e in parsed[4].errors] == ["length"]
    assert [e.error_kind for e in parsed[5].errors] == ["column_count"]
    assert parsed[6].name is None and parsed[6].errors == []


def test_sequence_resumes_from_stored_next_value(spark, tmp_path):
    path = str(tmp_path / "seq")
    first = sequence.Sequence(start=1, path=path, spark=spark)
    a = first.assign(spark.range(5).toDF("k"), ["k"], "sk")
    later = sequence.Sequence(start=1, path=path, spark=spark)
    b = later.assign(spark.range(3).toDF("k"), ["k"], "sk")
    assert sorted(r.sk for r in a.collect()) == [1, 2, 3, 4, 5]
    assert sorted(r.sk for r in b.collect()) == [6, 7, 8] and later.next_value == 9


def test_xml_child_reads_agree_with_xpath(spark):
    # Made-up record elements for the test: entities, a character reference, CDATA, a self-closing tag.
    rows = ["<ROW><ENAME>A &amp; B &lt;x&gt;</ENAME><JOB>&#67;LERK</JOB><MGR/><SAL><![CDATA[5<6]]></SAL></ROW>",
            "<ROW><EMPNOX>1</EMPNOX><empno>2</empno><ENAME> pad </ENAME></ROW>", "<ROW/>"]
    df = spark.createDataFrame([(r,) for r in rows], "element string")
    tags = ["ENAME", "JOB", "MGR", "SAL", "EMPNO", "empno"]
    fast = df.select(*[stage.xml_child_text(F.col("element"), "ROW", t) for t in tags]).collect()
    exact = df.select(*[stage.xml_child_text_by_path(F.col("element"), "ROW", t) for t in tags]).collect()
    assert [tuple(r) for r in fast] == [tuple(r) for r in exact]
    assert tuple(fast[0]) == ("A & B <x>", "CLERK", "", "5<6", None, None)
    assert tuple(fast[1]) == (" pad ", None, None, None, None, "2")


def test_reads_below_retention_fail_and_consumers_track_offsets(spark, tmp_path):
    from tidepool.plans import crm
    rows = [(1, "a", "x", None, "I", 1), (1, "b", "x", None, "U", 3), (2, "c", "y", None, "I", 4)]
    h = history(spark, rows).withColumn("last_updated", F.col("_commit_ts")).withColumn("_statement_id", F.lit("s"))
    kept = crm.RetainedHistory(crm.compact_history(h, 3), 3)
    assert sorted((r.cust_id, r.cust_name) for r in kept.state_at(4).collect()) == [(1, "b"), (2, "c")]
    with pytest.raises(changes.StaleReadError):
        kept.state_at(2)
    consumers = crm.ChangeConsumers(spark, h, {"a": 1, "b": 4}, str(tmp_path / "c"), retention_cutoff=1)
    assert consumers.has_data("a") and not consumers.has_data("b")
    consumers.read("a")
    assert consumers.offsets() == {"a": 1, "b": 4}
    written = consumers.consume("a", str(tmp_path / "w"))
    assert written.count() == 3 and consumers.offsets() == {"a": 4, "b": 4}
    stale = crm.ChangeConsumers(spark, h, {"old": 0}, str(tmp_path / "s"), retention_cutoff=1)
    with pytest.raises(changes.StaleReadError):
        stale.read("old")


def test_branch_keeps_rows_deleted_from_parent_after_fork(spark):
    from tidepool.plans import crm
    rows = [(1, "a", "x", None, "I", 1), (2, "b", "x", None, "I", 1), (1, None, None, None, "D", 3)]
    parent = history(spark, rows)
    own = crm.delete_changes(spark.createDataFrame([(2,)], "cust_id long"), 3)
    branch = crm.branch_history(parent, 2, own)
    sides = sorted((r.side, r.cust_id) for r in crm.parent_and_branch_states(parent, branch).collect())
    assert sides == [("branch", 1), ("parent", 2)]


def test_unload_caps_records_per_file(spark, tmp_path):
    import glob
    from tidepool.operators import unload
    df = spark.range(100).selectExpr("id", "cast(id as string) AS s").coalesce(1)
    unload.unload_csv(df, str(tmp_path / "csv"), max_records_per_file=30)
    assert len(glob.glob(str(tmp_path / "csv" / "part-*.csv.gz"))) == 4
    back = unload.read_unloaded_csv(spark, str(tmp_path / "csv"), "id bigint, s string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_statement_lookup_rejects_unknown_and_split_statements(spark):
    from tidepool.plans import crm
    rows = [(1, "a", "x", None, "I", 1), (2, "b", "x", None, "I", 2), (3, "c", "x", None, "I", 3)]
    h = history(spark, rows).withColumn(
        "_statement_id", F.when(F.col("_version") == 1, "s1").otherwise("s23"))
    assert crm.statement_version(h, "s1") == 1
    with pytest.raises(KeyError):
        crm.statement_version(h, "nope")
    with pytest.raises(ValueError):
        crm.statement_version(h, "s23")
    assert crm.statement_id_of_version(h, 1) == "s1"
    with pytest.raises(KeyError):
        crm.statement_id_of_version(h, 99)


def test_csv_unload_keeps_line_breaks(spark, tmp_path):
    from tidepool.operators import unload
    rows = [(1, "two\nlines"), (2, 'quote " and\r\nbreak'), (3, None), (4, ""), (5, " blank "), (6, "\n")]
    unload.unload_csv(spark.createDataFrame(rows, "id bigint, s string"), str(tmp_path / "csv"))
    back = unload.read_unloaded_csv(spark, str(tmp_path / "csv"), "id bigint, s string")
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_json_unload_drops_or_keeps_null_members(spark, tmp_path):
    from tidepool.operators import unload
    df = spark.createDataFrame([(1, None), (2, "b")], "id long, name string").select(F.struct("id", "name").alias("o"))
    unload.unload_json(df, str(tmp_path / "drop"))
    unload.unload_json(df, str(tmp_path / "keep"), keep_nulls=True)
    dropped = sorted(r.value for r in spark.read.text(str(tmp_path / "drop")).collect())
    kept = sorted(r.value for r in spark.read.text(str(tmp_path / "keep")).collect())
    assert dropped == ['{"id":1}', '{"id":2,"name":"b"}']
    assert kept == ['{"id":1,"name":null}', '{"id":2,"name":"b"}']
    back = unload.read_unloaded_json(spark, str(tmp_path / "keep"), "id long, name string")
    assert sorted((r.id, r.key_count) for r in back.collect()) == [(1, 2), (2, 2)]
