import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators import changes
from tidepool.operators.loading import ColumnSpec, LoadTarget, copy_into, parse_delimited, record_schema
from tidepool.operators.refresh import MaintainedAggregate
from tidepool.operators.scd import scd2_from_states
from tidepool.operators.versions import state_of_history
from tidepool.session import new_run_dir
from tidepool.sources.stage import file_versions

SCHEMA = "cust_id long, cust_name string, city string, email string, _op string, _version long, _commit_ts timestamp_ntz"
PAYLOAD = ["cust_name", "city", "email"]
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@st.composite
def histories(draw):
    """Valid change histories: a key starts with an insert; after a delete only an insert."""
    rows, t0 = [], dt.datetime(2024, 1, 1)
    for key in range(draw(st.integers(1, 6))):
        alive = False
        versions = sorted(draw(st.sets(st.integers(0, 12), min_size=1, max_size=6)))
        for v in versions:
            if not alive:
                op = "I"
            else:
                op = draw(st.sampled_from(["U", "U", "D"]))
            alive = op != "D"
            name = None if op == "D" else draw(st.sampled_from(["a", "b", "B ", None]))
            city = None if op == "D" else draw(st.sampled_from(["x", "y"]))
            rows.append((key, name, city, None, op, v, t0 + dt.timedelta(days=v)))
    return rows


@SETTINGS
@given(histories(), st.integers(0, 12), st.integers(0, 12))
def test_old_state_plus_net_changes_is_new_state(spark, rows, a, b):
    lo, hi = min(a, b), max(a, b)
    h = spark.createDataFrame(rows, SCHEMA)
    old = state_of_history(h.filter(F.col("_version") <= lo), "cust_id", PAYLOAD)
    new = state_of_history(h.filter(F.col("_version") <= hi), "cust_id", PAYLOAD)
    feed = changes.net_changes(h, "cust_id", PAYLOAD, lo, hi)
    assert sorted(changes.apply_net_changes(old, feed, "cust_id", PAYLOAD).collect()) == sorted(new.collect())


@SETTINGS
@given(histories(), st.integers(0, 12))
def test_maintained_counts_equal_recompute(spark, rows, start):
    h = spark.createDataFrame(rows, SCHEMA)
    agg = MaintainedAggregate("city", {"customers": None, "named": F.col("cust_name").isNotNull()},
                              new_run_dir(spark, "prop_agg"))
    agg.build(state_of_history(h.filter(F.col("_version") <= start), "cust_id", PAYLOAD))
    got = agg.apply_changes(changes.net_changes(h, "cust_id", PAYLOAD, start, 12))
    final = state_of_history(h, "cust_id", PAYLOAD).filter(F.col("city").isNotNull())
    want = final.groupBy("city").agg(F.count(F.lit(1)).alias("customers"), F.count("cust_name").alias("named"))
    assert sorted(got.collect()) == sorted(want.collect())


@SETTINGS
@given(histories())
def test_type2_intervals_never_overlap(spark, rows):
    times = [dt.datetime(2024, 1, 1) + dt.timedelta(days=d) for d in (1, 3, 5, 8, 13)]
    versions = scd2_from_states(spark.createDataFrame(rows, SCHEMA), "cust_id", PAYLOAD, times).collect()
    by_key = {}
    for v in versions:
        by_key.setdefault(v.cust_id, []).append((v.valid_from, v.valid_to))
    for spans in by_key.values():
        spans.sort()
        assert sum(1 for s in spans if s[1] is None) == 1 and spans[-1][1] is None
        assert all(x[1] == y[0] for x, y in zip(spans, spans[1:]))


FIELD = st.sampled_from(["1", "22", " 3 ", "x", "", "NULL", '"q,r"', "abcdefghij", "4.5"])


@SETTINGS
@given(st.lists(st.lists(FIELD, min_size=1, max_size=4), min_size=1, max_size=30))
def test_loaded_plus_rejected_is_parsed(spark, records):
    columns = [ColumnSpec("a", "bigint"), ColumnSpec("b", "string", 5), ColumnSpec("c", "decimal(5,1)")]
    text = "A,B,C\n" + "\n".join(",".join(r) for r in records) + "\n"
    stage = spark.createDataFrame([("f.csv", "csv", dt.datetime(2024, 1, 1), text)],
                                  "file_name string, file_format string, last_modified timestamp_ntz, content string")
    files = file_versions(stage)
    lineage = [("file_name", "string"), ("file_modified", "timestamp_ntz"), ("line_number", "int")]
    target = LoadTarget(spark, new_run_dir(spark, "prop_load"), record_schema(columns, lineage))

    def parse(f):
        return parse_delimited(f, columns)

    result = copy_into(target, files, parse, new_run_dir(spark, "prop_work"), on_error="continue")
    parsed = parse(files)
    rejected = result.rejects.select("line_number").distinct().count()
    non_empty = sum(1 for r in records if ",".join(r) != "")
    assert parsed.count() == non_empty
    assert result.loaded.count() + rejected == non_empty
