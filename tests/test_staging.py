import os

import pandas as pd
import pytest

from tests import staff_csv_reference as ref
from tests.oracle import normalized
from tidepool.plans import staging


@pytest.fixture(scope="module")
def stage(tables_dir):
    return pd.read_parquet(os.path.join(tables_dir, "stage_files.parquet"))


def rows_of(df):
    return normalized(tuple(r) for r in df.collect())


def test_load_keeps_exactly_the_good_records(spark, tables_dir, stage):
    want = [(*k, *v) for k, v, e in ref.parse(stage) if not e]
    got = staging.load_staff_csv(spark, tables_dir)
    assert got.columns == ["file_name", "file_modified", "line_number", *ref.NAMES]
    assert rows_of(got) == normalized(want)


def test_validation_lists_every_error(spark, tables_dir, stage):
    want = [(*k, *err) for k, v, errs in ref.parse(stage) for err in errs]
    got = staging.validation_errors(spark, tables_dir)
    assert got.columns == ["file_name", "file_modified", "line_number", "column_name", "error_kind", "raw_value"]
    assert rows_of(got) == normalized(want)
    assert len(want) > 0


def test_truncating_load(spark, tables_dir, stage):
    want = [(*k, *v) for k, v, e in ref.parse(stage, truncate=True) if not e]
    assert rows_of(staging.load_staff_csv_truncating(spark, tables_dir)) == normalized(want)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_skip_file_thresholds(spark, tables_dir, stage, n):
    parsed = list(ref.parse(stage))
    bad = {}
    for k, v, e in parsed:
        bad[k[:2]] = bad.get(k[:2], 0) + (1 if e else 0)
    want = [(*k, *v) for k, v, e in parsed if not e and bad[k[:2]] <= n]
    assert rows_of(staging.load_staff_csv_skip_files(spark, tables_dir, n)) == normalized(want)


def test_abort_loads_nothing_then_clean_files_load(spark, tables_dir, stage):
    aborted = staging.load_staff_csv_or_abort(spark, tables_dir)
    assert aborted.count() == 0 and "line" in aborted.aborted
    parsed = list(ref.parse(stage))
    dirty = {k[0] for k, v, e in parsed if e}
    clean = sorted({k[0] for k, v, e in parsed} - dirty)
    if clean:
        pattern = "|".join(c.replace(".", "[.]") for c in clean)
        loaded = staging.load_staff_csv_or_abort(spark, tables_dir, pattern)
        assert loaded.aborted is None and loaded.count() > 0


def test_positional_scan(spark, tables_dir, stage):
    want = []
    for name, modified, number, fields in ref.records(stage):
        cells = [None if raw == "" else ref.unquote(raw, trim=False) for raw, _ in fields[:8]]
        cells += [None] * (8 - len(cells))
        want.append((name, modified, number, len(fields), *cells))
    assert rows_of(staging.positional_fields(spark, tables_dir)) == normalized(want)


def test_preview_first_records(spark, tables_dir, stage):
    got = staging.preview_records(spark, tables_dir, 10).orderBy("position").collect()
    recs = sorted(ref.records(stage), key=lambda r: (r[0], r[1], r[2]))[:10]
    assert [r.position for r in got] == list(range(1, len(recs) + 1))
    assert [(r.file_name, r.line_number) for r in got] == [(a, c) for a, b, c, d in recs]


def test_repeated_loads_and_truncate_sequence(spark, tables_dir, stage):
    good = sum(1 for k, v, e in ref.parse(stage) if not e)
    runs = staging.repeated_loads(spark, tables_dir).collect()
    by_run = {i: [r for r in runs if r.run == i] for i in (1, 2, 3)}
    assert sum(r.rows_loaded for r in by_run[1]) == good
    assert sum(r.rows_loaded for r in by_run[2]) == 0
    assert {r.target_rows for r in by_run[3]} == {2 * good}
    steps = sorted(staging.reload_after_truncate(spark, tables_dir).collect())
    assert [(s.rows_loaded, s.target_rows) for s in steps] == [(good, good), (0, good), (0, 0), (good, good)]


def test_history_statuses(spark, tables_dir, stage):
    parsed = list(ref.parse(stage))
    hist = {(r.file_name, r.file_modified): r for r in staging.load_history(spark, tables_dir).collect()}
    for (name, modified) in {k[:2] for k, v, e in parsed}:
        errs = [k[2] for k, v, e in parsed if k[:2] == (name, modified) and e]
        goods = sum(1 for k, v, e in parsed if k[:2] == (name, modified) and not e)
        r = hist[(name, modified)]
        assert (r.row_count, r.error_count) == (goods, len(errs))
        assert r.first_error_line == (min(errs) if errs else None)
        assert r.status == ("LOADED" if not errs else "LOAD_FAILED" if goods == 0 else "PARTIALLY_LOADED")
        assert r.pipe_name is None


def test_manifest_and_patterns(spark, tables_dir, stage):
    current = stage.sort_values("last_modified").groupby("file_name").tail(1)
    got = {r.file_name: r for r in staging.stage_manifest(spark, tables_dir).collect()}
    assert set(got) == set(current.file_name)
    for row in current.itertuples():
        import hashlib
        data = row.content.encode("utf-8")
        assert got[row.file_name].size == len(data)
        assert got[row.file_name].md5 == hashlib.md5(data).hexdigest()
    counts = staging.files_matching_pattern(spark, tables_dir, "staff/.*[.]csv").collect()
    assert len(counts) == (stage.file_format == "csv").sum()
    assert staging.files_matching_pattern(spark, tables_dir, "nothing").count() == 0


def test_xml_load_and_navigation(spark, tables_dir, stage):
    import re
    xml = stage[stage.file_format == "xml"]
    total = sum(len(re.findall(r"<ROW>", c)) for c in xml.content)
    loaded = staging.load_staff_xml(spark, tables_dir)
    assert loaded.columns[:3] == ["file_name", "file_modified", "row_number"]
    assert 0 < loaded.count() <= total
    nav = staging.xml_navigation(spark, tables_dir).collect()
    assert len(nav) == len(xml)
    assert all(r.root_tag == "ROWSET" and not r.lower_case_hit for r in nav)
    assert any(r.rows == 1 for r in nav)
    assert all((r.third_empno is None) == (r.rows < 3) for r in nav)


def test_registry_refresh_and_insert_only_stream(spark, tables_dir):
    changes = staging.refresh_external_registry(spark, tables_dir).collect()
    assert {r.action for r in changes} <= {"REGISTERED_NEW", "REGISTERED_UPDATE", "UNREGISTERED"}
    stream = staging.insert_only_file_stream(spark, tables_dir)
    assert stream.columns == ["file_name", "file_modified", "line_number", "empno", "ename"]


def test_new_hires_insert(spark, tables_dir):
    out = staging.insert_new_hires(spark, tables_dir)
    staff = spark.read.parquet(os.path.join(tables_dir, "staff.parquet"))
    assert out.columns == staff.columns
    assert out.select("empno").distinct().count() == out.count()
    assert staff.join(out, "empno", "left_anti").count() == 0
