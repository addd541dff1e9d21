"""Merges into stored tables: results, counts and which data files stay."""

import pytest
from pyspark.sql import functions as F

from tidepool.operators.dml import MergeConflictError
from tidepool.operators.stored import StoredTable

SCHEMA = "id long, state string, changed int"


@pytest.fixture
def table(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "'open' AS state", "10 AS changed")
    return StoredTable.create(rows, str(tmp_path / "orders"), ["id"], rows_per_file=100)


def test_merge_keeps_files_without_changes(spark, table):
    rows = [(5, "cancelled", 1), (6, "paid", 20), (7, "late", 5), (7, "late", 5), (2000, "cancelled", 1), (None, "lost", 1)]
    report = table.merge(spark.createDataFrame(rows, SCHEMA), F.col("s.changed") > F.col("t.changed"),
                         F.col("s.state") == "cancelled")
    assert (report.inserted, report.updated, report.deleted, report.files_rewritten) == (2, 1, 1, 1)
    assert len(set(table.files(1)) & set(table.files(2))) == len(table.files(1)) - 1 > 8
    got = {r.id: (r.state, r.changed) for r in table.read().collect()}
    expected = {i: ("open", 10) for i in range(1000) if i != 5} | {6: ("paid", 20), 2000: ("cancelled", 1), None: ("lost", 1)}
    assert got == expected and table.read().count() == 1001
    assert table.read(1).where("state = 'open'").count() == 1000
    assert {r.id: r.action for r in table.changes(2).collect()} == {
        5: "deleted", 6: "updated", 7: "kept", 2000: "inserted", None: "inserted"}


def test_merge_that_changes_nothing_keeps_every_file(spark, table):
    report = table.merge(spark.createDataFrame([(1, "x", 1)], SCHEMA), F.col("s.changed") > F.col("t.changed"))
    assert (report.inserted, report.updated, report.files_rewritten) == (0, 0, 0) and table.files(1) == table.files()
    table.merge(spark.createDataFrame([], SCHEMA))
    assert table.version() == 3 and table.files(1) == table.files()


def test_merge_into_an_empty_table_and_down_to_one(spark, tmp_path):
    table = StoredTable.create(spark.createDataFrame([], SCHEMA), str(tmp_path / "t"), ["id"])
    assert table.merge(spark.createDataFrame([(1, "a", 1)], SCHEMA)).inserted == 1
    assert table.merge(spark.createDataFrame([(1, "a", 1)], SCHEMA), delete_when=F.lit(True)).deleted == 1
    assert table.read().collect() == [] and table.read().columns == ["id", "state", "changed"]


def test_conflicting_source_rows(spark, table):
    with pytest.raises(MergeConflictError):
        table.merge(spark.createDataFrame([(1, "a", 1), (1, "b", 1)], SCHEMA))
    assert table.version() == 1
