import datetime as dt
import os

from pyspark.sql import functions as F

from tidepool.operators.loading import ColumnSpec, LoadTarget, copy_into, parse_delimited, record_schema
from tidepool.sources.stage import file_versions, read_stage_folder, read_stage_lines
from tidepool.streaming.changes import ChangeFeedMerge
from tidepool.streaming.ingest import StagedFileIngest, folder_arrivals, ingest_status
from tidepool.streaming.lateness import LateRowLog

COLUMNS = [ColumnSpec("id", "bigint"), ColumnSpec("name", "string", 8)]
LINEAGE = [("file_name", "string"), ("file_modified", "timestamp_ntz"), ("line_number", "int")]


def put(folder, name, text, when):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_pipe_loads_each_name_once_across_restarts_and_replays(spark, tmp_path):
    stage = str(tmp_path / "stage")
    target = LoadTarget(spark, str(tmp_path / "t"), record_schema(COLUMNS, LINEAGE), "people")

    def parse(files):
        return parse_delimited(files, COLUMNS)

    os.makedirs(stage)
    pipe = StagedFileIngest(folder_arrivals(spark, stage, "csv", "*.csv", max_files_per_batch=1), target, parse,
                            str(tmp_path / "ck"), str(tmp_path / "w"), "people_pipe", on_error="skip_file")
    put(stage, "a/one.csv", "ID,NAME\n1,ann\n2,bob\n", dt.datetime(2024, 1, 1, 8))
    put(stage, "a/bad.csv", "ID,NAME\n3,cy\nx,dee\n", dt.datetime(2024, 1, 1, 9))
    pipe.run_available()
    put(stage, "a/one.csv", "ID,NAME\n9,zed\n", dt.datetime(2024, 1, 2))
    put(stage, "b/two.csv", "ID,NAME\r\n4,eve\r\n", dt.datetime(2024, 1, 3))
    pipe.run_available()
    rows = sorted((r.file_name, r.id) for r in target.rows().collect())
    assert rows == [("a/one.csv", 1), ("a/one.csv", 2), ("b/two.csv", 4)]
    assert {r.file_modified for r in target.rows().collect() if r.file_name == "b/two.csv"} == {dt.datetime(2024, 1, 3)}
    listing = read_stage_folder(spark, stage, "csv", "*.csv")
    pipe._load_batch(listing, 0)
    assert target.rows().count() == 3
    status = {r.file_name: r.status for r in ingest_status(listing, target.ledger(), "people_pipe").collect()}
    assert status == {"a/one.csv": "LOADED", "a/bad.csv": "LOAD_FAILED", "b/two.csv": "LOADED"}
    target.truncate()
    assert target.ledger().filter(F.col("pipe_name") == "people_pipe").count() == 3


def test_pipe_over_a_growing_stage_table(spark, tmp_path):
    """The first delivery of a name counts, also within one batch, and an empty file gets its ledger row."""
    stage, schema = str(tmp_path / "stage"), "file_name string, file_format string, last_modified timestamp_ntz, content string"
    target = LoadTarget(spark, str(tmp_path / "t"), record_schema(COLUMNS, LINEAGE), "people")
    waves = [[("a.csv", "csv", dt.datetime(2024, 1, 2), "ID,NAME\n2,late\n"), ("a.csv", "csv", dt.datetime(2024, 1, 1), "ID,NAME\n1,ann\n")],
             [("a.csv", "csv", dt.datetime(2024, 1, 3), "ID,NAME\n3,cy\n"), ("empty.csv", "csv", dt.datetime(2024, 1, 3), "")]]
    for wave in waves:
        spark.createDataFrame(wave, schema).write.mode("append").parquet(stage)
        arrivals = spark.readStream.schema(schema).parquet(stage)
        StagedFileIngest(arrivals, target, lambda files: parse_delimited(files, COLUMNS), str(tmp_path / "ck"),
                         str(tmp_path / "w"), "people_pipe").run_available()
    assert [(r.file_name, r.id) for r in target.rows().collect()] == [("a.csv", 1)]
    status = ingest_status(spark.read.parquet(stage), target.ledger(), "people_pipe").collect()
    assert {r.file_name: r.status for r in status} == {"a.csv": "LOADED", "empty.csv": "LOADED"}


def test_late_rows_count_once_across_restarts(spark, tmp_path):
    source, schema = str(tmp_path / "orders"), "id long, changed timestamp_ntz, loaded timestamp_ntz"
    start, day = dt.datetime(2024, 1, 1), dt.timedelta(days=1)
    waves = [[(1, start, start + day), (2, start, start + day + dt.timedelta(seconds=1)), (1, start, start + day)],
             [(2, start, start + day + dt.timedelta(seconds=1)), (2, start + day, start + day), (3, None, start)]]
    for wave in waves:
        spark.createDataFrame(wave, schema).write.mode("append").parquet(source)
        log = LateRowLog(spark, spark.readStream.schema(schema).parquet(source), ["id", "changed"], "changed", "loaded",
                         str(tmp_path / "t"), str(tmp_path / "ck"))
        log.start(available_now=True).awaitTermination()
    rows = sorted((r.id, r.changed == start, r.is_late) for r in log.rows().collect())
    assert rows == [(1, True, False), (2, False, False), (2, True, True), (3, False, False)]
    assert "rocksdb" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass").lower()


def test_change_merge_ignores_older_and_remembers_deletes(spark, tmp_path):
    schema = "cust_id long, cust_name string, city string, email string, _op string, _version long"
    source = str(tmp_path / "src")
    batches = [
        [(1, "a", "x", None, "I", 1), (2, "b", "x", None, "I", 2), (1, "a3", "x", None, "U", 3)],
        [(1, "a2", "x", None, "U", 2), (2, None, None, None, "D", 5), (3, "c", "y", None, "I", 4)],
        [(2, "b4", "x", None, "U", 4), (3, "c", "y", None, "I", 4)],
    ]
    merge = None
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        if merge is None:
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
            merge = ChangeFeedMerge(spark, stream, "cust_id", ["cust_name", "city", "email"], str(tmp_path / "t"),
                                    str(tmp_path / "ck"), compact_every=1)
        merge.start(available_now=True).awaitTermination()
    got = sorted((r.cust_id, r.cust_name, r.version) for r in merge.current().collect())
    assert got == [(1, "a3", 3), (3, "c", 4)]


def test_large_file_is_loaded_by_many_tasks(spark, tmp_path):
    """Made up: one long file with CRLF line ends, blank lines and a bad record, and a short one without a last line end."""
    stage, lines = str(tmp_path / "stage"), ["ID,NAME"] + [f'{i},"n, {i % 97}"' for i in range(40_000)]
    lines[500], lines[30_001] = "", "x,bad"
    put(stage, "2024/long.csv", "\r\n".join(lines) + "\r\n", dt.datetime(2024, 1, 5))
    put(stage, "short.csv", "ID,NAME\n7,seven", dt.datetime(2024, 1, 6))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        by_line = read_stage_lines(spark, stage, "*.csv")
        assert by_line.select(F.spark_partition_id()).distinct().count() > 10
        results = []
        for name, files in [("lines", by_line), ("files", file_versions(read_stage_folder(spark, stage, "csv", "*.csv")))]:
            target = LoadTarget(spark, str(tmp_path / name), record_schema(COLUMNS, LINEAGE))
            load = copy_into(target, files, lambda f: parse_delimited(f, COLUMNS), str(tmp_path / f"w_{name}"), on_error="continue")
            results.append([sorted(load.loaded.collect()), sorted(load.files.collect()),
                            sorted((r.file_name, r.line_number, r.error_kind) for r in load.rejects.collect())])
            assert copy_into(target, files, lambda f: parse_delimited(f, COLUMNS), str(tmp_path / f"again_{name}")).loaded.isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert results[0] == results[1]
    assert len(results[0][0]) == 39_999 and results[0][2] == [("2024/long.csv", 30_002, "cast")]


def test_stage_folder_listing_and_load(spark, tmp_path):
    stage = str(tmp_path / "stage")
    put(stage, "2024/01/p.csv", "ID,NAME\n1,Zoë\n", dt.datetime(2024, 1, 5, 12, 30))
    put(stage, "2024/02/q.csv", "ID,NAME\n2,Kraków\n", dt.datetime(2024, 2, 5))
    import gzip
    os.makedirs(os.path.join(stage, "2024", "03"))
    with gzip.open(os.path.join(stage, "2024", "03", "r.csv.gz"), "wt", encoding="utf-8") as fh:
        fh.write("ID,NAME\n3,Málaga\n")
    stamp = dt.datetime(2024, 3, 1).replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(os.path.join(stage, "2024", "03", "r.csv.gz"), (stamp, stamp))
    listing = read_stage_folder(spark, stage)
    got = sorted((r.file_name, r.file_format, r.last_modified, r.content) for r in listing.collect())
    assert got == [("2024/01/p.csv", "csv", dt.datetime(2024, 1, 5, 12, 30), "ID,NAME\n1,Zoë\n"),
                   ("2024/02/q.csv", "csv", dt.datetime(2024, 2, 5), "ID,NAME\n2,Kraków\n"),
                   ("2024/03/r.csv.gz", "csv", dt.datetime(2024, 3, 1), "ID,NAME\n3,Málaga\n")]
    target = LoadTarget(spark, str(tmp_path / "t"), record_schema(COLUMNS, LINEAGE))

    def parse(files):
        return parse_delimited(files, COLUMNS)

    result = copy_into(target, file_versions(listing), parse, str(tmp_path / "w"), on_error="continue")
    assert sorted(r.name for r in result.loaded.collect()) == ["Kraków", "Málaga", "Zoë"]
