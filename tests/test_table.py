import time
import uuid
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import (
    EDGE_CASE_TRIPS,
    to_multiset,
    to_spark_df,
    write_test_file,
    make_trips,
    collect_sorted_rows,
    read_vendor_ids,
)
from tripdock import (
    TRIP_SCHEMA,
    Table,
    TypeMismatch,
    append_table,
    create_table_if_needed,
)
from tripdock.cluster import run_concurrently
from tripdock.errors import LoadInterrupted
from tripdock.sinks.target import AuditLog
from tripdock.storage import Storage


@pytest.fixture
def name():
    return f"db_{uuid.uuid4().hex}.trips"


def drop_from_catalog(spark, table):
    """Drop the table to simulate a new cluster's empty catalog. External table files are kept."""
    spark.sql(f"DROP TABLE {table.name}")


def test_creates_missing_table_and_database(spark, target):
    assert target.stored_schema(spark) is None
    assert create_table_if_needed(spark, target, TRIP_SCHEMA) == TRIP_SCHEMA
    assert spark.table(target.name).isEmpty()


def test_empty_table_schema_persists_across_sessions(spark, target):
    create_table_if_needed(spark, target, TRIP_SCHEMA)
    assert create_table_if_needed(spark, target, spark.range(0).schema) == TRIP_SCHEMA
    drop_from_catalog(spark, target)
    assert create_table_if_needed(spark, target, spark.range(0).schema) == TRIP_SCHEMA


@pytest.mark.parametrize("folder", ["plain", "it's 100%25 é"])
def test_append_to_unregistered_table_preserves_existing_rows(
    spark, tmp_path, name, folder
):
    write_test_file(tmp_path / folder / "earlier.parquet", EDGE_CASE_TRIPS)
    table = Table(name, str(tmp_path / folder))
    assert table.stored_schema(spark) == TRIP_SCHEMA
    assert not spark.catalog.tableExists(name)
    append_table(to_spark_df(spark, make_trips(7)), table)
    drop_from_catalog(spark, table)
    append_table(
        to_spark_df(spark, make_trips(7)).select(TRIP_SCHEMA.names[::-1]), table
    )
    drop_from_catalog(spark, table)
    assert to_multiset(table.read(spark)) == to_multiset(EDGE_CASE_TRIPS) + to_multiset(
        make_trips(7, 7)
    )


@pytest.mark.parametrize("pattern", ["{}", "{}.trips", "spark_catalog.`{}`.Trips"])
def test_table_location_is_resolved_from_name(spark, pattern):
    table = Table(pattern.format(f"n_{uuid.uuid4().hex}"))
    append_table(to_spark_df(spark, make_trips(1)), table)
    drop_from_catalog(spark, table)
    append_table(to_spark_df(spark, make_trips(2)), table)
    assert read_vendor_ids(spark, table) == [1, 2]


@pytest.mark.parametrize("bad", ["", "a..b", "a.b.c.d", "a.`b"])
def test_rejects_malformed_table_name(bad):
    with pytest.raises(ValueError):
        Table(bad)


def test_rejects_location_that_conflicts_with_catalog(spark, target, tmp_path):
    create_table_if_needed(spark, target, TRIP_SCHEMA)
    with pytest.raises(ValueError, match="lies at"):
        append_table(
            to_spark_df(spark, make_trips(1)), replace(target, location=str(tmp_path))
        )


def test_rejects_locations_where_readers_would_miss_appended_rows(
    spark, tmp_path, name
):
    with pytest.raises(ValueError, match="as a pattern"):
        Table(name, str(tmp_path / "trips[1]"))
    write_test_file(tmp_path / "split/day=1/x.parquet", make_trips(1))
    (tmp_path / "streamed/_spark_metadata").mkdir(parents=True)
    for folder, reason in {"split": "is partitioned", "streamed": "file sink"}.items():
        with pytest.raises(ValueError, match=reason):
            append_table(
                to_spark_df(spark, make_trips(2)), Table(name, str(tmp_path / folder))
            )


def test_append_rejects_narrowing_double_to_bigint(spark, target):
    append_table(spark.range(1), target)
    with pytest.raises(TypeMismatch):
        append_table(spark.sql("SELECT 1.5D AS id"), target)
    assert collect_sorted_rows(target.read(spark)) == [(0,)]


def test_nested_and_decimal_columns_round_trip(spark, target):
    struct_fields = ", ".join(f"{n} AS `field {n}`" for n in range(40))
    df = spark.sql(
        f"SELECT 1.25 AS d, array(1) AS a, map('k', 2) AS `m.n`, struct({struct_fields}) AS s"
    )
    append_table(df, target)
    append_table(df, target)
    assert target.read(spark).collect() == df.collect() * 2


@pytest.mark.parametrize("staged", [True, False])
def test_writer_options_apply_to_output_files(spark, tmp_path, name, staged):
    table = Table(name, str(tmp_path), {"compression": "gzip"}, staged=staged)
    assert append_table(spark.range(3, numPartitions=1), table) == 3
    [file] = tmp_path.glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "GZIP"


@pytest.mark.parametrize(
    "kind",
    ["orc", "parquet PARTITIONED BY (a)", "parquet CLUSTERED BY (a) INTO 2 BUCKETS"],
)
def test_orc_partitioned_and_bucketed_tables_use_native_writer(spark, kind):
    table = Table(f"n_{uuid.uuid4().hex}")
    spark.sql(f"CREATE TABLE {table.name} (a bigint, b varchar(5)) USING {kind}")
    df = spark.sql("SELECT 'x' AS b, 1 AS a")
    assert [append_table(df, table, load_id=i) for i in "112"] == [1, 0, 1]
    assert (
        collect_sorted_rows(spark.table(table.name).filter("a = 1"), "a", "b")
        == [(1, "x")] * 2
    )


def test_failed_write_commits_no_rows_or_audit_records(spark, tmp_path, name):
    table = Table(name, str(tmp_path))
    log = AuditLog("notes", "id bigint")
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        append_table(failing_df, table, load_id="x", logs={log: spark.range(1)})
    assert table.read(spark).isEmpty()
    assert log.read(spark, table).isEmpty()
    assert append_table(spark.range(3), table, load_id="x") == 3


def test_task_retries_do_not_duplicate_rows(spark, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    df = spark.range(100_000, numPartitions=2)
    assert append_table(df.mapInArrow(fail_first_attempt, df.schema), target) == 100_000
    assert to_multiset(target.read(spark)) == to_multiset(df)


def test_append_does_not_list_existing_files(spark, target):
    target = replace(target, refreshed=False)
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    append_table(spark.range(3), target)
    assert spark.table(target.name).count() == 3
    files_discovered = metrics.METRIC_FILES_DISCOVERED().getCount()
    append_table(spark.range(3), target)
    assert metrics.METRIC_FILES_DISCOVERED().getCount() == files_discovered
    assert target.read(spark).count() == 6


def test_append_refreshes_table_by_qualified_name(spark, target, monkeypatch):
    refreshed_tables = []
    monkeypatch.setattr(
        type(spark.catalog),
        "refreshTable",
        lambda _, name: refreshed_tables.append(name),
    )
    append_table(spark.range(3), target)
    assert [name.replace("`", "") for name in refreshed_tables] == [target.name]


def test_schema_inference_does_not_list_all_files(spark, tmp_path, name, monkeypatch):
    write_test_file(tmp_path / "earlier.parquet", EDGE_CASE_TRIPS)
    file_names = iter(["earlier.parquet"] * 1_000)
    monkeypatch.setattr(Storage, "names", lambda *_: file_names)
    assert Table(name, str(tmp_path)).stored_schema(spark) == TRIP_SCHEMA
    assert len(list(file_names)) >= 900


def test_staged_files_are_moved_on_task_commit(spark, tmp_path, name):
    def wait_for_first_task(batches):
        for _ in range(300 * TaskContext.get().partitionId()):
            if list(tmp_path.glob("_loads/staged/*/*/part-00000*")):
                yield from batches
                return
            time.sleep(0.1)

    df = spark.range(2, numPartitions=2)
    df = df.mapInArrow(wait_for_first_task, df.schema)
    assert append_table(df, Table(name, str(tmp_path))) == 1


def test_cached_table_includes_appended_rows(spark, target):
    append_table(spark.range(3), target)
    cached_df = spark.table(target.name).cache()
    assert cached_df.count() == 3
    append_table(spark.range(3), target)
    assert spark.table(target.name).count() == 6
    cached_df.unpersist()


def test_load_with_row_count_mismatch_is_not_published(spark, target):
    with pytest.raises(RuntimeError, match="3 rows, not 4"):
        append_table(spark.range(3), target, expected_rows=4)
    assert target.read(spark).isEmpty()


@pytest.mark.parametrize("moves_before_crash", range(6))
def test_load_commits_exactly_once_after_crash_at_any_step(
    spark, target, monkeypatch, moves_before_crash
):
    df = spark.range(40, numPartitions=4)
    log = AuditLog("notes", "id bigint")
    logs = {log: spark.range(1, numPartitions=1)}
    create_table_if_needed(spark, target, df.schema)
    original_move = Storage.move
    remaining_moves = iter(range(moves_before_crash))

    def move_or_fail(storage, source, destination):
        if next(remaining_moves, None) is None:
            raise ConnectionError("the machine is gone")
        original_move(storage, source, destination)

    # The receipt is moved first, which commits the load.
    expected_error = LoadInterrupted if moves_before_crash else ConnectionError
    with monkeypatch.context() as patch, pytest.raises(expected_error):
        patch.setattr(Storage, "move", move_or_fail)
        append_table(df, target, load_id="x", logs=logs)

    stored_count = target.read(spark).count()
    assert (log.read(spark, target).count(), stored_count) == (
        (1, 40) if moves_before_crash else (0, 0)
    )
    append_table(df, target, load_id="x", logs=logs)
    assert to_multiset(target.read(spark)) == to_multiset(df)
    assert collect_sorted_rows(log.read(spark, target), "id", "load_id") == [(0, "x")]


@pytest.mark.parametrize("object_stores", [(), ("file",)])
def test_write_once_keeps_first_write_for_all_writers(
    spark, tmp_path, monkeypatch, object_stores
):
    monkeypatch.setattr("tripdock.storage._OBJECT_STORES", object_stores)
    receipt_path = str(tmp_path / "receipts/one/note")

    def write_and_read(text):
        storage = Storage(spark, receipt_path)
        storage.write_once(receipt_path, text, drafts=str(tmp_path / "drafts"))
        return storage.read_text(receipt_path)

    # The local filesystem can only simulate an object store when writes are sequential.
    concurrency = 1 if object_stores else 8
    assert (
        len(set(run_concurrently(spark, write_and_read, "abcdefgh", concurrency))) == 1
    )


def test_only_one_concurrent_load_attempt_commits(spark, target):
    table = target.open(spark, spark.range(0).schema)

    def stage_with_competing_commit(attempt):
        spark.range(5).write.parquet(attempt.rows)
        append_table(spark.range(5), target, load_id="x")
        return 5

    assert table.ledger.run_load("x", stage_with_competing_commit) == 0
    assert target.read(spark).count() == 5


def test_storage_deletes_only_directories_it_created(spark, tmp_path):
    with pytest.raises(KeyError):
        Storage(spark, str(tmp_path)).discard(str(tmp_path))
    assert tmp_path.exists()
