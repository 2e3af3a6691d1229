import pyarrow as pa
import pytest

from tests.helpers import (
    SPECIAL_CHAR_FILE_NAMES,
    EDGE_CASE_TRIPS,
    to_multiset,
    drifted,
    lowercase_column_names,
    write_test_file,
    write_corrupt_parquet,
    cast_columns,
    make_trips,
    collect_sorted_rows,
    read_vendor_ids,
    wide,
    without_tips,
)
from tripdock import (
    FILE_LOG,
    TRIP_SCHEMA,
    check_file_schemas,
    create_table_if_needed,
    load_files,
    load_landing_area,
    load_notified_files,
    refused_files,
    retry_refused_files,
)
from tripdock.plans.files import append_checked_files
from tripdock.sinks.target import LoadTransaction
from tripdock.sources.files import CheckedFiles
from tripdock.sources.listing import list_files


@pytest.fixture
def mixed(landing):
    # The string contents are synthetic: a marker file and a truncated upload.
    contents = {
        "a/odd.parquet": wide(EDGE_CASE_TRIPS),
        "a/deep/er/_drifted": drifted(make_trips(7)),
        "a/empty.parquet": make_trips(),
        "a/_SUCCESS": "",
        "b/cut.parquet": "PAR1 and then nothing",
        "b/lacking.parquet": lowercase_column_names(without_tips(make_trips(8))),
        "b/texts.parquet": cast_columns(make_trips(9, 9), tip_amount=pa.string()),
    }
    for path, content in contents.items():
        write_test_file(landing / path, content)
    return str(landing)


def load_via_notifications(spark, target, *objects):
    events_df = spark.createDataFrame(
        [(str(bucket), name) for bucket, name in objects], "bucket string, name string"
    )
    return load_notified_files(events_df, target, scheme="file")


def test_dry_run_validates_each_file_schema_independently(spark, mixed):
    assert collect_sorted_rows(check_file_schemas(spark, mixed)) == [
        ("a", "_SUCCESS", "unreadable", None, None),
        ("a", "deep/er/_drifted", "needs_widening", "VendorID,passenger_count", 1),
        ("a", "empty.parquet", "fits", None, 0),
        ("a", "odd.parquet", "fits", None, 6),
        ("b", "cut.parquet", "unreadable", None, None),
        ("b", "lacking.parquet", "missing_columns", "VendorID,tip_amount", 1),
        ("b", "texts.parquet", "type_mismatch", "tip_amount", 2),
    ]


def test_invalid_files_are_rejected_individually_and_logged_with_reasons(
    spark, mixed, target
):
    report = load_landing_area(spark, mixed, target)
    assert to_multiset(target.read(spark)) == to_multiset(
        EDGE_CASE_TRIPS
    ) + to_multiset(make_trips(7))
    assert (report.rows_written, report.loaded_runs, report.failed_runs) == (7, 3, 4)
    assert collect_sorted_rows(
        report.failures.filter("detail IS NOT NULL"), "uri", "status"
    ) == [
        (f"file://{mixed}/a/_SUCCESS", "unreadable"),
        (f"file://{mixed}/b/cut.parquet", "unreadable"),
        (f"file://{mixed}/b/lacking.parquet", "missing_columns"),
        (f"file://{mixed}/b/texts.parquet", "type_mismatch"),
    ]
    log_df = FILE_LOG.read(spark, target).select(report.outcomes.columns)
    assert to_multiset(log_df) == to_multiset(report.outcomes)


def test_report_failures_can_be_retried(spark, landing, mixed, target):
    failures_df = load_landing_area(spark, mixed, target).failures
    write_test_file(landing / "b/cut.parquet", make_trips(5))
    retry_report = load_files(failures_df, target)
    assert (retry_report.rows_written, retry_report.failed_runs) == (1, 3)


def test_retry_loads_repaired_files_only_once(spark, landing, mixed, target):
    load_landing_area(spark, mixed, target)
    write_test_file(landing / "b/cut.parquet", make_trips(5))
    assert [retry_refused_files(spark, target).rows_written for _ in range(2)] == [1, 0]


def test_retry_replays_every_failed_run_after_corrupt_overwrite(spark, landing, target):
    write_test_file(landing / "x", make_trips(1))
    load_via_notifications(spark, target, (landing, "x"))
    write_test_file(landing / "x", "")
    load_via_notifications(
        spark, target, (landing, "x"), (landing, "x"), (landing, "late")
    )
    load_via_notifications(spark, target, (landing, "x"))
    assert [retry_refused_files(spark, target).failed_runs for _ in range(2)] == [4, 4]
    write_test_file(landing / "x", make_trips(2))
    write_test_file(landing / "late", make_trips(3))
    assert [retry_refused_files(spark, target).rows_written for _ in range(2)] == [4, 0]
    assert read_vendor_ids(spark, target) == [1, 2, 2, 2, 3]
    assert refused_files(spark, target).isEmpty()


def test_invalid_bucket_name_fails_only_its_own_run(spark, target):
    events_df = spark.createDataFrame(
        [("no such [bucket", "x")], "bucket string, name string"
    )
    assert collect_sorted_rows(
        load_notified_files(events_df, target).failures, "status"
    ) == [("not_found",)]


def test_empty_landing_area_creates_empty_table(spark, landing, target):
    report = load_landing_area(spark, str(landing), target)
    assert (report.rows_written, report.loaded_runs, report.failed_runs) == (0, 0, 0)
    assert target.read(spark).schema == TRIP_SCHEMA


def test_load_uses_existing_table_schema(spark, mixed, target):
    create_table_if_needed(spark, target, TRIP_SCHEMA[:1])
    assert load_landing_area(spark, mixed, target).rows_written == 9


def test_object_is_loaded_once_per_event_by_literal_name(spark, landing, target):
    for vendor_id, name in enumerate(SPECIAL_CHAR_FILE_NAMES):
        write_test_file(landing / name, make_trips(vendor_id))
    vendor_ids = [
        vendor_id
        for vendor_id in range(len(SPECIAL_CHAR_FILE_NAMES))
        for _ in range(vendor_id + 1)
    ]
    report = load_via_notifications(
        spark, target, *((landing, SPECIAL_CHAR_FILE_NAMES[i]) for i in vendor_ids)
    )
    assert read_vendor_ids(spark, target) == vendor_ids
    assert (report.rows_written, report.failed_runs) == (len(vendor_ids), 0)


def test_load_uses_bucket_from_event(spark, landing, target):
    for vendor_id, bucket in enumerate("abc"):
        write_test_file(landing / bucket / "same.parquet", make_trips(vendor_id))
    load_via_notifications(
        spark, target, (landing / "a", "same.parquet"), (landing / "c", "same.parquet")
    )
    assert read_vendor_ids(spark, target) == [0, 2]


def test_inexact_object_names_are_reported_as_not_found(spark, landing, target):
    write_test_file(landing / "d/x.parquet", make_trips(1))
    names = [
        "d",
        "d/",
        "",
        "d/*",
        "d/X.parquet",
        "d/x.parquet ",
        "d//x.parquet",
        "d/x.parquet/y",
    ]
    names += ["d/../d/x.parquet", "d/x.parquet\0", "n" * 700, None]
    report = load_via_notifications(spark, target, *((landing, name) for name in names))
    assert collect_sorted_rows(report.failures, "status") == [("not_found",)] * len(
        names
    )
    assert read_vendor_ids(spark, target) == []


def test_overwritten_object_is_reloaded(spark, landing, target):
    for vendor_id in (1, 2):
        write_test_file(landing / "x", make_trips(vendor_id))
        load_via_notifications(spark, target, (landing, "x"))
    assert read_vendor_ids(spark, target) == [1, 2]


def test_corrupt_file_with_valid_footer_does_not_block_other_files(
    spark, landing, target
):
    write_test_file(landing / "good", make_trips(1))
    write_corrupt_parquet(landing / "damaged")
    report = load_via_notifications(
        spark, target, *[(landing, "good"), (landing, "damaged")] * 2
    )
    assert read_vendor_ids(spark, target) == [1, 1]
    assert report.failed_runs == 2
    assert collect_sorted_rows(
        FILE_LOG.read(spark, target), "status", "runs", "appended_rows"
    ) == [
        ("damaged", 2, 0),
        ("loaded", 2, 2),
    ]


def test_file_with_page_checksum_mismatch_is_rejected(spark, landing, target):
    path, vendor_id_bytes = landing / "x", b"ABCDEFGH"
    write_test_file(
        path,
        make_trips(int.from_bytes(vendor_id_bytes, "little")),
        compression="none",
        write_page_checksum=True,
    )
    # Deliberately corrupt one byte of the value.
    path.write_bytes(path.read_bytes().replace(vendor_id_bytes, b"XBCDEFGH", 1))
    assert collect_sorted_rows(
        load_via_notifications(spark, target, (landing, "x")).failures, "status"
    ) == [("damaged",)]


def test_files_modified_after_validation_are_revalidated(spark, landing, target):
    for name in ("corrected", "spoilt", "withdrawn"):
        write_test_file(landing / name, make_trips(1))
    validated = CheckedFiles.check(list_files(spark, str(landing)), TRIP_SCHEMA)
    write_test_file(landing / "corrected", make_trips(2, 3), row_group_size=1)
    write_test_file(landing / "spoilt", without_tips(make_trips(4)))
    (landing / "withdrawn").unlink()
    report = append_checked_files(validated, target)
    assert read_vendor_ids(spark, target) == [2, 3]
    assert collect_sorted_rows(report.failures, "status") == [
        ("missing_columns",),
        ("not_found",),
    ]


def test_repeatedly_modified_file_does_not_block_other_files(
    spark, landing, target, monkeypatch
):
    write_test_file(landing / "good", make_trips(1))
    write_test_file(landing / "restless", make_trips(2))
    original_stage = LoadTransaction.stage
    row_counts = iter(range(2, 99))

    def overwrite_then_stage(transaction, key, df):
        write_test_file(landing / "restless", make_trips(*range(next(row_counts))))
        return original_stage(transaction, key, df)

    monkeypatch.setattr(LoadTransaction, "stage", overwrite_then_stage)
    report = load_landing_area(spark, str(landing), target)
    assert (
        read_vendor_ids(spark, target),
        collect_sorted_rows(report.failures, "status"),
    ) == ([1], [("changing",)])


def test_only_chunk_with_corrupt_file_is_restaged(spark, landing, target, monkeypatch):
    for vendor_id in range(20):
        write_test_file(landing / str(vendor_id), make_trips(vendor_id))
    write_corrupt_parquet(landing / "damaged")
    original_stage = LoadTransaction.stage
    staged_keys = []
    monkeypatch.setattr("tripdock.sources.files.READS_PER_CHUNK", 7)
    monkeypatch.setattr(
        LoadTransaction,
        "stage",
        lambda *args: staged_keys.append(args[1]) or original_stage(*args),
    )
    load_landing_area(spark, str(landing), target)
    assert read_vendor_ids(spark, target) == list(range(20))
    assert len(staged_keys) == len(set(staged_keys)) + 1 > 2


def test_loads_valid_file_with_codec_unsupported_by_spark(spark, landing, target):
    write_test_file(landing / "usual", make_trips(1))
    write_test_file(landing / "unusual", make_trips(2), compression="brotli")
    assert load_landing_area(spark, str(landing), target).failed_runs == 0
    assert read_vendor_ids(spark, target) == [1, 2]
