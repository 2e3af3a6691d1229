from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    make_archive,
    make_events,
    to_spark_df,
    at_minute,
    write_test_file,
    make_trips,
    collect_sorted_rows,
    read_vendor_ids,
)
from tripdock import (
    DAILY_TRIPS,
    FILE_LOG,
    TRIP_SCHEMA,
    UPLOAD_LOG,
    Table,
    UploadArchive,
    backfill_daily_files,
    batch_load,
    catch_up_missed_files,
    stream_notified_objects,
    stream_notified_uploads,
    watch_events,
)
from tripdock.plans import uploads as upload_loads

UPLOADS = [
    (1, "x", 10, "first", make_trips(1)),
    (2, "x", 20, "second", make_trips(2)),
    (3, "copy", 10, "first", make_trips(1)),
    (4, "no-tips", 10, "no_tip", make_trips(4)),
    (5, "junk", 10, None, make_trips()),
    (6, "empty", 10, "first", make_trips()),
]
EARLY_EVENTS = [
    (1, "b", "x", 9),
    (2, "b", "x", 10),
    (2, "b", "x", 10),
    (3, "b", "no-tips", 11),
]
LATE_EVENTS = [
    (2, "b", "x", 19),
    (4, "b", "x", 25),
    (5, "b", "copy", 30),
    (6, "b", "junk", 30),
]


@pytest.fixture
def follow(spark, landing, target, checkpoint):
    def run_stream(uploads=UPLOADS, progress=checkpoint, **options):
        stream_notified_uploads(
            watch_events(spark, str(landing)),
            lambda session: make_archive(session, uploads),
            target,
            progress,
            **options,
        ).awaitTermination()

    return run_stream


@pytest.mark.parametrize(
    "waves", [(EARLY_EVENTS, LATE_EVENTS), (LATE_EVENTS, EARLY_EVENTS)]
)
@pytest.mark.parametrize(
    ("once", "stored"), [(False, [1, 1, 1, 1, 2]), (True, [1, 1, 2])]
)
def test_each_event_loads_upload_version_as_of_delivery_time(
    spark, landing, target, follow, waves, once, stored
):
    for batch_index, batch in enumerate(waves):
        write_test_file(landing / str(batch_index), make_events(batch))
        follow(each_upload_once=once)
    follow(each_upload_once=once)
    assert read_vendor_ids(spark, target) == stored
    failures_df = UPLOAD_LOG.read(spark, target).filter("status != 'loaded'")
    assert collect_sorted_rows(failures_df, "uri", "status", "detail", "runs") == [
        ("gs://b/junk", "unreadable", None, 1),
        ("gs://b/no-tips", "missing_columns", "tip_amount", 1),
        ("gs://b/x", "not_found", None, 1),
    ]


def test_batch_above_broadcast_limit_loads_same_rows(
    spark, landing, target, follow, monkeypatch
):
    monkeypatch.setattr("tripdock.streaming.notifications.BROADCAST_LIMIT", 0)
    write_test_file(landing / "events", make_events(EARLY_EVENTS + LATE_EVENTS))
    follow()
    assert read_vendor_ids(spark, target) == [1, 1, 1, 1, 2]


def test_upload_deduplication_survives_checkpoint_reset(
    spark, landing, target, follow, tmp_path
):
    write_test_file(landing / "events", make_events(EARLY_EVENTS))
    follow(each_upload_once=True)
    follow(each_upload_once=True, progress=str(tmp_path / "new"))
    assert read_vendor_ids(spark, target) == [1]


def test_restart_after_crash_does_not_duplicate_runs(
    spark, landing, target, follow, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("the machine is gone")

    write_test_file(landing / "events", make_events(EARLY_EVENTS))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(Table, "refresh", raise_connection_error)
        follow()
    follow()
    assert read_vendor_ids(spark, target) == [1, 1]


def test_object_stream_loads_current_object_contents(
    spark, landing, target, checkpoint, tmp_path
):
    bucket = tmp_path / "bucket"
    for version in (1, 2):
        write_test_file(bucket / "x", make_trips(version))
        event_rows = [(version, str(bucket), name, 0) for name in ("x", "x", "absent")]
        write_test_file(landing / str(version), make_events(event_rows))
        events_df = watch_events(spark, str(landing))
        stream_notified_objects(
            events_df, target, checkpoint, scheme="file"
        ).awaitTermination()
    assert read_vendor_ids(spark, target) == [1, 1, 2, 2]
    assert FILE_LOG.read(spark, target).filter("status = 'not_found'").count() == 2


def test_archive_discovers_versioned_row_tables_in_folder(spark, landing):
    for name in ("landing_files", "trips_v1", "trips_v3", "warehouse_trips"):
        write_test_file(landing / f"{name}.parquet", make_trips())
    assert list(UploadArchive.open(spark, str(landing)).row_tables) == [
        "trips_v1",
        "trips_v3",
    ]


def test_catch_up_loads_only_uploads_without_matching_event(spark, target):
    event_rows = [
        (1, "b", "x", 19),
        (2, "b", "copy", 10),
        (2, "b", "copy", 10),
        (3, "other", "junk", 99),
    ]
    events_df = to_spark_df(spark, make_events(event_rows))
    archive = make_archive(spark, UPLOADS)
    report = catch_up_missed_files(events_df, archive, target)
    assert collect_sorted_rows(report.outcomes, "file_id", "status") == [
        (2, "loaded"),
        (4, "missing_columns"),
        (5, "unreadable"),
        (6, "loaded"),
    ]
    assert catch_up_missed_files(events_df, archive, target).rows_written == 0
    assert read_vendor_ids(spark, target) == [2]


def test_catch_up_loads_only_uploads_before_cutoff(spark, target):
    events_df = to_spark_df(spark, make_events([]))
    archive = make_archive(spark, UPLOADS)
    catch_up_missed_files(events_df, archive, target, before=at_minute(20))
    assert read_vendor_ids(spark, target) == [1]


def test_catch_up_and_bucket_loads_do_not_duplicate_rows(spark, landing, target):
    start_date = date(2024, 1, 1)
    end_date = date(2024, 1, 2)
    names = [DAILY_TRIPS.file_name(day) for day in (start_date, end_date)]
    far_future_minute = 53_000_000
    uploads = [
        (file_id, name, 0, "first", make_trips(file_id))
        for file_id, name in enumerate(names)
    ]
    archive = make_archive(
        spark, [*uploads, (3, "replaced", far_future_minute, "first", make_trips(3))]
    )
    archive = replace(
        archive, listing=archive.listing.replace("b", str(landing), "bucket")
    )
    for vendor_id, name in enumerate([*names, "replaced"]):
        uri = write_test_file(landing / name, make_trips(vendor_id))
        if vendor_id != 1:
            batch_load(spark, uri, target, preview=0)
    catch_up_missed_files(
        to_spark_df(spark, make_events([])), archive, target, scheme="file"
    )
    summary_df = backfill_daily_files(spark, str(landing), target, start_date, end_date)
    assert read_vendor_ids(spark, target) == [0, 1, 2, 3]
    assert (
        collect_sorted_rows(summary_df, "loaded_files", "failed_files", "appended_rows")
        == [(1, 0, 1)] * 2
    )


@pytest.mark.parametrize(
    "limits",
    [
        "FILTER_LIMIT",
        "BROADCAST_LIMIT",
        "ROWS_PER_TASK",
        "BROADCAST_LIMIT ROWS_PER_TASK",
        "",
    ],
)
def test_size_limit_fallbacks_write_same_rows(spark, target, monkeypatch, limits):
    for limit in limits.split():
        monkeypatch.setattr(upload_loads, limit, 1)
    archive = make_archive(spark, UPLOADS)
    runs_df = archive.uploads(TRIP_SCHEMA).selectExpr(
        "*", "if(file_id = 2, 100, 2) AS runs"
    )
    report = upload_loads.append_uploads(runs_df, archive, target, TRIP_SCHEMA)
    assert read_vendor_ids(spark, target) == [1] * 4 + [2] * 100
    assert (report.rows_written, report.loaded_runs, report.failed_runs) == (
        104,
        106,
        4,
    )
