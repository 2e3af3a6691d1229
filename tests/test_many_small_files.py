"""Tests for loads with too many small files to collect their paths to the driver."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import (
    SPECIAL_CHAR_FILE_NAMES,
    EDGE_CASE_TRIPS,
    to_multiset,
    drifted,
    write_test_file,
    write_corrupt_parquet,
    rows_of,
    settings,
    make_trips,
    collect_sorted_rows,
    read_vendor_ids,
    wide,
)
from tripdock import DAILY_TRIPS, daily_load, load_landing_area
from tripdock.plans.files import load_files
from tripdock.sinks.target import LoadTransaction
from tripdock.sources.files import CheckedFiles
from tripdock.sources.listing import list_files


@pytest.fixture
def as_if_many(monkeypatch):
    monkeypatch.setattr("tripdock.sources.files.FEW_READS", 0)


def test_only_large_file_paths_are_collected_to_driver(spark, landing):
    for i in range(1_100):
        write_test_file(landing / str(i), pa.table({"id": [i]}))
    write_test_file(
        landing / "large",
        pa.table({"id": np.arange(1_100, 700_000)}),
        compression="none",
    )
    validated = CheckedFiles.check(
        list_files(spark, str(landing)), spark.range(0).schema
    )
    collected_uris = [
        read.uri for chunk in validated.chunks_to_read() for read in chunk.reads
    ]
    assert collected_uris == [f"file://{landing}/large"]
    assert np.array_equal(
        np.sort(rows_of(validated).toArrow()["id"]), np.arange(700_000)
    )


def test_loads_every_run_and_rejects_only_corrupt_file(
    spark, landing, target, as_if_many, monkeypatch
):
    monkeypatch.setattr("tripdock.sources.files.READS_PER_CHUNK", 50)
    file_runs = [
        (write_test_file(landing / name, wide(EDGE_CASE_TRIPS)), 1)
        for name in SPECIAL_CHAR_FILE_NAMES
    ]
    file_runs += [
        (write_test_file(landing / "often", drifted(make_trips(7))), 131),
        (write_corrupt_parquet(landing / "bad"), 1),
    ]
    report = load_files(
        spark.createDataFrame(file_runs, "uri string, runs long"), target
    )
    expected = [EDGE_CASE_TRIPS] * len(SPECIAL_CHAR_FILE_NAMES) + [make_trips(7)] * 131
    assert to_multiset(target.read(spark)) == to_multiset(pa.concat_tables(expected))
    assert collect_sorted_rows(report.failures, "uri", "status") == [
        (f"{landing}/bad", "damaged")
    ]


def test_loads_latest_version_of_file_overwritten_after_validation(
    spark, landing, target, as_if_many, monkeypatch
):
    write_test_file(landing / "x", make_trips(1))
    original_stage = LoadTransaction.stage
    pending_uploads = [make_trips(2, 3)]

    def overwrite_then_stage(*args):
        if pending_uploads:
            write_test_file(landing / "x", pending_uploads.pop())
        return original_stage(*args)

    monkeypatch.setattr(LoadTransaction, "stage", overwrite_then_stage)
    load_landing_area(spark, str(landing), target)
    assert read_vendor_ids(spark, target) == [2, 3]


def test_preserves_dates_written_with_legacy_rebase_mode(spark, landing, as_if_many):
    dates_df = spark.sql("SELECT DATE '1000-01-01' AS day")
    with settings(spark, {"spark.sql.parquet.datetimeRebaseModeInWrite": "LEGACY"}):
        dates_df.write.parquet(str(landing / "days"))
    validated = CheckedFiles.check(list_files(spark, str(landing)), dates_df.schema)
    assert to_multiset(rows_of(validated)) == to_multiset(dates_df)


def test_daily_folder_is_loaded_atomically(spark, landing, target, as_if_many):
    day = date(2024, 1, 15)
    valid_dir, corrupt_dir = (
        landing / fleet / DAILY_TRIPS.file_name(day) for fleet in "ab"
    )
    write_test_file(valid_dir / "part-0.parquet", make_trips(1))
    write_test_file(valid_dir / "part-1.parquet", drifted(make_trips(2)))
    write_test_file(corrupt_dir / "part-0.parquet", make_trips(3))
    write_corrupt_parquet(corrupt_dir / "part-1.parquet")
    report = daily_load(spark, str(landing), target, day, folders=True)
    assert read_vendor_ids(spark, target) == [1, 2]
    assert collect_sorted_rows(report.failures, "uri", "status") == [
        (f"file://{corrupt_dir}", "damaged")
    ]
