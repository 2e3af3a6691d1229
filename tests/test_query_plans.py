"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    drifted,
    get_executed_plan,
    write_test_file,
    rows_of,
    settings,
    make_trips,
    wide,
)
from tripdock import TRIP_COLUMNS, TRIP_SCHEMA, UploadArchive
from tripdock.audits import queries as audits
from tripdock.operators.projection import align_to_schema
from tripdock.plans import queries as loads
from tripdock.plans import uploads
from tripdock.sources.files import CheckedFiles
from tripdock.sources.listing import list_files
from tripdock.sources.parquet import read_input


@pytest.fixture(autouse=True)
def as_if_large(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, {**conf, "spark.sql.maxMetadataStringLength": "1000"}):
        yield


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("named", ["x.parquet", ""], ids=["file", "folder"])
def test_batch_load_uses_one_pruned_jvm_scan(spark, landing, named):
    write_test_file(landing / "x.parquet", wide(make_trips(1)))
    plan = get_executed_plan(
        align_to_schema(read_input(spark, str(landing / named)).rows, TRIP_SCHEMA)
    )
    assert [sorted(columns) for columns in get_scanned_columns(plan)] == [
        sorted(TRIP_COLUMNS)
    ]
    assert not re.search("Exchange|Arrow|Python", plan)


def test_multi_file_load_uses_one_pruned_jvm_scan_per_schema(spark, landing):
    for name in ("a[1].parquet", "_fleet/b é", "c"):
        write_test_file(
            landing / name, (drifted if name == "c" else wide)(make_trips(1))
        )
    files_df = list_files(spark, str(landing)).selectExpr("uri", "length(path) AS runs")
    plan = get_executed_plan(rows_of(CheckedFiles.check(files_df, TRIP_SCHEMA)))
    assert [sorted(columns) for columns in get_scanned_columns(plan)] == [
        sorted(TRIP_COLUMNS)
    ] * 2
    assert not re.search("Exchange|Arrow|Python", plan)


@pytest.fixture
def archive_rows(spark, data_root, target, monkeypatch):
    """Return a function that captures the DataFrame a full sample archive load would append."""

    def capture_appended_df(runs, **overrides):
        appended_dfs = []
        monkeypatch.setattr(
            uploads, "append_table", lambda df, *_, **__: appended_dfs.append(df)
        )
        for name, value in overrides.items():
            monkeypatch.setattr(uploads, name, value)
        archive = UploadArchive.open(spark, str(data_root / "sf0.01"))
        uploads_df = archive.uploads(TRIP_SCHEMA).selectExpr("*", f"{runs} AS runs")
        uploads.append_uploads(uploads_df, archive, target, TRIP_SCHEMA)
        return appended_dfs[0]

    return capture_appended_df


@pytest.mark.parametrize("named_ids", [2000, 5])
def test_upload_load_pushes_down_file_id_filter(archive_rows, named_ids):
    plan = get_executed_plan(archive_rows(2, FILTER_LIMIT=named_ids))
    assert len(re.findall(r"PushedFilters: \[[^]]*In\(file_id", plan)) == 2
    assert not re.search(r"\bExchange", plan)


def test_high_repeat_counts_do_not_add_scans(archive_rows):
    assert (
        len(
            get_scanned_columns(
                get_executed_plan(archive_rows(100, ROWS_PER_TASK=100_000))
            )
        )
        == 2
    )


def test_bulk_upload_does_not_skew_shuffle_join(spark, archive_rows):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    with settings(spark, conf):
        df = archive_rows(1, BROADCAST_LIMIT=0, ROWS_PER_TASK=100)
        partition_sizes = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    # The bulk upload alone accounts for 1/12 of the rows.
    assert max(partition_sizes) < sum(partition_sizes) / 25


def test_upload_matching_shuffles_digests_and_scans_tables_once(spark, data_root):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_executed_plan(
            audits.find_loaded_files(spark, str(data_root / "sf0.001"))
        )
    assert not re.search(r"Exchange hashpartitioning\(.*VendorID", plan)
    assert len(re.findall("FileScan.*warehouse_trips", plan)) == 1
    assert len(re.findall("FileScan.*trips_v1.parquet", plan)) == 1


def test_count_prunes_all_columns_and_preview_uses_collect_limit(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert get_scanned_columns(
        get_executed_plan(loads.count_trip_rows(spark, data_dir))
    ) == [[], []]
    assert get_executed_plan(loads.preview_trips(spark, data_dir)).startswith(
        "CollectLimit 5"
    )


@pytest.mark.parametrize(
    "query",
    [
        loads.list_missed_files,
        audits.load_run_outcomes,
        audits.reconcile_file_loads,
        audits.find_loaded_files,
        audits.daily_file_gaps,
        audits.repeated_table_rows,
        audits.approx_distinct_trips,
        audits.loaded_value_profile,
    ],
)
def test_audits_use_equi_joins_run_in_jvm_and_prune_large_text_columns(
    spark, data_root, query
):
    plan = get_executed_plan(query(spark, str(data_root / "sf0.001")))
    assert not re.search("CartesianProduct|NestedLoop|Arrow|Python|collect_", plan)
    scanned_columns = {
        column for columns in get_scanned_columns(plan) for column in columns
    }
    assert not scanned_columns & {"body", "metadata", "meter_note"}
