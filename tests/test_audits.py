from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    INF,
    NAN,
    BASE_TIME,
    make_archive,
    make_events,
    to_spark_df,
    at_minute,
    make_arrow_table,
    make_trips,
    collect_sorted_rows,
)
from tripdock import append_table, load_with_control_totals
from tripdock.audits.copies import (
    compare_row_counts,
    estimate_distinct_trips_per_date,
    find_loaded_uploads,
    find_duplicate_rows,
)
from tripdock.audits.gaps import find_daily_gaps
from tripdock.audits.profile import profile_columns
from tripdock.audits.runs import reconcile_uploads, get_run_outcomes

ALL_NULL_ROW = (None,) * 6
ZERO = (1, None, None, NAN, 0.0, None)
MINUS_ZERO = (1, None, None, -NAN, -0.0, None)
SHIFTED_VALUES_ROW = (1, None, None, NAN, None, 0.0)


@pytest.fixture
def archive(spark):
    return make_archive(
        spark,
        [
            (1, "x", 10, "first", make_trips(1, 1, 1)),
            (2, "x", 20, "first", make_trips(2)),
            (3, "x", 20, "second", make_trips(3, 3)),
            (4, "no-tips", 0, "no_tip", make_trips(4)),
            (5, "junk", 0, None, make_trips()),
            (6, "empty", 0, "first", make_trips()),
            (7, "unknown", 0, "a layout that the archive lacks", make_trips()),
        ],
    )


@pytest.fixture
def events(spark):
    deliveries = [
        (1, "x", 9),
        (2, "x", 10),
        (2, "x", 10),
        (2, "x", 20),
        (3, "no-tips", 1),
    ]
    deliveries += [(4, "junk", 1), (5, "empty", 1)]
    return to_spark_df(
        spark,
        make_events(
            (event_id, "b", name, minute) for event_id, name, minute in deliveries
        ),
    )


def test_reports_one_outcome_per_delivery(events, archive):
    assert collect_sorted_rows(get_run_outcomes(events, archive)) == [
        (1, at_minute(9), "gs://b/x", None, "not_found", 0),
        (2, at_minute(10), "gs://b/x", 1, "loaded", 3),
        (2, at_minute(10), "gs://b/x", 1, "loaded", 3),
        (2, at_minute(20), "gs://b/x", 3, "loaded", 2),
        (3, at_minute(1), "gs://b/no-tips", 4, "missing_columns", 0),
        (4, at_minute(1), "gs://b/junk", 5, "unreadable", 0),
        (5, at_minute(1), "gs://b/empty", 6, "loaded", 0),
    ]


def test_reconciliation_reports_missing_and_duplicate_loads(events, archive):
    assert collect_sorted_rows(reconcile_uploads(events, archive)) == [
        (1, 3, 2, "loaded_repeatedly", 6),
        (2, 1, 0, "never_loaded", 0),
        (3, 2, 1, "loaded_once", 2),
        (4, 1, 1, "unfit", 0),
        (5, 0, 1, "unfit", 0),
        (6, 0, 1, "loaded_once", 0),
        (7, 0, 0, "unfit", 0),
    ]


def test_matches_loaded_uploads_by_row_content(spark):
    uploads = [
        (1, "twice", 0, "first", make_trips(1, 1, 2)),
        (2, "too often in the file", 0, "second", make_trips(2, 2, 2, 1)),
        (3, "absent", 0, "first", make_trips(9)),
        (4, "odd", 0, "first", make_arrow_table([ALL_NULL_ROW, MINUS_ZERO])),
        (5, "shifted", 0, "first", make_arrow_table([SHIFTED_VALUES_ROW])),
        (6, "empty", 0, "first", make_trips()),
        (7, "unfit", 0, "no_tip", make_trips(1)),
    ]
    stored_df = to_spark_df(
        spark,
        pa.concat_tables(
            [make_trips(1, 1, 1, 1, 1, 2, 2), make_arrow_table([ALL_NULL_ROW, ZERO])]
        ),
    )
    assert collect_sorted_rows(
        find_loaded_uploads(make_archive(spark, uploads), stored_df)
    ) == [
        (1, 3, 3, 2),
        (2, 4, 3, 0),
        (3, 1, 0, 0),
        (4, 2, 2, 1),
        (5, 1, 0, 0),
        (6, 0, 0, None),
    ]


def test_duplicate_detection_and_distinct_estimate_agree_on_row_equality(spark):
    stored_df = to_spark_df(
        spark,
        make_arrow_table(
            [
                ALL_NULL_ROW,
                ALL_NULL_ROW,
                ALL_NULL_ROW,
                ZERO,
                MINUS_ZERO,
                SHIFTED_VALUES_ROW,
            ]
        ),
    )
    assert collect_sorted_rows(
        find_duplicate_rows(stored_df), "VendorID", "copies"
    ) == [(None, 3), (1, 2)]
    assert collect_sorted_rows(estimate_distinct_trips_per_date(stored_df)) == [
        (None, 6, 3)
    ]


def test_distinct_estimate_is_within_tolerance_for_large_input(spark):
    stored_df = spark.range(2_000_000, numPartitions=600).selectExpr(
        "id div 2 AS trip", "timestamp_ntz'2024-01-15 12:00:00' AS tpep_pickup_datetime"
    )
    [(_, row_count, estimate)] = collect_sorted_rows(
        estimate_distinct_trips_per_date(stored_df)
    )
    assert (row_count, estimate) == (2_000_000, pytest.approx(1_000_000, rel=0.02))


def test_row_count_comparison_reports_missing_and_extra_rows(spark):
    comparison_df = compare_row_counts(
        to_spark_df(spark, make_trips(1, 2, 2)), to_spark_df(spark, make_trips(2, 3))
    )
    counts = collect_sorted_rows(
        comparison_df, "VendorID", "landed_copies", "stored_copies"
    )
    assert counts == [(1, 1, 0), (2, 2, 1), (3, 0, 1)]


def test_detects_gaps_from_feed_start_to_latest_date_across_feeds(spark):
    days_by_feed = {
        ("a", ""): [1, 1, 2, 5, 9],
        ("a", "f/g/"): [7],
        ("b", "f/g/"): [8, 9, 32],
    }
    files = [
        (bucket, f"{folder}yellow_tripdata_2024-01-{day:02}.parquet")
        for (bucket, folder), days in days_by_feed.items()
        for day in days
    ]
    assert collect_sorted_rows(
        find_daily_gaps(spark.createDataFrame(files, "bucket string, name string"))
    ) == [
        ("a", "", date(2024, 1, 3), date(2024, 1, 4), 2),
        ("a", "", date(2024, 1, 6), date(2024, 1, 8), 3),
        ("a", "f/g/", date(2024, 1, 8), date(2024, 1, 9), 2),
    ]


def test_profile_counts_null_and_non_finite_values_separately(spark):
    values = pa.table({"v": [None, NAN, INF, -INF, -0.0, -2.0, 5.0]})
    tables = {
        "odd": to_spark_df(spark, values),
        "empty": to_spark_df(spark, values.slice(0, 0)),
    }
    assert collect_sorted_rows(profile_columns(tables, ["v"])) == [
        ("empty", "v", 0, 0, 0, None, None, None, None),
        ("odd", "v", 3, 4, 1, -2.0, 5.0, 0.0, 5.0),
    ]


def test_quantiles_are_within_tolerance_across_many_partitions(spark):
    row_count = 1_000_003
    permuted_df = spark.range(row_count, numPartitions=600).select(
        (F.col("id") * 7919 % row_count).alias("v")
    )
    [(p50, p99)] = collect_sorted_rows(
        profile_columns({"t": permuted_df}, ["v"]), "p50", "p99"
    )
    assert (p50, p99) == pytest.approx(
        (0.5 * row_count, 0.99 * row_count), abs=0.0005 * row_count
    )


def test_computes_control_totals_per_pickup_date(spark, target):
    def make_trip_row(pickup, distance, tip):
        return (1, pickup, BASE_TIME, 1.0, distance, tip)

    existing_rows = [
        make_trip_row(BASE_TIME, 1.5, -1.0),
        make_trip_row(at_minute(-1), NAN, None),
    ]
    incoming_rows = [
        make_trip_row(BASE_TIME, 2.0, INF),
        make_trip_row(BASE_TIME, 2.0, INF),
        make_trip_row(None, 4.0, 0.25),
    ]
    append_table(to_spark_df(spark, make_arrow_table(existing_rows)), target)
    assert collect_sorted_rows(
        load_with_control_totals(
            to_spark_df(spark, make_arrow_table(incoming_rows)), target
        )
    ) == [
        (None, 0, 1, 1, 4.0, 0.25),
        (date(2024, 1, 14), 1, 0, 1, 0.0, 0.0),
        (date(2024, 1, 15), 1, 2, 3, 5.5, -1.0),
    ]
