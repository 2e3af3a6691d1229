"""Compare the predefined queries with their reference SQL on the sample tables."""

import numpy as np
import pytest

from tests.helpers import assert_matches_sql, to_multiset, run_sql
from tripdock.audits import queries as audits
from tripdock.plans import queries as loads

REFERENCE_SQL_BY_QUERY = {
    loads.scan_trips: loads.SCANNED_TRIPS_SQL,
    loads.count_trip_rows: loads.TRIP_ROW_COUNTS_SQL,
    loads.load_trips: loads.LOADED_TRIPS_SQL,
    loads.load_hosted_trips: loads.LOADED_TRIPS_SQL,
    loads.load_fares: loads.LOADED_FARES_SQL,
    loads.load_both_layouts: loads.ALL_LAYOUTS_SQL,
    loads.load_side_by_side: loads.CONCURRENT_LOADS_SQL,
    loads.list_missed_files: loads.MISSED_FILES_SQL,
    loads.load_missed_files: loads.MISSED_TRIPS_SQL,
    audits.load_run_outcomes: audits.RUN_OUTCOMES_SQL,
    audits.reconcile_file_loads: audits.RECONCILED_UPLOADS_SQL,
    audits.find_loaded_files: audits.LOADED_UPLOADS_SQL,
    audits.daily_file_gaps: audits.DAILY_GAPS_SQL,
    audits.repeated_table_rows: audits.DUPLICATE_ROWS_SQL,
}


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, str(data_dir)), REFERENCE_SQL_BY_QUERY[query], data_dir
    )


def test_preview_returns_at_most_five_source_trips(spark, data_dir):
    preview = to_multiset(loads.preview_trips(spark, str(data_dir)))
    trips = to_multiset(run_sql(loads.LOADED_TRIPS_SQL, data_dir))
    assert preview.total() == min(5, trips.total())
    assert preview <= trips


def test_approx_distinct_trips_is_close_to_exact_count(spark, data_dir):
    expected = run_sql(audits.EXACT_DISTINCT_TRIPS_SQL, data_dir).to_pylist()
    actual = audits.approx_distinct_trips(spark, str(data_dir)).collect()
    assert {day: (row_count, estimate) for day, row_count, estimate in actual} == {
        row["pickup_date"]: (
            row["stored_rows"],
            pytest.approx(row["distinct_trips"], rel=0.02),
        )
        for row in expected
    }


def test_profile_is_consistent_with_exact_statistics(spark, data_dir):
    profile = audits.loaded_value_profile(spark, str(data_dir)).collect()
    assert (
        len({(row.source_table, row.column_name) for row in profile})
        == len(profile)
        == 9
    )
    for row in profile:
        column = run_sql(
            f"SELECT {row.column_name}::DOUBLE FROM {row.source_table}", data_dir
        )
        values = column[0].to_numpy()
        finite_values = np.sort(values[np.isfinite(values)])
        n = len(finite_values)
        assert row[2:5] == (n, len(values) - n, (finite_values < 0).sum())
        if not n:
            assert row[5:] == (None,) * 4
            continue
        assert (row.min_value, row.max_value) == (finite_values[0], finite_values[-1])
        for probability, quantile in ((0.5, row.p50), (0.99, row.p99)):
            ranks = np.flatnonzero(finite_values == quantile) + 1
            assert np.abs(ranks - probability * n).min() <= 0.001 * n + 1
