from datetime import date

import pytest

from tests.helpers import (
    drifted,
    write_test_file,
    write_corrupt_parquet,
    make_trips,
    collect_sorted_rows,
    read_vendor_ids,
    without_tips,
)
from tripdock import (
    DAILY_TRIPS,
    DailyNaming,
    backfill_daily_files,
    batch_load,
    cluster,
    daily_load,
)
from tripdock.errors import LoadInterrupted
from tripdock.sinks.ledger import LoadLedger


def january_date(day):
    return date(2024, 1, day)


def daily_file_name(day):
    return DAILY_TRIPS.file_name(january_date(day))


def test_date_of_requires_exact_name_and_valid_date(spark):
    expected_dates = {
        "p.2024-02-29+": date(2024, 2, 29),
        "a/b\n/p.0001-01-01+": date(1, 1, 1),
        "p.1582-10-10+": date(1582, 10, 10),
    }
    invalid_names = [
        "p.2023-02-29+",
        "p.0000-01-01+",
        "p.2024-1-05+",
        "p.٢٠٢٤-01-05+",
        "P.2024-01-05+",
    ]
    invalid_names += [
        "px2024-01-05+",
        "p.2024-01-05+\n",
        " p.2024-01-05+",
        "p.2024-01-05+/",
        "",
    ]
    names_df = spark.createDataFrame(
        [(name,) for name in [*expected_dates, *invalid_names]], "name string"
    )
    parsed_df = names_df.select("name", DailyNaming("p.", "+").date_of("name"))
    assert dict(parsed_df.collect()) == {
        **expected_dates,
        **dict.fromkeys(invalid_names),
    }


def test_daily_load_reads_matching_files_from_all_fleets(spark, landing, target):
    write_test_file(landing / "a" / daily_file_name(15), make_trips(1))
    write_test_file(
        landing / "b/deep/fleet" / daily_file_name(15), drifted(make_trips(2))
    )
    rejected_path = write_test_file(
        landing / "c" / daily_file_name(15), without_tips(make_trips(3))
    )
    for unmatched_name in (
        daily_file_name(14),
        daily_file_name(15).upper(),
        daily_file_name(15) + ".bak",
        "old_" + daily_file_name(15),
    ):
        write_test_file(landing / "a" / unmatched_name, make_trips(4))
    report = daily_load(spark, str(landing), target, january_date(15))
    assert read_vendor_ids(spark, target) == [1, 2]
    assert collect_sorted_rows(report.failures, "uri", "detail") == [
        (f"file://{rejected_path}", "tip_amount")
    ]


def test_daily_load_defaults_to_today(spark, landing, target):
    write_test_file(landing / DAILY_TRIPS.file_name(date.today()), make_trips(1))
    assert daily_load(spark, str(landing), target).rows_written == 1


def test_daily_load_is_idempotent_for_same_load_id(spark, landing, target):
    def run_load():
        report = daily_load(
            spark, str(landing), target, january_date(15), load_id="the 15th"
        )
        return report.rows_written, report.loaded_runs, report.failed_runs

    assert run_load() == (0, 0, 1)
    write_test_file(landing / "a" / daily_file_name(15), make_trips(1))
    write_test_file(landing / "b" / daily_file_name(15), "")
    assert run_load() == (1, 1, 1)
    write_test_file(landing / "b" / daily_file_name(15), make_trips(2))
    assert run_load() == (0, 1, 1)
    assert read_vendor_ids(spark, target) == [1]


def test_daily_load_without_files_reports_not_found(spark, landing, target):
    report = daily_load(spark, str(landing), target, january_date(15))
    [(uri, status)] = collect_sorted_rows(report.failures, "uri", "status")
    assert (uri.endswith(daily_file_name(15)), status, report.failed_runs) == (
        True,
        "not_found",
        1,
    )
    assert read_vendor_ids(spark, target) == []


def test_daily_folder_is_loaded_atomically(spark, landing, target, monkeypatch):
    monkeypatch.setattr("tripdock.sources.files.READS_PER_CHUNK", 3)
    write_test_file(landing / "file" / daily_file_name(15), make_trips(1))
    for fleet in ("good", "lacking", "damaged"):
        for part in ("part-0", "a:b/part-1", "part-2"):
            write_test_file(
                landing / fleet / daily_file_name(15) / part,
                drifted(make_trips(2)) if "/" in part else make_trips(3),
            )
    write_test_file(landing / "good" / daily_file_name(15) / "_SUCCESS", "")
    write_test_file(
        landing / "lacking" / daily_file_name(15) / "part-3",
        without_tips(make_trips(4)),
    )
    write_corrupt_parquet(landing / "damaged" / daily_file_name(15) / "part-3")
    assert daily_load(spark, str(landing), target, january_date(15)).rows_written == 1
    report = daily_load(spark, str(landing), target, january_date(15), folders=True)
    assert read_vendor_ids(spark, target) == [1, 1, 2, 3, 3]
    assert (report.loaded_runs, report.failed_runs) == (2, 2)
    assert collect_sorted_rows(report.outcomes, "uri", "status", "appended_rows") == [
        (f"file://{landing}/damaged/{daily_file_name(15)}", "damaged", 0),
        (f"file://{landing}/file/{daily_file_name(15)}", "loaded", 1),
        (f"file://{landing}/good/{daily_file_name(15)}", "loaded", 3),
        (f"file://{landing}/good/{daily_file_name(15)}/_SUCCESS", "skipped", 0),
        (f"file://{landing}/lacking/{daily_file_name(15)}", "missing_columns", 0),
    ]


def test_listing_is_filtered_by_date_before_materialization(
    spark, landing, target, monkeypatch
):
    for day in range(1, 21):
        write_test_file(landing / daily_file_name(day), make_trips(day))
    original_pin, pinned_dfs = cluster.pin, []
    monkeypatch.setattr(
        cluster, "pin", lambda df: pinned_dfs.append(original_pin(df)) or pinned_dfs[-1]
    )
    daily_load(spark, str(landing), target, january_date(15))
    assert {df.count() for df in pinned_dfs} == {1}


@pytest.fixture
def week(landing):
    for day in (1, 2, 3, 5, 6):
        write_test_file(landing / "a" / daily_file_name(day), make_trips(day, day))
    write_test_file(landing / "b" / daily_file_name(2), make_trips())
    write_test_file(landing / "b" / daily_file_name(3), "")
    return str(landing)


EXPECTED_WEEK_SUMMARY = [
    (january_date(2), 2, 0, 2),
    (january_date(3), 1, 1, 2),
    (january_date(4), 0, 0, 0),
    (january_date(5), 1, 0, 2),
]


@pytest.mark.parametrize("days_per_load", [1, 2, 7])
def test_backfill_reports_every_date_in_range(spark, week, target, days_per_load):
    summary_df = backfill_daily_files(
        spark,
        week,
        target,
        january_date(2),
        january_date(5),
        days_per_load=days_per_load,
    )
    assert collect_sorted_rows(summary_df) == EXPECTED_WEEK_SUMMARY
    assert read_vendor_ids(spark, target) == [2, 2, 3, 3, 5, 5]


def test_backfill_resumes_after_interrupted_load(spark, week, target, monkeypatch):
    def raise_connection_error(ledger, attempt):
        raise ConnectionError("the machine is gone")

    backfill_daily_files(spark, week, target, january_date(2), january_date(2))
    with monkeypatch.context() as patch, pytest.raises(LoadInterrupted):
        patch.setattr(LoadLedger, "_publish", raise_connection_error)
        backfill_daily_files(
            spark, week, target, january_date(2), january_date(5), days_per_load=1
        )
    summary_df = backfill_daily_files(
        spark, f"file:{week}/", target, january_date(2), january_date(5)
    )
    assert collect_sorted_rows(summary_df) == EXPECTED_WEEK_SUMMARY
    assert read_vendor_ids(spark, target) == [2, 2, 3, 3, 5, 5]


def test_backfill_after_daily_loads_appends_late_and_repaired_files(
    spark, week, landing, target
):
    daily_load(spark, week, target, january_date(3))
    daily_load(spark, week, target, january_date(4))
    write_test_file(landing / "b" / daily_file_name(3), make_trips(30))
    write_test_file(landing / "a" / daily_file_name(4), make_trips(40))
    summary_df = backfill_daily_files(
        spark, week, target, january_date(3), january_date(4)
    )
    assert collect_sorted_rows(summary_df) == [
        (january_date(3), 2, 0, 3),
        (january_date(4), 1, 0, 1),
    ]
    assert read_vendor_ids(spark, target) == [3, 3, 30, 40]


@pytest.mark.parametrize("named", [f"a/{daily_file_name(1)}", "a", "*/*"])
def test_backfill_skips_files_already_loaded_by_batch_load(
    spark, landing, target, named
):
    write_test_file(landing / "a" / daily_file_name(1), make_trips(1, 1))
    batch_load(spark, str(landing / named), target, preview=0)
    summary_df = backfill_daily_files(
        spark, str(landing), target, january_date(1), january_date(1)
    )
    assert collect_sorted_rows(summary_df) == [(january_date(1), 1, 0, 2)]
    assert read_vendor_ids(spark, target) == [1, 1]


def test_backfill_rejects_reversed_date_range(spark, week, target):
    with pytest.raises(ValueError):
        backfill_daily_files(spark, week, target, january_date(5), january_date(2))
