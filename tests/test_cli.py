import pytest

from tests.helpers import (
    make_events,
    write_test_file,
    make_trips,
    collect_sorted_rows,
    read_vendor_ids,
    without_tips,
)
from tripdock.cli import main


@pytest.fixture
def run(spark, target):
    def run_cli(*args):
        return main(
            [*map(str, args), "--table", target.name, "--location", target.location]
        )

    return run_cli


def test_load_reports_row_count_and_fails_on_invalid_input(
    spark, landing, target, run, capsys
):
    assert (
        run(
            "load",
            write_test_file(landing / "good", make_trips(1, 2)),
            "--option",
            "compression=zstd",
        )
        == 0
    )
    assert "2 rows written" in capsys.readouterr().out
    assert (
        run("load", write_test_file(landing / "bad", without_tips(make_trips(3)))) == 1
    )
    assert read_vendor_ids(spark, target) == [1, 2]


def test_preview_prints_schema_and_row_count(spark, landing, capsys):
    assert (
        main(
            [
                "preview",
                write_test_file(landing / "x", make_trips(*range(9))),
                "--columns",
                "VendorID",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "VendorID: long" in stdout
    assert "9 rows" in stdout


def test_daily_and_backfill(spark, landing, target, run):
    for day in (1, 2):
        write_test_file(landing / f"b/day_2024-01-0{day}.parquet", make_trips(day))
    assert run("daily", landing, "--prefix", "day_", "--date", "2024-01-01") == 0
    assert run("daily", landing, "--prefix", "day_", "--date", "2024-01-03") == 1
    assert run("backfill", landing, "2024-01-01", "2024-01-03", "--prefix", "day_") == 0
    assert read_vendor_ids(spark, target) == [1, 2]


def test_check_load_area_log_and_retry_workflow(spark, landing, target, run, tmp_path):
    write_test_file(landing / "b/good", make_trips(1))
    write_test_file(landing / "b/bad", "")
    assert run("check", landing, "--output", tmp_path / "check") == 0
    assert spark.read.parquet(str(tmp_path / "check")).count() == 2
    assert target.stored_schema(spark) is None
    assert run("load-area", landing) == 1
    assert run("log", "--failed", "--output", tmp_path / "log") == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "log")), "status") == [
        ("unreadable",)
    ]
    assert read_vendor_ids(spark, target) == [1]
    write_test_file(landing / "b/bad", make_trips(2))
    assert run("retry") == 0
    assert read_vendor_ids(spark, target) == [1, 2]


def test_watch_and_event_commands_process_available_input(
    spark, landing, target, run, tmp_path
):
    write_test_file(landing / "x", make_trips(1))
    events_dir = tmp_path / "events"
    write_test_file(events_dir / "e", make_events([(1, str(landing), "x", 0)]))
    assert run("watch", landing, "--checkpoint", tmp_path / "files") == 0
    assert run("load-events", events_dir, "--scheme", "file") == 0
    assert (
        run(
            "watch-events",
            events_dir,
            "--scheme",
            "file",
            "--checkpoint",
            tmp_path / "live",
        )
        == 0
    )
    assert read_vendor_ids(spark, target) == [1, 1, 1]


def test_catch_up_after_archive_replay_is_idempotent(
    spark, target, run, tmp_path, data_root
):
    archive_dir = data_root / "sf0.001"
    events_dir = tmp_path / "events"
    spark.read.parquet(str(archive_dir / "arrival_events.parquet")).write.parquet(
        str(events_dir)
    )
    options = ["--each-upload-once", "--checkpoint", tmp_path / "replay"]
    assert run("replay-events", events_dir, "--archive", archive_dir, *options) == 0
    run("catch-up", events_dir, "--archive", archive_dir)
    row_count = target.read(spark).count()
    run("catch-up", events_dir, "--archive", archive_dir)
    assert target.read(spark).count() == row_count > 0


def test_monitor_events_prints_counts(landing, run, checkpoint, capsys):
    write_test_file(
        landing / "e", make_events([(1, "busy", "x", 0), (1, "busy", "x", 1)])
    )
    assert run("monitor-events", landing, "--checkpoint", checkpoint) == 0
    assert "|busy|2024-01-1500:00:00|2|1|60000000|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_monitor_files_prints_counts(landing, run, checkpoint, capsys):
    write_test_file(
        landing / "t", make_trips(1, 2).append_column("file_id", [[77, 77]])
    )
    assert run("monitor-files", landing, "--checkpoint", checkpoint) == 0
    assert "|77|2|0|" in capsys.readouterr().out.replace(" ", "")


def test_describe_and_log_require_existing_table(landing, run, capsys):
    for command in ("describe", "log"):
        with pytest.raises(SystemExit, match="there is no table"):
            run(command)
    run("load", write_test_file(landing / "x", make_trips(1, 2)))
    assert run("describe") == 0
    assert "|1|VendorID|bigint|2|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "table", [["a.b.c.d"], ["dataset.table", "--staging-bucket", "b"]]
)
def test_malformed_table_name_exits_with_usage_error(table):
    with pytest.raises(SystemExit, match="2"):
        main(["load", "x.parquet", "--table", *table])


def test_audit_writes_full_result_to_output_path(spark, data_root, tmp_path):
    output_path = str(tmp_path / "profile")
    assert (
        main(["audit", "profile", str(data_root / "sf0.001"), "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 9
