from datetime import date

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
    settings,
    make_trips,
    collect_sorted_rows,
    read_vendor_ids,
    wide,
    without_tips,
)
from tripdock import (
    FILE_LOG,
    TRIP_SCHEMA,
    DailyNaming,
    InputNotFound,
    MissingColumns,
    Table,
    TypeMismatch,
    UnreadableInput,
    batch_load,
    create_table_if_needed,
    load_concurrently,
    load_in_turn,
    load_inputs,
    scan_daily_file,
    scan_parquet,
)
from tripdock.storage import Storage

# The string inputs are synthetic: an empty marker file, a CSV export and a truncated upload.
INVALID_INPUT_CASES = [
    pytest.param("", UnreadableInput, id="empty"),
    pytest.param("VendorID,trip_distance\n2,8.78\n", UnreadableInput, id="text"),
    pytest.param("PAR1 and then nothing", UnreadableInput, id="cut-off"),
    pytest.param(without_tips(make_trips(9)), MissingColumns, id="no-tips"),
    pytest.param(
        lowercase_column_names(make_trips(9)), MissingColumns, id="lower-case"
    ),
    pytest.param(
        cast_columns(make_trips(9), VendorID=pa.float64()), TypeMismatch, id="narrowing"
    ),
]


def test_loads_all_rows_unchanged_regardless_of_preview_limit(
    spark, landing, target, capsys
):
    assert (
        batch_load(
            spark, write_test_file(landing / "x.parquet", wide(EDGE_CASE_TRIPS)), target
        )
        == 6
    )
    assert target.read(spark).schema == TRIP_SCHEMA
    assert to_multiset(target.read(spark)) == to_multiset(EDGE_CASE_TRIPS)
    preview_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert len(preview_lines) == 1 + 5


def test_file_without_rows_creates_empty_table(spark, landing, target):
    assert (
        batch_load(spark, write_test_file(landing / "x.parquet", make_trips()), target)
        == 0
    )
    assert spark.table(target.name).isEmpty()


def test_load_is_idempotent_only_with_load_id(spark, landing, target):
    uri = write_test_file(landing / "x.parquet", make_trips(1))
    rows_written = [
        batch_load(spark, uri, target, load_id=load_id)
        for load_id in (None, None, "a", "a", "b")
    ]
    assert rows_written == [1, 1, 1, 0, 1]
    assert read_vendor_ids(spark, target) == [1] * 4


def test_loads_selected_columns_in_requested_order(spark, landing, target):
    notes = ["", None, " é\n" * 10_000]
    uri = write_test_file(
        landing / "x", pa.table({"n": pa.array([1, 2, 3], pa.int32()), "Note": notes})
    )
    batch_load(spark, uri, target, columns=["Note", "n"], preview=0)
    assert target.read(spark).dtypes == [("Note", "string"), ("n", "int")]
    assert to_multiset(target.read(spark)) == to_multiset(
        pa.table({"Note": notes, "n": [1, 2, 3]})
    )


def test_drifted_types_are_widened_to_target_schema(spark, landing, target):
    batch_load(spark, write_test_file(landing / "old", make_trips(1)), target)
    batch_load(spark, write_test_file(landing / "new", drifted(make_trips(2))), target)
    assert to_multiset(
        spark.read.option("mergeSchema", True).parquet(target.location)
    ) == to_multiset(make_trips(1, 2))


@pytest.mark.parametrize(("content", "error"), INVALID_INPUT_CASES)
@pytest.mark.parametrize(
    "named", ["b.parquet", "", "*.parquet"], ids=["file", "folder", "pattern"]
)
def test_one_invalid_file_fails_entire_load(
    spark, landing, target, content, error, named
):
    batch_load(
        spark, write_test_file(landing / "a.parquet", make_trips(1)), target, preview=0
    )
    write_test_file(landing / "b.parquet", content)
    with pytest.raises(error, match=r"b\.parquet"):
        batch_load(spark, str(landing / named), target, preview=0)
    assert to_multiset(target.read(spark)) == to_multiset(make_trips(1))


@pytest.mark.parametrize(
    "named", ["b.parquet", "", "*.parquet"], ids=["file", "folder", "pattern"]
)
def test_corrupt_data_fails_load_even_with_ignore_corrupt_files(
    spark, landing, target, named
):
    write_test_file(landing / "a.parquet", make_trips(1))
    write_corrupt_parquet(landing / "b.parquet")
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(UnreadableInput):
            batch_load(spark, str(landing / named), target, preview=0)
    assert read_vendor_ids(spark, target) == []


@pytest.mark.parametrize("named", ["absent.parquet", "", "*.parquet", "absent/*"])
def test_missing_input_does_not_create_table(spark, landing, target, named):
    with pytest.raises(InputNotFound):
        batch_load(spark, str(landing / named), target)
    assert target.stored_schema(spark) is None


def test_literal_path_loads_only_the_named_file(spark, landing, target):
    uris = [
        write_test_file(landing / name, make_trips(vendor_id))
        for vendor_id, name in enumerate(SPECIAL_CHAR_FILE_NAMES)
    ]
    for uri in uris:
        assert batch_load(spark, uri, target, literal=True, preview=0) == 1
    assert read_vendor_ids(spark, target) == list(range(len(uris)))


@pytest.mark.parametrize("ending", ["", "*/"], ids=["folder", "pattern"])
def test_loads_directory_recursively_and_logs_skipped_files(
    spark, landing, target, ending
):
    write_test_file(landing / "a.parquet", make_trips(1))
    write_test_file(landing / "late/b", wide(make_trips(2)))
    write_test_file(landing / "_temporary/c.parquet", make_trips(3))
    write_test_file(landing / "_SUCCESS", "")
    batch_load(spark, f"{landing}{ending}", target)
    assert read_vendor_ids(spark, target) == [1, 2]
    assert collect_sorted_rows(
        FILE_LOG.read(spark, target).filter("status = 'skipped'"), "uri"
    ) == [
        (f"file://{landing}/_SUCCESS",),
        (f"file://{landing}/_temporary/c.parquet",),
    ]


def test_discovers_partition_columns_from_directory_names(spark, landing, target):
    for vendor_id in (1, 2):
        write_test_file(
            landing / f"VendorID={vendor_id}/x.parquet",
            make_trips(0).drop_columns("VendorID"),
        )
    batch_load(spark, str(landing), target)
    assert to_multiset(target.read(spark)) == to_multiset(make_trips(1, 2))
    assert collect_sorted_rows(scan_parquet(spark, str(landing)), "VendorID") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    "other", ["part-0.parquet", "zone=1/x.parquet", "day=2/late/x.parquet"]
)
def test_loads_all_files_from_inconsistently_partitioned_directory(
    spark, landing, target, other
):
    write_test_file(landing / "day=1/x.parquet", make_trips(1))
    write_test_file(landing / other, make_trips(2))
    assert collect_sorted_rows(scan_parquet(spark, str(landing)), "VendorID") == [
        (1,),
        (2,),
    ]
    batch_load(spark, str(landing), target)
    assert read_vendor_ids(spark, target) == [1, 2]


def test_retry_of_completed_load_does_not_require_readable_input(
    spark, landing, target
):
    batch_load(
        spark, write_test_file(landing / "x", make_trips(1)), target, load_id="event"
    )
    assert (
        batch_load(spark, write_test_file(landing / "x", ""), target, load_id="event")
        == 0
    )


def test_concurrent_loads_into_partitioned_table_do_not_conflict(spark, landing):
    table = Table("partitioned_by_vendor")
    spark.sql(
        f"CREATE TABLE {table.name} ({TRIP_SCHEMA.toDDL()}) USING parquet PARTITIONED BY (VendorID)"
    )
    uris = [
        write_test_file(landing / str(n), make_trips(*range(n + 1))) for n in range(8)
    ]
    assert [outcome.reason for outcome in load_concurrently(spark, uris, table)] == [
        None
    ] * 8
    assert table.read(spark).count() == 36


def test_glob_loads_each_matching_file_once(spark, landing, target):
    for vendor_id, name in enumerate(SPECIAL_CHAR_FILE_NAMES):
        write_test_file(landing / "a/fleet_1" / name, make_trips(vendor_id))
    write_test_file(landing / "b/fleet_2/drifted.parquet", drifted(make_trips(50)))
    for unmatched_path in (
        "a/fleet_1/late/x.parquet",
        "a/fleet_1/y.parquet/x",
        "a/Fleet_3/x.parquet",
    ):
        write_test_file(landing / unmatched_path, "not read")
    batch_load(spark, f"{landing}/*/fleet_*/*.parquet", target)
    matching_ids = [
        n for n, name in enumerate(SPECIAL_CHAR_FILE_NAMES) if name.endswith(".parquet")
    ]
    assert read_vendor_ids(spark, target) == [*matching_ids, 50]


def test_sequential_loads_append_only_valid_inputs(spark, landing, target):
    valid_uri = write_test_file(landing / "good", make_trips(1, 2))
    invalid_uri = write_test_file(
        landing / "bad", lowercase_column_names(make_trips(3))
    )
    assert collect_sorted_rows(
        load_in_turn(spark, [invalid_uri, valid_uri, invalid_uri, valid_uri], target)
    ) == [
        (1, invalid_uri, "missing_columns", "VendorID", 0),
        (2, valid_uri, "loaded", None, 2),
        (3, invalid_uri, "missing_columns", "VendorID", 2),
        (4, valid_uri, "loaded", None, 4),
    ]


def test_concurrent_loads_are_isolated_and_lose_no_rows(spark, landing, target):
    create_table_if_needed(spark, target, TRIP_SCHEMA)
    valid_uris = [
        write_test_file(
            landing / f"{n}", (drifted if n % 2 else wide)(make_trips(n, n))
        )
        for n in range(8)
    ]
    invalid_uris = [
        write_test_file(landing / "no-tips", without_tips(make_trips(99))),
        write_corrupt_parquet(landing / "damaged"),
    ]
    outcomes = load_concurrently(
        spark, [*invalid_uris, *valid_uris, valid_uris[0]], target, at_once=11
    )
    assert [(o.status, o.rows_written, o.bad_columns) for o in outcomes] == [
        ("missing_columns", 0, ("tip_amount",)),
        ("unreadable", 0, ()),
        *[("loaded", 2, ())] * 9,
    ]
    assert sorted(row.VendorID for row in spark.table(target.name).collect()) == sorted(
        [*range(8), 0] * 2
    )


def test_concurrent_loads_handle_table_creation_race(spark, landing, target):
    outcomes = load_concurrently(
        spark, [write_test_file(landing / "x", make_trips(1))] * 8, target
    )
    assert [outcome.reason for outcome in outcomes] == [None] * 8
    assert read_vendor_ids(spark, target) == [1] * 8


def test_shared_load_id_loads_each_input_and_retries_only_failures(
    spark, landing, target
):
    repeated_uri = write_test_file(landing / "one", make_trips(1))
    late_uri = str(landing / "late")
    uris = [
        repeated_uri,
        write_test_file(landing / "two", make_trips(2)),
        repeated_uri,
        late_uri,
    ]
    outcomes = load_concurrently(spark, uris, target, load_id="job")
    assert [outcome.status for outcome in outcomes] == ["loaded"] * 3 + ["not_found"]
    retry_df = load_in_turn(spark, uris, target, load_id="job")
    assert collect_sorted_rows(retry_df)[-1] == (4, late_uri, "not_found", None, 3)
    write_test_file(landing / "late", make_trips(3))
    load_concurrently(spark, uris, target, load_id="job")
    assert read_vendor_ids(spark, target) == [1, 1, 2, 3]


@pytest.mark.parametrize(
    ("failing", "status", "rows"),
    [
        (range(0, 99), "failed", 0),
        (range(3, 4), "loaded", 4),
        (range(3, 99), "committed", 4),
    ],
)
def test_table_matches_reported_outcome_after_rename_failures(
    spark, landing, target, monkeypatch, failing, status, rows
):
    create_table_if_needed(spark, target, TRIP_SCHEMA)
    for vendor_id in range(4):
        write_test_file(landing / str(vendor_id), make_trips(vendor_id))
    original_move = Storage.move
    call_counter = iter(range(99))

    def flaky_move(storage, source, destination):
        if next(call_counter) in failing:
            raise ConnectionError("the store is gone")
        original_move(storage, source, destination)

    with monkeypatch.context() as patch:
        patch.setattr(Storage, "move", flaky_move)
        [outcome] = load_concurrently(spark, [str(landing)], target)
    assert (outcome.status, outcome.rows_written) == (status, rows)
    assert target.read(spark).count() == rows
    batch_load(spark, str(landing), target, load_id=outcome.load_id)
    assert read_vendor_ids(spark, target) == [0, 1, 2, 3]


def test_multi_input_load_is_atomic_and_reports_if_already_committed(
    spark, landing, target
):
    uris = [
        write_test_file(landing / "a", make_trips(1, 1)),
        write_corrupt_parquet(landing / "b"),
    ]
    with pytest.raises(UnreadableInput):
        load_inputs(spark, uris, target, "job")
    assert read_vendor_ids(spark, target) == []
    write_test_file(landing / "b", drifted(make_trips(2)))
    assert [load_inputs(spark, uris, target, "job") for _ in range(2)] == [
        (3, False),
        (3, True),
    ]
    assert read_vendor_ids(spark, target) == [1, 1, 2]


def test_scan_expands_globs_unless_literal(spark, landing):
    write_test_file(landing / "a1.parquet", make_trips(1))
    uri = write_test_file(landing / "a[1].parquet", make_trips(2))
    assert to_multiset(scan_parquet(spark, uri)) == to_multiset(make_trips(1))
    assert to_multiset(scan_parquet(spark, uri, literal=True)) == to_multiset(
        make_trips(2)
    )


def test_scan_daily_file_defaults_to_today(spark, landing):
    write_test_file(landing / f"yellow_tripdata_{date.today()}.parquet", make_trips(1))
    write_test_file(landing / "green_2024-01-15.pq", make_trips(2))
    day = date(2024, 1, 15)
    green_naming = DailyNaming("green_", ".pq")
    assert to_multiset(scan_daily_file(spark, str(landing))) == to_multiset(
        make_trips(1)
    )
    assert to_multiset(
        scan_daily_file(spark, str(landing), day, naming=green_naming)
    ) == to_multiset(make_trips(2))
    with pytest.raises(InputNotFound):
        scan_daily_file(spark, str(landing), day)
