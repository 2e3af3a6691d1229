from datetime import datetime, timezone
from decimal import Decimal
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    EDGE_CASE_TRIPS,
    to_multiset,
    write_test_file,
    cast_columns,
    rows_of,
    settings,
    make_trips,
    collect_sorted_rows,
    wide,
    without_tips,
)
from tripdock import TRIP_SCHEMA
from tripdock.sources import footers, objects
from tripdock.sources.files import CheckedFiles


def check(spark, uri, runs=1, schema=TRIP_SCHEMA):
    return CheckedFiles.check(
        spark.createDataFrame([(uri, runs)], "uri string, runs long"), schema
    )


@pytest.mark.parametrize("name", ["x", "_x"])
@pytest.mark.parametrize("runs", [1, 5, 127, 128, 1003])
def test_chunks_cover_every_row_group_and_every_run(spark, landing, name, runs):
    trips = pa.concat_tables([EDGE_CASE_TRIPS, make_trips(*range(17))])
    validated = check(
        spark, write_test_file(landing / name, wide(trips), row_group_size=3), runs
    )
    assert to_multiset(rows_of(validated)) == to_multiset(
        pa.concat_tables([trips] * runs)
    )


@pytest.mark.parametrize(("file_rows", "runs"), [(1_000_000, 1), (1_000, 1_000)])
def test_large_or_repeated_file_is_balanced_across_partitions(
    spark, landing, file_rows, runs
):
    uri = write_test_file(
        landing / "x", pa.table({"id": range(file_rows)}), row_group_size=10_000
    )
    df = rows_of(check(spark, uri, runs, spark.range(0).schema))
    with settings(spark, {"spark.sql.files.openCostInBytes": "64k"}):
        partition_sizes = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) <= 1_200_000 / min(
        spark.sparkContext.defaultParallelism, 10
    )


def test_reads_null_type_columns_and_names_differing_only_by_case(spark, landing):
    null_type_table = without_tips(make_trips(1)).append_column(
        "tip_amount", pa.nulls(1)
    )
    assert to_multiset(
        rows_of(check(spark, write_test_file(landing / "a", null_type_table)))
    ) == to_multiset(null_type_table)
    case_collision_table = make_trips(1).add_column(0, "vendorid", [[9]])
    assert to_multiset(
        rows_of(check(spark, write_test_file(landing / "b", case_collision_table)))
    ) == to_multiset(make_trips(1))


@pytest.mark.parametrize("legacy_instants", [False, True])
def test_types_and_values_match_native_spark_reader(spark, landing, legacy_instants):
    columns = {
        "flag": pa.array([True, None]),
        "unsigned": pa.array([2**32 - 1, None], pa.uint32()),
        "huge": pa.array([2**64 - 1, None], pa.uint64()),
        "money": pa.array([Decimal("1.25"), None], pa.decimal128(9, 2)),
        "text": pa.array(["é\n", ""], pa.large_string()),
        "coded": pa.array(["a", "a"]).dictionary_encode(),
        "local": pa.array([datetime(2024, 3, 10, 2, 30), None], pa.timestamp("ms")),
        "instant": pa.array([datetime(2024, 1, 1, tzinfo=timezone.utc), None]),
        "dotted.name": pa.array([b"\0", None]),
        "list": pa.array([[1, None], []]),
        "record": pa.array([{"x": 1.5}, None]),
        "map": pa.array([[("k", 1)], None], pa.map_(pa.string(), pa.int32())),
    }
    uri = write_test_file(
        landing / "x",
        pa.table(columns),
        use_deprecated_int96_timestamps=legacy_instants,
    )
    native_df = spark.read.parquet(uri)
    validated = check(spark, uri, schema=native_df.schema)
    assert collect_sorted_rows(validated.files, "status", "detail") == [("fits", None)]
    assert to_multiset(rows_of(validated)) == to_multiset(native_df)


def test_large_integer_rounds_to_nearest_double(spark, landing):
    uri = write_test_file(landing / "x", pa.table({"n": [2**53 + 3]}))
    validated = check(spark, uri, schema=spark.sql("SELECT 0D AS n").schema)
    assert collect_sorted_rows(rows_of(validated)) == [(float(2**53 + 4),)]


def test_nanosecond_timestamps_are_rejected_not_truncated(spark, landing):
    uri = write_test_file(
        landing / "x",
        cast_columns(make_trips(1), tpep_pickup_datetime=pa.timestamp("ns")),
    )
    actual = collect_sorted_rows(check(spark, uri).files, "status", "detail")
    assert actual == [("type_mismatch", "tpep_pickup_datetime")]


def test_connection_error_during_read_raises_store_unavailable(landing, monkeypatch):
    class FailingReader(pa.BufferReader):
        def read(self, size=None):
            raise OSError("connection reset")

    class FakeStore:
        def open_input_file(self, path):
            return FailingReader(b"x" * 100)

    monkeypatch.setattr(
        objects.ObjectStores, "locate", lambda self, uri: (FakeStore(), uri)
    )
    with pytest.raises(objects.StoreUnavailable):
        footers.read_schema(write_test_file(landing / "x", make_trips(1)), ["VendorID"])


def test_permission_error_marks_file_unreadable_but_outage_raises(monkeypatch):
    store = Mock()
    monkeypatch.setattr(objects.ObjectStores, "locate", lambda self, uri: (store, uri))
    store.get_file_info.side_effect = PermissionError("forbidden")
    assert (
        footers._inspect_file(objects.ObjectStores(), TRIP_SCHEMA, "/x")["status"]
        == "unreadable"
    )
    store.get_file_info.side_effect = OSError("connection reset")
    with pytest.raises(objects.StoreUnavailable):
        footers._inspect_file(objects.ObjectStores(), TRIP_SCHEMA, "/x")


def test_prefetch_preserves_order_and_is_bounded():
    consumed = []
    results = objects.map_with_prefetch(
        str, (consumed.append(n) or n for n in range(100))
    )
    assert next(results) == "0"
    assert len(consumed) == objects.MAX_CONCURRENT_REQUESTS
    assert list(results) == [str(n) for n in range(1, 100)]


@pytest.mark.parametrize(
    ("uri", "kind", "path"),
    [
        ("gs://bucket/a b/100%25 #1?.parquet", "gcs", "bucket/a b/100%25 #1?.parquet"),
        ("file:///landing/a:b", "local", "/landing/a:b"),
        ("file:/landing/a", "local", "/landing/a"),
        ("/landing/a:b", "local", "/landing/a:b"),
    ],
)
def test_uri_is_parsed_without_percent_decoding(uri, kind, path):
    store, actual_path = objects.ObjectStores().locate(uri)
    assert (store.type_name, actual_path) == (kind, path)
