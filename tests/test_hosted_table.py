"""HostedTable tests. They use Parquet because the warehouse connector is not installed."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import (
    EDGE_CASE_TRIPS,
    to_multiset,
    drifted,
    write_test_file,
    make_trips,
    collect_sorted_rows,
    read_vendor_ids,
    wide,
)
from tripdock import FILE_LOG, HostedTable, TypeMismatch, batch_load, load_landing_area


@pytest.fixture
def saves(monkeypatch):
    """Record the options of each DataFrameWriter.save call while still performing the write."""
    original_save, calls = DataFrameWriter.save, []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append(options)
        or original_save(writer, **options),
    )
    return calls


@pytest.fixture
def hosted(tmp_path):
    options = {"path": str(tmp_path / "hosted")}
    ledger_path = str(tmp_path / "ledger")
    return HostedTable(
        "example", "fleet", "trips", "staging", options, ledger_path, format="parquet"
    )


def test_initial_load_writes_once_via_staging_bucket(spark, landing, hosted, saves):
    assert (
        batch_load(spark, write_test_file(landing / "x", wide(EDGE_CASE_TRIPS)), hosted)
        == 6
    )
    assert to_multiset(hosted.read(spark)) == to_multiset(EDGE_CASE_TRIPS)
    [options] = saves
    assert options == {
        "format": "parquet",
        "mode": "append",
        "table": "example.fleet.trips",
        "temporaryGcsBucket": "staging",
        "createDisposition": "CREATE_IF_NEEDED",
        **hosted.options,
    }


def test_types_are_validated_against_hosted_table_schema(spark, landing, hosted, saves):
    batch_load(
        spark, write_test_file(landing / "narrow", drifted(make_trips(1))), hosted
    )
    with pytest.raises(TypeMismatch):
        batch_load(spark, write_test_file(landing / "broad", make_trips(2)), hosted)
    assert read_vendor_ids(spark, hosted) == [1]


def test_hosted_table_supports_idempotent_loads_and_file_log(
    spark, landing, hosted, saves
):
    uri = write_test_file(landing / "x", make_trips(1))
    assert [batch_load(spark, uri, hosted, load_id="same") for _ in range(2)] == [1, 0]
    load_landing_area(spark, str(landing), hosted)
    assert read_vendor_ids(spark, hosted) == [1, 1]
    log_df = FILE_LOG.read(spark, hosted).selectExpr("load_id = 'same'", "status")
    assert collect_sorted_rows(log_df) == [(False, "loaded"), (True, "loaded")]


def test_missing_connector_or_outage_is_not_treated_as_missing_table(
    spark, landing, hosted
):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        HostedTable("example", "fleet", "trips", "staging").stored_schema(spark)
    assert hosted.stored_schema(spark) is None
    batch_load(spark, write_test_file(landing / "x", make_trips(1)), hosted)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        replace(hosted, options={"path": str(landing / "unreachable")}).stored_schema(
            spark
        )


def test_load_without_files_creates_table(spark, landing, hosted):
    load_landing_area(spark, str(landing), hosted)
    assert read_vendor_ids(spark, hosted) == []
