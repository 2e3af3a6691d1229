"""Predefined trial loads over a data directory that stores each table as ``<name>.parquet``.

Each trial load writes to a new scratch table and returns that table's contents. Queries are paired
with reference SQL for the expected result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripdock.cluster import new_scratch_path
from tripdock.errors import FAILED
from tripdock.functions.schema import TRIP_SCHEMA
from tripdock.functions.sql import (
    TRIP_COLUMNS_SQL,
    WIDENED_TRIP_COLUMNS_SQL,
    ARCHIVE_CTE_SQL,
)
from tripdock.functions.status import is_loadable
from tripdock.operators.projection import preview_rows, project_columns, row_counts
from tripdock.plans.batch import batch_load, load_concurrently
from tripdock.plans.uploads import catch_up_missed_files, find_missed_uploads
from tripdock.sinks.hosted import HostedTable
from tripdock.sinks.table import scratch_table
from tripdock.sinks.target import create_table_if_needed
from tripdock.sources.archive import UploadArchive, read_table, table_uri

FARE_COLUMNS = (
    "total_amount",
    "pickup_zone",
    "tpep_pickup_datetime",
    "meter_note",
    "VendorID",
)

SCANNED_TRIPS_SQL = "SELECT * FROM trips_v1"


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the v1 trips with all columns and their source types."""
    return read_table(spark, data_dir, "trips_v1")


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary trips as they would be stored."""
    return preview_rows(project_columns(scan_trips(spark, data_dir)))


TRIP_ROW_COUNTS_SQL = (
    "SELECT count(*) AS source_rows, count(*) AS projected_rows FROM trips_v1"
)


def count_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips before and after column projection."""
    trips = scan_trips(spark, data_dir)
    return row_counts(trips, project_columns(trips))


LOADED_TRIPS_SQL = f"SELECT {TRIP_COLUMNS_SQL} FROM trips_v1"


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six trip columns into a table that does not exist yet."""
    target = scratch_table(spark, "trips")
    batch_load(spark, table_uri(data_dir, "trips_v1"), target, literal=True)
    return target.read(spark)


def load_hosted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips through a hosted table's reader and writer, using the Parquet format.

    A trial load must not touch a real warehouse, so the table is stored in shared scratch space.
    """
    scratch_dir = new_scratch_path(spark, "hosted")
    target = HostedTable(
        "example-project",
        "analytics",
        "trips",
        staging_bucket="example-staging",
        options={"path": f"{scratch_dir}/trips"},
        ledger_folder=f"{scratch_dir}/ledger",
        format="parquet",
    )
    batch_load(spark, table_uri(data_dir, "trips_v1"), target, preview=0, literal=True)
    return target.read(spark)


LOADED_FARES_SQL = f"SELECT {', '.join(FARE_COLUMNS)} FROM trips_v2"


def load_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a custom selection and ordering of columns instead of the default six."""
    target = scratch_table(spark, "fares")
    batch_load(
        spark,
        table_uri(data_dir, "trips_v2"),
        target,
        columns=FARE_COLUMNS,
        literal=True,
    )
    return target.read(spark)


ALL_LAYOUTS_SQL = (
    f"{LOADED_TRIPS_SQL} UNION ALL SELECT {WIDENED_TRIP_COLUMNS_SQL} FROM trips_v2"
)


def load_both_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load v1, which sets the table schema, then v2, whose types are widened to match."""
    target = scratch_table(spark, "trips")
    for table_name in ("trips_v1", "trips_v2"):
        batch_load(
            spark, table_uri(data_dir, table_name), target, preview=0, literal=True
        )
    return target.read(spark)


CONCURRENT_LOADS_SQL = (
    f"{ALL_LAYOUTS_SQL} UNION ALL SELECT {WIDENED_TRIP_COLUMNS_SQL} FROM trips_v2"
)


def load_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four concurrent loads into one table; the input without a tip column is rejected."""
    target = scratch_table(spark, "trips")
    create_table_if_needed(spark, target, TRIP_SCHEMA)
    inputs = ("trips_v1", "trips_v2", "trips_v2", "trips_no_tip")
    uris = [table_uri(data_dir, name) for name in inputs]
    for outcome in load_concurrently(spark, uris, target, literal=True):
        if outcome.status == FAILED:
            raise RuntimeError(f"the load of {outcome.uri} failed: {outcome.reason}")
    return target.read(spark)


_MISSED_UPLOADS_SQL = """
    SELECT * FROM latest_uploads u
    WHERE NOT EXISTS (
        SELECT 1 FROM arrival_events e
        WHERE e.bucket = u.bucket AND e.name = u.name AND e.delivered_at >= u.created_at
    )
"""

MISSED_FILES_SQL = f"""{ARCHIVE_CTE_SQL}
SELECT bucket, name, file_id, created_at, outcome = 'loaded' AS loadable FROM ({_MISSED_UPLOADS_SQL})
"""


def list_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files whose event was lost, and whether a catch-up could load them."""
    uploads = UploadArchive.open(spark, data_dir).uploads(TRIP_SCHEMA)
    missed = find_missed_uploads(read_table(spark, data_dir, "arrival_events"), uploads)
    return missed.select(
        "bucket", "name", "file_id", "created_at", is_loadable().alias("loadable")
    )


MISSED_TRIPS_SQL = f"""{ARCHIVE_CTE_SQL}
SELECT {TRIP_COLUMNS_SQL} FROM ({_MISSED_UPLOADS_SQL}) JOIN loadable_rows USING (row_table, file_id)
"""


def load_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the files whose event was lost."""
    target = scratch_table(spark, "trips")
    events = read_table(spark, data_dir, "arrival_events")
    catch_up_missed_files(events, UploadArchive.open(spark, data_dir), target)
    return target.read(spark)
