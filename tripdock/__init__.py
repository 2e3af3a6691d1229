"""Spark jobs that load Parquet trip files from a landing area into an append-only table."""

import sys

from pyspark import cloudpickle

from tripdock.errors import (
    InputNotFound,
    LoadInterrupted,
    LoadRefused,
    MissingColumns,
    TypeMismatch,
    UnexpectedColumns,
    UnreadableInput,
)
from tripdock.functions.names import DAILY_TRIPS, DailyNaming
from tripdock.functions.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripdock.operators.projection import preview_rows, project_columns, row_counts
from tripdock.plans.batch import (
    Receipt,
    RunOutcome,
    batch_load,
    load_concurrently,
    load_inputs,
    try_load,
)
from tripdock.plans.control import load_in_turn, load_with_control_totals
from tripdock.plans.daily import backfill_daily_files, daily_load
from tripdock.plans.files import (
    FILE_LOG,
    MALFORMED_EVENT_LOG,
    check_file_schemas,
    load_files,
    load_json_events,
    load_landing_area,
    load_notified_files,
    refused_files,
    retry_refused_files,
)
from tripdock.plans.report import LoadReport
from tripdock.plans.uploads import UPLOAD_LOG, catch_up_missed_files
from tripdock.sinks.hosted import HostedTable
from tripdock.sinks.table import Table
from tripdock.sinks.target import Target, append_table, create_table_if_needed
from tripdock.sources.archive import UploadArchive
from tripdock.sources.events import read_json_events, watch_json_events
from tripdock.sources.parquet import scan_daily_file, scan_parquet
from tripdock.sources.streams import watch_events, watch_folder
from tripdock.streaming.arrivals import ingest_arrivals
from tripdock.streaming.notifications import (
    stream_notified_objects,
    stream_notified_uploads,
)

__all__ = [
    "DAILY_TRIPS",
    "FILE_LOG",
    "MALFORMED_EVENT_LOG",
    "TRIP_COLUMNS",
    "TRIP_SCHEMA",
    "UPLOAD_LOG",
    "DailyNaming",
    "HostedTable",
    "InputNotFound",
    "LoadInterrupted",
    "LoadRefused",
    "LoadReport",
    "MissingColumns",
    "Receipt",
    "RunOutcome",
    "Table",
    "Target",
    "TypeMismatch",
    "UnexpectedColumns",
    "UnreadableInput",
    "UploadArchive",
    "append_table",
    "backfill_daily_files",
    "batch_load",
    "catch_up_missed_files",
    "check_file_schemas",
    "create_table_if_needed",
    "daily_load",
    "ingest_arrivals",
    "load_concurrently",
    "load_files",
    "load_in_turn",
    "load_inputs",
    "load_json_events",
    "load_landing_area",
    "load_notified_files",
    "load_with_control_totals",
    "preview_rows",
    "project_columns",
    "read_json_events",
    "refused_files",
    "retry_refused_files",
    "row_counts",
    "scan_daily_file",
    "scan_parquet",
    "stream_notified_objects",
    "stream_notified_uploads",
    "try_load",
    "watch_events",
    "watch_folder",
    "watch_json_events",
]

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
