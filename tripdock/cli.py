"""Command-line interface with one subcommand per job. Exits with status 1 if any run failed."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

import tripdock
from tripdock.audits import queries as audits
from tripdock.audits.profile import describe_table
from tripdock.functions.status import is_rejected
from tripdock.operators.projection import PREVIEW_ROWS
from tripdock.sources.parquet import read_input
from tripdock.streaming import monitors
from tripdock.streaming.arrivals import MARKER_PATTERNS

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50

_AUDITS = {
    "runs": audits.load_run_outcomes,
    "reconcile": audits.reconcile_file_loads,
    "already-loaded": audits.find_loaded_files,
    "gaps": audits.daily_file_gaps,
    "repeats": audits.repeated_table_rows,
    "distinct": audits.approx_distinct_trips,
    "profile": audits.loaded_value_profile,
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.target = _build_target(args) if "table" in args else None
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripdock").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or _create_spark_session(
        f"tripdock {args.command}"
    )
    try:
        return 1 if args.run(spark, args) else 0
    except tripdock.LoadRefused as load_error:
        logger.error("%s", load_error)
        return 1


def _create_spark_session(app_name: str) -> SparkSession:
    """Create a session for an unattended job. All other settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append a Parquet file, directory or glob to the table as an all-or-nothing load."""
    rows_written = tripdock.batch_load(
        spark,
        args.uri,
        args.target,
        columns=args.columns,
        preview=args.preview,
        literal=args.literal,
        load_id=args.load_id,
    )
    print(f"{rows_written} rows written")


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show the schema, a few rows and the row count of an input without loading it."""
    source = read_input(spark, args.uri, args.columns, literal=args.literal)
    df = source.rows
    df.printSchema()
    tripdock.preview_rows(df, args.preview).show(args.preview, truncate=False)
    print(f"{source.row_count or df.count()} rows")


def _daily(spark: SparkSession, args: Namespace) -> int:
    """Load every fleet's daily file for a single date."""
    report = tripdock.daily_load(
        spark,
        args.root,
        args.target,
        args.date,
        naming=tripdock.DailyNaming(args.prefix, args.suffix),
        folders=args.folders,
        load_id=args.load_id,
    )
    return _print_report(report)


def _backfill(spark: SparkSession, args: Namespace) -> int:
    """Backfill the daily files in a date range that are not yet loaded. Safe to rerun."""
    summary = tripdock.backfill_daily_files(
        spark,
        args.root,
        args.target,
        args.first,
        args.last,
        naming=tripdock.DailyNaming(args.prefix, args.suffix),
        folders=args.folders,
    )
    _write_or_show(summary, args.output)
    return summary.agg(F.sum("failed_files")).first()[0]


def _load_area(spark: SparkSession, args: Namespace) -> int:
    """Load every file in a landing area, regardless of name or layout."""
    return _print_report(
        tripdock.load_landing_area(spark, args.root, args.target, load_id=args.load_id)
    )


def _load_events(spark: SparkSession, args: Namespace) -> int:
    """Process a backlog of storage events, loading the referenced object once per event."""
    events = (tripdock.read_json_events if args.json else tripdock.scan_parquet)(
        spark, args.events
    )
    return _print_report(
        tripdock.load_notified_files(
            events, args.target, scheme=args.scheme, load_id=args.load_id
        )
    )


def _retry(spark: SparkSession, args: Namespace) -> int:
    """Retry the runs that have failed for each file since its last successful load."""
    return _print_report(
        tripdock.retry_refused_files(
            spark, _require_existing_target(spark, args.target)
        )
    )


def _catch_up(spark: SparkSession, args: Namespace) -> int:
    """Load archived uploads whose storage event was lost."""
    events = tripdock.scan_parquet(spark, args.events)
    archive = tripdock.UploadArchive.open(spark, args.archive)
    report = tripdock.catch_up_missed_files(
        events, archive, args.target, before=args.before, scheme=args.scheme
    )
    return _print_report(report)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest files as they arrive in a directory."""
    tripdock.ingest_arrivals(
        spark,
        args.root,
        args.target,
        args.checkpoint,
        StructType.fromDDL(args.schema) if args.schema else tripdock.TRIP_SCHEMA,
        columns=args.columns,
        ignore=args.ignore,
        max_files=args.max_files,
        watch_every=args.every,
    ).awaitTermination()


def _watch_events(spark: SparkSession, args: Namespace) -> None:
    """Load objects from their buckets as their storage events arrive."""
    read_event_stream = (
        tripdock.watch_json_events if args.json else tripdock.watch_events
    )
    events = read_event_stream(spark, args.events, max_files=args.max_files)
    tripdock.stream_notified_objects(
        events, args.target, args.checkpoint, scheme=args.scheme, watch_every=args.every
    ).awaitTermination()


def _replay_events(spark: SparkSession, args: Namespace) -> None:
    """Replay storage events, loading the archived upload that each event resolves to."""
    tripdock.stream_notified_uploads(
        tripdock.watch_events(spark, args.events, max_files=args.max_files),
        partial(tripdock.UploadArchive.open, data_dir=args.archive),
        args.target,
        args.checkpoint,
        each_upload_once=args.each_upload_once,
        scheme=args.scheme,
        watch_every=args.every,
    ).awaitTermination()


def _monitor_files(spark: SparkSession, args: Namespace) -> None:
    """Maintain running row counts per file_id for trips arriving in a directory."""
    schema = StructType([StructField("file_id", LongType()), *tripdock.TRIP_SCHEMA])
    trips = tripdock.watch_folder(spark, args.root, schema, max_files=args.max_files)
    query = monitors.monitor_file_rows(
        trips, args.target, args.checkpoint, watch_every=args.every
    )
    query.awaitTermination()
    _write_or_show(monitors.file_row_counts(args.target.read(spark)), args.output)


def _monitor_events(spark: SparkSession, args: Namespace) -> None:
    """Maintain running counts of deliveries, distinct events and delays per bucket and hour."""
    events = tripdock.watch_events(spark, args.events, max_files=args.max_files)
    query = monitors.monitor_arrivals(
        events, args.target, args.checkpoint, watch_every=args.every
    )
    query.awaitTermination()
    _write_or_show(monitors.arrival_counts(args.target.read(spark)), args.output)


def _describe(spark: SparkSession, args: Namespace) -> None:
    """Show the table's columns and row count."""
    _write_or_show(
        describe_table(_require_existing_target(spark, args.target).read(spark)),
        args.output,
    )


def _check(spark: SparkSession, args: Namespace) -> None:
    """Validate each file in a landing area against the table schema without loading it."""
    schema = args.target.stored_schema(spark) or tripdock.TRIP_SCHEMA
    _write_or_show(tripdock.check_file_schemas(spark, args.root, schema), args.output)


def _log(spark: SparkSession, args: Namespace) -> None:
    """List the files or uploads recorded in the table's load log."""
    load_log = tripdock.UPLOAD_LOG if args.uploads else tripdock.FILE_LOG
    entries = load_log.read(spark, _require_existing_target(spark, args.target))
    _write_or_show(
        entries.filter(is_rejected()) if args.failed else entries, args.output
    )


def _refused(spark: SparkSession, args: Namespace) -> None:
    """List files rejected in their latest run, or malformed events, with the reasons."""
    read_rejected = (
        tripdock.MALFORMED_EVENT_LOG.read if args.events else tripdock.refused_files
    )
    _write_or_show(
        read_rejected(spark, _require_existing_target(spark, args.target)), args.output
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Audit a data directory for missed or duplicate loads, date gaps and anomalous values."""
    _write_or_show(_AUDITS[args.audit](spark, args.data_dir), args.output)


def _build_target(args: Namespace) -> tripdock.Target:
    options = dict(args.option)
    if not args.staging_bucket:
        return tripdock.Table(args.table, args.location, options, refreshed=False)
    if args.table.count(".") < 2:
        raise ValueError("with --staging-bucket, --table must be project.dataset.table")
    project, dataset, table = args.table.rsplit(".", 2)
    return tripdock.HostedTable(
        project,
        dataset,
        table,
        args.staging_bucket,
        options,
        ledger_folder=args.location,
    )


def _require_existing_target(
    spark: SparkSession, target: tripdock.Target
) -> tripdock.Target:
    if target.stored_schema(spark) is None:
        raise SystemExit(f"there is no table {target.name}; is its --location missing?")
    return target


def _print_report(report: tripdock.LoadReport) -> int:
    print(
        f"{report.rows_written} rows written;"
        f" {report.loaded_runs} runs loaded, {report.failed_runs} failed"
    )
    if report.failed_runs:
        report.failures.show(_MAX_DISPLAY_ROWS, truncate=False)
    return report.failed_runs


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> ArgumentParser:
    make_parent_parser = partial(ArgumentParser, add_help=False)

    target_args = make_parent_parser()
    target_args.add_argument(
        "--table", required=True, help="[[catalog.]database.]table"
    )
    target_args.add_argument(
        "--location", help="the table's folder, or a hosted table's load ledger"
    )
    target_args.add_argument(
        "--staging-bucket", help="load into BigQuery, through this bucket"
    )
    target_args.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        help="writer option KEY=VALUE",
    )

    load_id_args = make_parent_parser()
    load_id_args.add_argument(
        "--load-id", help="a second load with the same id writes nothing"
    )

    column_args = make_parent_parser()
    column_args.add_argument(
        "--columns",
        nargs="+",
        default=tripdock.TRIP_COLUMNS,
        help="default: the six trip columns",
    )

    input_args = make_parent_parser(parents=[column_args])
    input_args.add_argument("uri", help="a Parquet file, folder or pattern")
    input_args.add_argument(
        "--literal", action="store_true", help="the URI is not a pattern"
    )
    input_args.add_argument(
        "--preview", type=int, default=PREVIEW_ROWS, help="rows to show"
    )

    landing_args = make_parent_parser()
    landing_args.add_argument("root", help="the landing folder")

    daily_args = make_parent_parser(parents=[landing_args])
    daily_args.add_argument(
        "--prefix", default=tripdock.DAILY_TRIPS.prefix, help="before the date"
    )
    daily_args.add_argument(
        "--suffix", default=tripdock.DAILY_TRIPS.suffix, help="after the date"
    )
    daily_args.add_argument(
        "--folders", action="store_true", help="accept dated folders of parts too"
    )

    event_args = make_parent_parser()
    event_args.add_argument("events", help="Parquet files of storage events")

    object_args = make_parent_parser(parents=[event_args])
    object_args.add_argument(
        "--scheme", default="gs", help="the buckets' URI scheme (default: gs)"
    )

    notification_args = make_parent_parser(parents=[object_args])
    notification_args.add_argument(
        "--json", action="store_true", help="the events are lines of JSON"
    )

    archive_args = make_parent_parser(parents=[object_args])
    archive_args.add_argument(
        "--archive", required=True, help="the upload archive's folder"
    )

    stream_args = make_parent_parser()
    stream_args.add_argument(
        "--checkpoint", required=True, help="a shared folder for the progress"
    )
    stream_args.add_argument(
        "--every", help='keep watching at this interval, such as "30 seconds"'
    )
    stream_args.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )

    output_args = make_parent_parser()
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = ArgumentParser(prog="tripdock", description=tripdock.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load", _load, input_args, target_args, load_id_args)
    add_command("preview", _preview, input_args)
    daily_parser = add_command("daily", _daily, daily_args, target_args, load_id_args)
    daily_parser.add_argument(
        "--date", type=date.fromisoformat, help="YYYY-MM-DD (default: today)"
    )
    backfill_parser = add_command(
        "backfill", _backfill, daily_args, target_args, output_args
    )
    backfill_parser.add_argument("first", type=date.fromisoformat, help="YYYY-MM-DD")
    backfill_parser.add_argument(
        "last", type=date.fromisoformat, help="YYYY-MM-DD, inclusive"
    )
    add_command("load-area", _load_area, landing_args, target_args, load_id_args)
    add_command(
        "load-events", _load_events, notification_args, target_args, load_id_args
    )
    add_command("retry", _retry, target_args)
    catch_up_parser = add_command("catch-up", _catch_up, archive_args, target_args)
    catch_up_parser.add_argument(
        "--before",
        type=datetime.fromisoformat,
        help="leave out uploads from this UTC time on",
    )
    watch_parser = add_command(
        "watch", _watch, landing_args, column_args, target_args, stream_args
    )
    watch_parser.add_argument(
        "--schema", help="the files' schema as DDL (default: the trip columns)"
    )
    watch_parser.add_argument(
        "--ignore",
        nargs="*",
        default=MARKER_PATTERNS,
        help="names to pass over (default: %(default)s)",
    )
    add_command(
        "watch-events", _watch_events, notification_args, target_args, stream_args
    )
    replay_parser = add_command(
        "replay-events", _replay_events, archive_args, target_args, stream_args
    )
    replay_parser.add_argument(
        "--each-upload-once", action="store_true", help="ignore redeliveries"
    )
    add_command(
        "monitor-files",
        _monitor_files,
        landing_args,
        target_args,
        stream_args,
        output_args,
    )
    add_command(
        "monitor-events",
        _monitor_events,
        event_args,
        target_args,
        stream_args,
        output_args,
    )
    add_command("describe", _describe, target_args, output_args)
    add_command("check", _check, landing_args, target_args, output_args)
    log_parser = add_command("log", _log, target_args, output_args)
    log_parser.add_argument(
        "--uploads", action="store_true", help="the loads from the upload archive"
    )
    log_parser.add_argument(
        "--failed", action="store_true", help="only what was refused"
    )
    refused_parser = add_command("refused", _refused, target_args, output_args)
    refused_parser.add_argument(
        "--events", action="store_true", help="the lines that were no events"
    )
    audit_parser = add_command("audit", _audit, output_args)
    audit_parser.add_argument("audit", choices=_AUDITS)
    audit_parser.add_argument(
        "data_dir", help="a folder with one <name>.parquet per table"
    )
    return parser
