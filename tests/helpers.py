"""Test data builders and result comparison helpers. All data is synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import reduce
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tripdock import TRIP_SCHEMA, Target, UploadArchive
from tripdock.sources.files import CheckedFiles
from tripdock.sources.streams import EVENT_SCHEMA

BASE_TIME = datetime(2024, 1, 15)
NAN, INF = float("nan"), float("inf")
TRIP_ARROW_SCHEMA = to_arrow_schema(TRIP_SCHEMA)

SPECIAL_CHAR_FILE_NAMES = [
    "batch[1].parquet",
    "batch1.parquet",
    "reprise {été,hiver} 100%25 *.parquet",
    "a+b#c?d.parquet",
    "back\\slash.parquet",
    "12:30.parquet",
    "UPPER.PARQUET",
    "no-suffix",
    "_underscore.parquet",
    ".dot.parquet",
]


def make_arrow_table(
    rows: Iterable[Sequence], schema: pa.Schema = TRIP_ARROW_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


EDGE_CASE_TRIPS = make_arrow_table(
    [
        (1, BASE_TIME, BASE_TIME + timedelta(minutes=5), 1.0, 2.5, 1.25),
        (1, BASE_TIME, BASE_TIME + timedelta(minutes=5), 1.0, 2.5, 1.25),
        (None, None, None, None, None, None),
        (2, BASE_TIME, BASE_TIME - timedelta(days=1), 1.5, -0.0, -3.0),
        (
            2**63 - 1,
            datetime(1, 1, 1),
            datetime(9999, 12, 31, 23, 59, 59, 999999),
            NAN,
            INF,
            -INF,
        ),
        (-1, datetime(2024, 3, 10, 2, 30), datetime(1582, 10, 10), 0.0, 5e-324, 1e308),
    ]
)


def make_trips(*vendor_ids: int) -> pa.Table:
    """Build one typical trip per vendor, so tests can identify rows by ``VendorID``."""
    return make_arrow_table(
        (v, BASE_TIME, BASE_TIME + timedelta(minutes=9), 2.0, 1.5, 0.5)
        for v in vendor_ids
    )


def wide(rows: pa.Table) -> pa.Table:
    """Mimic a fleet export by adding an extra column and reversing the column order."""
    extended = rows.append_column(
        "meter_note", pa.array(["note"] * len(rows), pa.string())
    )
    return extended.select(extended.column_names[::-1])


def cast_columns(rows: pa.Table, **types: pa.DataType) -> pa.Table:
    return rows.cast(
        pa.schema((f.name, types.get(f.name, f.type)) for f in rows.schema)
    )


def drifted(rows: pa.Table) -> pa.Table:
    return wide(cast_columns(rows, VendorID=pa.int32(), passenger_count=pa.int64()))


def lowercase_column_names(rows: pa.Table) -> pa.Table:
    return rows.rename_columns([name.lower() for name in rows.column_names])


def without_tips(rows: pa.Table) -> pa.Table:
    return rows.drop_columns("tip_amount")


def to_spark_df(spark: SparkSession, rows: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        rows, from_arrow_schema(rows.schema, prefer_timestamp_ntz=True)
    )


def write_test_file(path: Path, content: pa.Table | str, **options) -> str:
    """Write a Parquet or text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as file:
        if isinstance(content, str):
            file.write(content.encode())
        else:
            pq.write_table(content, file, **options)
    return str(path)


def write_corrupt_parquet(path: Path) -> str:
    """Write a Parquet file with a valid footer and a deliberately corrupted first page."""
    write_test_file(path, make_trips(*range(100)))
    content = path.read_bytes()
    path.write_bytes(content[:4] + b"\xff" * 60 + content[64:])
    return str(path)


def at_minute(minute: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minute)


def make_events(rows: Iterable[tuple[int, str, str, float]]) -> pa.Table:
    """Build events from ``(event_id, bucket, name, delivery_minute)``, with a bogus ``file_id``."""
    events = (
        (i, bucket, name, -1, BASE_TIME, at_minute(minute), 0)
        for i, bucket, name, minute in rows
    )
    return make_arrow_table(events, to_arrow_schema(EVENT_SCHEMA))


def make_archive(
    spark: SparkSession, uploads: Iterable[tuple[int, str, float, str | None, pa.Table]]
) -> UploadArchive:
    """Build an archive for bucket ``b`` from ``(file_id, name, upload_minute, layout, rows)``."""
    uploads = list(uploads)
    tables = {}
    for layout, transform in {
        "first": wide,
        "second": drifted,
        "no_tip": without_tips,
    }.items():
        parts = [
            (-1, make_trips()),
            *(
                (i, rows)
                for i, _, _, file_layout, rows in uploads
                if file_layout == layout
            ),
        ]
        tagged = [
            transform(r).append_column("file_id", pa.repeat(i, len(r)))
            for i, r in parts
        ]
        tables[layout] = to_spark_df(spark, pa.concat_tables(tagged).combine_chunks())
    listing_df = spark.createDataFrame(
        [
            (i, "b", name, at_minute(minute), layout)
            for i, name, minute, layout, _ in uploads
        ],
        "file_id bigint, bucket string, name string, created_at timestamp_ntz, row_table string",
    )
    return UploadArchive(listing_df, tables)


def to_multiset(rows: DataFrame | pa.Table) -> Counter:
    """Count rows for exact, order-independent comparison: NaN equals NaN, -0.0 differs from 0.0."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(map(repr, zip(*(column.to_pylist() for column in table.columns))))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, df.select(*columns or "*").collect()), key=_nulls_first_key
    )


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def read_vendor_ids(spark: SparkSession, target: Target) -> list[int]:
    return sorted(row.VendorID for row in target.read(spark).collect())


def rows_of(validated_files: CheckedFiles) -> DataFrame:
    return reduce(
        DataFrame.union, (chunk.rows() for chunk in validated_files.chunks_to_read())
    )


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_multiset(actual) == to_multiset(expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def finished_tasks(spark: SparkSession, log_dir: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the task-end events logged inside the block."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    tasks = []
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield tasks
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "tasks").open() as lines:
        tasks += (
            json.loads(line) for line in lines if '"SparkListenerTaskEnd"' in line
        )


def get_max_task_input_rows(tasks: list[dict], metric: str) -> int:
    """Return the most rows read by any task reporting ``metric``, e.g. "sort time" for sorts."""
    row_counts = [0]
    for task in tasks:
        if any(
            update["Name"] == metric for update in task["Task Info"]["Accumulables"]
        ):
            task_metrics = task["Task Metrics"]
            shuffle_rows = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            row_counts.append(
                task_metrics["Input Metrics"]["Records Read"] + shuffle_rows
            )
    return max(row_counts)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
