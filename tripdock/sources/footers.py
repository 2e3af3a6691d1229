"""Validate files from their Parquet footers on the executors, which Spark has no API for."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    CalendarIntervalType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from tripdock.cluster import compute_task_count
from tripdock.errors import (
    DAMAGED,
    LOADABLE_STATUSES,
    NOT_FOUND,
    UNREADABLE,
    TypeMismatch,
    UnreadableInput,
)
from tripdock.functions.schema import compare_schemas
from tripdock.sources.objects import ObjectStores, map_with_prefetch
from tripdock.storage import is_hidden

FINDINGS_SCHEMA = StructType(
    [
        StructField("status", StringType()),
        StructField("detail", StringType()),
        StructField("file_rows", LongType()),
        StructField("layout", StringType()),
        StructField("version", StringType()),
    ]
)

# Exceptions that Arrow raises for corrupt or unsupported Parquet data.
CORRUPT_FILE_ERRORS = (
    OSError,
    pa.ArrowInvalid,
    pa.ArrowNotImplementedError,
    UnicodeDecodeError,
)

_ROWS_PER_BATCH = 32_768
_READ_BUFFER_BYTES = 2 << 20
# Estimated cost of opening a file, expressed in bytes read.
_FILE_OPEN_COST_BYTES = 64 << 10
_BYTES_PER_TASK = 128 << 20
# Sentinel for types Spark does not support. No table can store it, so it never matches a column.
_UNSUPPORTED_TYPE = CalendarIntervalType()
# Spark has no unsigned types and reads each as the next wider signed type.
_UNSIGNED_TO_SPARK_TYPE = {
    8: ShortType(),
    16: IntegerType(),
    32: LongType(),
    64: DecimalType(20, 0),
}


def inspect_files(
    files_df: DataFrame,
    wanted: StructType,
    *,
    decode: bool = False,
    count: int | None = None,
    size: int = 0,
) -> DataFrame:
    """Inspect the Parquet footer of each ``uri`` in ``files_df`` and add the findings as columns.

    ``status`` is ``not_found``, ``unreadable`` or the file's compatibility with the ``wanted``
    schema. With ``decode``, the requested columns are also read, and the status may be ``damaged``.
    ``detail`` lists the affected columns or gives the failure reason. ``layout`` is the file's
    schema for the requested columns, or null if Spark's reader cannot open the file. An unreachable
    store fails the task, so that outages are retried rather than reported as bad files.

    If the file ``count`` is omitted, ``files_df`` is evaluated a second time to choose the number
    of tasks. With ``decode``, that number also depends on ``size``, the total file size in bytes.
    """
    spark = files_df.sparkSession
    count = count or files_df.count()
    if decode:
        num_tasks = estimate_decode_tasks(spark, count, size)
    else:
        num_tasks = compute_task_count(spark, count, least=32, most=10_000)
    schema = StructType(files_df.schema.fields + FINDINGS_SCHEMA.fields)
    return files_df.repartition(num_tasks).mapInArrow(
        partial(_inspect_batches, wanted, decode), schema
    )


def estimate_decode_tasks(spark: SparkSession, count: int, size: int) -> int:
    """Estimate the number of tasks to fully read ``count`` files totaling ``size`` bytes."""
    cost_bytes = size + count * _FILE_OPEN_COST_BYTES
    return min(
        max(count, 1),
        compute_task_count(
            spark, cost_bytes, least=_FILE_OPEN_COST_BYTES, most=_BYTES_PER_TASK
        ),
    )


def read_schema(uri: str, columns: Sequence[str]) -> StructType:
    """Read a file's Spark schema, limited to the requested ``columns`` that it contains."""
    try:
        with ObjectStores().open(uri) as source:
            schema = _to_spark_schema(pq.ParquetFile(source), columns)
    except CORRUPT_FILE_ERRORS as error:
        raise UnreadableInput(uri, reason=str(error)) from error
    if unsupported_columns := [
        field.name for field in schema if field.dataType == _UNSUPPORTED_TYPE
    ]:
        raise TypeMismatch(uri, unsupported_columns)
    return schema


def spark_can_open(uri: str) -> bool:
    """Return whether Spark's reader can open ``uri``.

    Spark skips hidden files and treats a colon in a path as a URI scheme separator.
    """
    name = posixpath.basename(uri)
    path = uri.split("://")[-1].partition("/")[2]
    return not (name.startswith("_") or is_hidden(name) or ":" in path)


def iter_record_batches(
    source: BinaryIO, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    parquet = pq.ParquetFile(
        source,
        buffer_size=_READ_BUFFER_BYTES,
        coerce_int96_timestamp_unit="us",
        page_checksum_verification=True,
    )
    return parquet.iter_batches(_ROWS_PER_BATCH, columns=columns, use_threads=False)


def _inspect_batches(
    wanted: StructType, decode: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    inspect = partial(_inspect_file, ObjectStores(), wanted, decode=decode)
    for batch in batches:
        rows = list(map_with_prefetch(inspect, batch["uri"].to_pylist()))
        findings = pa.RecordBatch.from_pylist(rows, to_arrow_schema(FINDINGS_SCHEMA))
        yield pa.record_batch(
            batch.columns + findings.columns, batch.schema.names + FINDINGS_SCHEMA.names
        )


def _inspect_file(
    stores: ObjectStores, wanted: StructType, uri: str | None, decode: bool = False
) -> dict:
    try:
        version = uri and stores.version(uri)
        if not version:
            return {"status": NOT_FOUND}
        with stores.open(uri) as source:
            parquet = pq.ParquetFile(source)
            file_schema, row_count = (
                _to_spark_schema(parquet, wanted.names),
                parquet.metadata.num_rows,
            )
            comparison = compare_schemas(file_schema, wanted)
            if (
                decode
                and comparison.status in LOADABLE_STATUSES
                and (corruption := _detect_corruption(source, wanted, row_count))
            ):
                return {"status": DAMAGED, "detail": corruption}
    except CORRUPT_FILE_ERRORS as error:
        return {"status": UNREADABLE, "detail": str(error)}
    # Spark cannot distinguish columns whose names differ only in case.
    names = [name.lower() for name in parquet.schema_arrow.names]
    is_spark_readable = spark_can_open(uri) and len(set(names)) == len(names)
    file_schema = StructType(sorted(file_schema, key=lambda field: field.name))
    return {
        "status": comparison.status,
        "detail": comparison.detail,
        "file_rows": row_count,
        "layout": file_schema.json() if is_spark_readable else None,
        "version": version,
    }


def _detect_corruption(
    source: BinaryIO, wanted: StructType, expected_rows: int
) -> str | None:
    try:
        rows_read = (
            sum(map(len, iter_record_batches(source, wanted.names)))
            if expected_rows
            else 0
        )
    except CORRUPT_FILE_ERRORS as error:
        return str(error)
    return (
        None
        if rows_read == expected_rows
        else f"only {rows_read} of its {expected_rows} rows can be read"
    )


def _to_spark_schema(parquet: pq.ParquetFile, columns: Sequence[str]) -> StructType:
    int96_columns = {
        leaf.path for leaf in parquet.schema if leaf.physical_type == "INT96"
    }
    schema = StructType()
    for field in parquet.schema_arrow:
        if field.name in schema.names:
            raise pa.ArrowInvalid(f"column {field.name} occurs twice")
        if field.name in columns:
            is_int96 = field.name in int96_columns
            schema.add(
                field.name, TimestampType() if is_int96 else _to_spark_type(field)
            )
    return schema


def _to_spark_type(field: pa.Field) -> DataType:
    if pa.types.is_unsigned_integer(field.type):
        return _UNSIGNED_TO_SPARK_TYPE[field.type.bit_width]
    if pa.types.is_timestamp(field.type) and field.type.unit == "ns":
        return _UNSUPPORTED_TYPE
    try:
        return from_arrow_type(field.type, prefer_timestamp_ntz=True)
    except TypeError:
        return _UNSUPPORTED_TYPE
