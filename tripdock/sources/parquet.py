"""Read Parquet input from a file, folder or glob URI."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdock.errors import FITS, SKIPPED, InputNotFound, UnreadableInput
from tripdock.functions.names import DAILY_TRIPS, DailyNaming, parent_folder
from tripdock.functions.schema import TRIP_COLUMNS, select_fields
from tripdock.operators.projection import create_empty_df, project_columns
from tripdock.sources.files import CheckedFiles
from tripdock.sources.footers import read_schema, spark_can_open
from tripdock.sources.listing import label_files
from tripdock.sources.patterns import (
    PathPattern,
    escape_wildcards,
    has_wildcards,
    unescape,
)
from tripdock.sources.scans import FileNotAsChecked, strict_reader
from tripdock.storage import Storage, is_hidden

_UNREADABLE_ERROR_RE = re.compile(
    r"(\[(FAILED_READ_FILE|PARQUET_TYPE_|UNABLE_TO_INFER_SCHEMA|COLUMN_ALREADY_EXISTS)"
    rf"|{FileNotAsChecked.__name__}:).*"
)


@contextmanager
def naming_input_errors(uri: str) -> Iterator[None]:
    """Translate Spark input errors into ``InputNotFound`` or ``UnreadableInput`` for ``uri``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        message = str(error)
        if "[PATH_NOT_FOUND]" in message:
            raise InputNotFound(uri) from error
        if cause := _UNREADABLE_ERROR_RE.search(message):
            raise UnreadableInput(uri, reason=cause[0]) from error
        raise


def scan_parquet(
    spark: SparkSession,
    uri: str,
    *,
    literal: bool = False,
    recursive: bool | None = None,
) -> DataFrame:
    """Read all rows and columns of the Parquet data at ``uri`` using the inferred schema.

    Partition discovery ignores files outside ``key=value`` folders, so it is only used when no
    rows would be lost. Set ``recursive`` explicitly to override this check.
    """
    pattern = escape_wildcards(uri) if literal else uri

    def read(recursive: bool) -> DataFrame:
        return (
            strict_reader(spark)
            .option("recursiveFileLookup", recursive)
            .parquet(pattern)
        )

    with naming_input_errors(uri):
        if recursive is not None:
            return read(recursive)
        recursive_df, path = read(True), unescape(pattern)
        if has_wildcards(pattern) or "=" in next(Storage(spark, path).names(path), ""):
            try:
                partitioned_df = read(False)
                if (
                    partitioned_df.columns != recursive_df.columns
                    and partitioned_df.count() == recursive_df.count()
                ):
                    return partitioned_df
            except (PySparkException, Py4JJavaError) as error:
                if "[CONFLICTING_" not in str(error):
                    raise
        return recursive_df


def scan_daily_file(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    *,
    naming: DailyNaming = DAILY_TRIPS,
) -> DataFrame:
    """Read all columns of one fleet's file for ``day``, which defaults to today."""
    file_name = naming.file_name(day or date.today())
    return scan_parquet(spark, posixpath.join(folder, file_name), literal=True)


class Input(NamedTuple):
    """An input's data, per-file validation results, and row count if known from the footers."""

    content: DataFrame | CheckedFiles
    files: DataFrame
    row_count: int | None

    @property
    def rows(self) -> DataFrame:
        """All rows, or only the first chunk if a glob matches too many files for one chunk."""
        if isinstance(self.content, DataFrame):
            return self.content
        chunk = next(self.content.chunks_to_read(), None)
        return (
            chunk.rows()
            if chunk
            else create_empty_df(self.files.sparkSession, self.content.schema)
        )

    def read_into(self, write: Callable[[DataFrame], int]) -> None:
        """Pass all rows to ``write`` in one or more chunks; it must return each chunk's count."""
        if isinstance(self.content, CheckedFiles):
            for chunk in self.content.chunks_to_read():
                chunk.read_into(write)
        elif self.row_count not in (write(self.content), None):
            raise FileNotAsChecked(
                "the folder changed between its check and its reading"
            )


def read_input(
    spark: SparkSession,
    uri: str,
    columns: Sequence[str] = TRIP_COLUMNS,
    *,
    literal: bool = False,
    types: StructType | None = None,
) -> Input:
    """Read ``columns`` from ``uri`` after validating that every file contains them.

    By default, Spark infers the schema from one file and fills columns missing elsewhere with null.

    - A single file is read as is.
    - A folder is read recursively as one dataset; all files must use the same types for
      ``columns``. Marker files such as ``_SUCCESS`` are reported as skipped, and ``key=value``
      folders become partition columns.
    - A glob selects files by full path, including marker files, or entire folders if it ends in
      a slash. Each file is read with its own schema and widened to ``types``, falling back to
      the first file's types.
    """
    if not literal and has_wildcards(uri):
        return _read_pattern(spark, uri, columns, types)
    path = uri if literal else unescape(uri)
    storage = Storage(spark, path)
    if storage.is_folder(path):
        return _read_folder(spark, path, columns)
    if not storage.exists(path):
        raise InputNotFound(path)
    if not spark_can_open(path):
        return _read_pattern(spark, escape_wildcards(path), columns, types)
    df = project_columns(scan_parquet(spark, path, literal=True), columns, source=path)
    file_status = df.agg(
        F.lit(storage.qualify(path)).alias("uri"),
        F.lit(1).alias("runs"),
        F.lit(FITS).alias("status"),
        F.lit(None).cast("string").alias("detail"),
        F.count("*").alias("file_rows"),
    )
    return Input(df, file_status, None)


def dataset_label(path: str, size: int | None) -> str:
    """Label a path in a dataset listing as ``skipped`` if Spark treats it as hidden."""
    return SKIPPED if any(map(is_hidden, path.split("/"))) else ""


def union_skipped_files(validated_files: DataFrame, listing: DataFrame) -> DataFrame:
    """Add a row to the validation results for each skipped file in ``listing``."""
    skipped = listing.filter(F.col("label") == SKIPPED).selectExpr(
        "uri", "label AS status"
    )
    return validated_files.unionByName(
        skipped.withColumn("runs", F.lit(0)), allowMissingColumns=True
    )


def _read_folder(spark: SparkSession, folder: str, columns: Sequence[str]) -> Input:
    listing = label_files(spark, folder, dataset_label)
    files = listing.filter(F.col("label") != SKIPPED)
    folder_layout = F.regexp_replace(parent_folder("path"), "=[^/]*", "=")
    min_layout, max_layout = files.agg(
        F.min(folder_layout), F.max(folder_layout)
    ).first()
    if min_layout is None:
        raise InputNotFound(folder)
    is_partitioned = min_layout == max_layout and re.fullmatch("([^/]+=/)+", min_layout)
    partition_keys = min_layout.split("=/")[:-1] if is_partitioned else []
    dataset = scan_parquet(spark, folder, literal=True, recursive=not partition_keys)
    df = project_columns(dataset, columns, source=folder)
    validated = CheckedFiles.check(
        files, StructType([f for f in df.schema if f.name not in partition_keys])
    )
    validated.require_all(exact=True)
    return Input(df, union_skipped_files(validated.files, listing), validated.rows)


def _read_pattern(
    spark: SparkSession, uri: str, columns: Sequence[str], types: StructType | None
) -> Input:
    pattern = PathPattern.of(uri)
    listing = label_files(spark, pattern.root, pattern.label)
    files = listing.filter(F.col("label") != SKIPPED)
    [first_uri] = files.agg(F.min("uri")).first()
    if first_uri is None:
        raise InputNotFound(uri)
    if types is None or not set(columns) <= set(types.names):
        types = read_schema(first_uri, columns)
    validated = CheckedFiles.check(files, select_fields(types, columns, first_uri))
    validated.require_all()
    return Input(
        validated, union_skipped_files(validated.files, listing), validated.rows
    )
