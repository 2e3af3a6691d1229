"""Read a bounded list of validated files using one native Spark Parquet scan per file schema.

Two cases are read with Arrow inside tasks instead: files that Spark cannot open, such as
``_late.parquet``, and bundles of small files, whose paths are never collected to the driver.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    Observation,
    Row,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NullType, StructType

from tripdock.cluster import session_defaults, compute_task_count
from tripdock.functions.schema import quoted
from tripdock.functions.values import total
from tripdock.operators.repeat import repeat_in_place
from tripdock.sources.footers import (
    CORRUPT_FILE_ERRORS,
    iter_record_batches,
    estimate_decode_tasks,
)
from tripdock.sources.objects import ObjectStores, size_from_version
from tripdock.sources.patterns import escape_wildcards

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SIZE, _COPIES = "__file_size", "__copies"
# Prevents overflow when summing file sizes across all rows.
_SIZE_MODULUS = 65_521


class FileNotAsChecked(Exception):
    """A file was overwritten after validation, or has corrupt data despite a valid footer."""

    @classmethod
    def caused(cls, error: Exception) -> bool:
        """Return whether ``error`` is an integrity failure; task errors only propagate as text."""
        signatures = (f"{cls.__name__}:", "[FAILED_READ_FILE", "[PATH_NOT_FOUND]")
        return isinstance(error, cls) or any(
            signature in str(error) for signature in signatures
        )


def strict_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on corrupt or missing files.

    The session may be configured to skip them, which would silently drop rows.
    """
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    return reader.option("parquet.page.verify-checksum.enabled", True)


class Bundle(NamedTuple):
    """Small ``files`` (``uri``, ``version``), their replication count, and per-copy totals."""

    files: DataFrame
    copies: int
    reads: int
    size: int
    rows: int


class Chunk(NamedTuple):
    """A group of validated files to scan together.

    Each entry in ``reads`` describes one file and how many ``copies`` of its rows to emit. Any
    remaining files are in ``bundles``.
    """

    spark: SparkSession
    number: int
    reads: list[Row]
    schema: StructType
    bundles: Sequence[Bundle] = ()

    def rows(self) -> DataFrame:
        """Return the chunk's rows cast to ``schema``."""
        return self._rows_with(F.lit(0)).drop(_SIZE)

    def read_into(self, write: Callable[[DataFrame], object]) -> None:
        """Pass the rows to ``write``, then raise if a file changed since validation."""
        expected = {
            "rows": sum(bundle.rows * bundle.copies for bundle in self.bundles),
            "sizes": 0,
        }
        for file in self.reads:
            size = size_from_version(file.version) % _SIZE_MODULUS if file.layout else 0
            expected["rows"] += file.file_rows * file.copies
            expected["sizes"] += file.file_rows * file.copies * size
        observation = Observation()
        metrics = (F.count("*").alias("rows"), total(_SIZE).alias("sizes"))
        df = self._rows_with(F.col("_metadata.file_size") % _SIZE_MODULUS)
        write(df.observe(observation, *metrics).drop(_SIZE))
        if observation.get != expected:
            raise FileNotAsChecked(
                "a file was overwritten between its check and its reading"
            )

    def _rows_with(self, size: Column) -> DataFrame:
        file_groups, dfs = defaultdict(list), []
        for file in self.reads:
            file_groups[file.layout, file.copies].append(file)
        for (layout, copies), files in file_groups.items():
            read = partial(_scan, size=size) if layout else _decode
            dfs.append(_replicate_rows(read(self.spark, files, self.schema), copies))
        for bundle in self.bundles:
            tasks = estimate_decode_tasks(
                self.spark, bundle.reads, bundle.size * bundle.copies
            )
            dfs.append(
                _replicate_rows(
                    _decode_from_uris(bundle.files, tasks, self.schema), bundle.copies
                )
            )
        return reduce(DataFrame.union, dfs)


def _replicate_rows(df: DataFrame, copies: int) -> DataFrame:
    return (
        repeat_in_place(df.withColumn(_COPIES, F.lit(copies)), _COPIES)
        if copies > 1
        else df
    )


def _scan(
    spark: SparkSession, files: list[Row], schema: StructType, size: Column
) -> DataFrame:
    """Scan files that share a schema. Spark reads a duplicated path once per occurrence."""
    file_schema = StructType.fromJson(json.loads(files[0].layout))
    scan_schema = StructType(
        [field for field in file_schema if field.dataType != NullType()]
    )
    # By default, Spark launches one listing task per path.
    tasks = compute_task_count(spark, len(files), least=50, most=500)
    with session_defaults(spark, {_LISTING_PARALLELISM_KEY: str(tasks)}):
        df = (
            strict_reader(spark)
            .schema(scan_schema)
            .parquet(*(escape_wildcards(f.uri) for f in files))
        )
    columns = (
        F.col(quoted(f.name)) if f.name in scan_schema.names else F.lit(None)
        for f in schema
    )
    widened = (
        col.cast(field.dataType).alias(field.name)
        for col, field in zip(columns, schema)
    )
    return df.select(*widened, size.alias(_SIZE))


def _decode(spark: SparkSession, files: list[Row], schema: StructType) -> DataFrame:
    manifest = pa.table(
        {name: [file[name] for file in files] for name in ("uri", "version")}
    )
    tasks = compute_task_count(spark, len(files), least=1, most=100)
    return _decode_from_uris(spark.createDataFrame(manifest), tasks, schema)


def _decode_from_uris(names: DataFrame, tasks: int, schema: StructType) -> DataFrame:
    reader = partial(_decode_files, to_arrow_schema(schema))
    return (
        names.repartition(tasks).mapInArrow(reader, schema).withColumn(_SIZE, F.lit(0))
    )


def _decode_files(
    schema: pa.Schema, names: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stores = ObjectStores()
    casts = [pc.CastOptions(field.type, allow_float_truncate=True) for field in schema]
    for file in (file for batch in names for file in batch.to_pylist()):
        if stores.version(file["uri"]) != file["version"]:
            raise FileNotAsChecked(f"{file['uri']} changed while it was being loaded")
        try:
            with stores.open(file["uri"]) as source:
                for batch in iter_record_batches(source, schema.names):
                    columns = [
                        batch[n].cast(options=cast)
                        for n, cast in zip(schema.names, casts)
                    ]
                    yield pa.record_batch(columns, schema=schema)
        except CORRUPT_FILE_ERRORS as error:
            raise FileNotAsChecked(f"{file['uri']} is damaged: {error}") from error
