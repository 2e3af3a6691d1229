"""The upload archive: the full upload history, including overwritten versions.

A bucket only holds the latest version of each file. Replaying or auditing past events requires
the file's point-in-time content, so the archive stores a listing of uploads plus one table per
file schema, containing the rows of all uploads with that schema, tagged by ``file_id``.
"""

from __future__ import annotations

import fnmatch
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdock.cluster import run_concurrently
from tripdock.errors import LOADABLE_STATUSES, NOT_FOUND, UNREADABLE, InputNotFound
from tripdock.functions.schema import compare_schemas
from tripdock.operators.projection import create_empty_df, widened_columns
from tripdock.operators.versions import FILE_KEY, with_upload_as_of_delivery
from tripdock.sources.parquet import scan_parquet
from tripdock.storage import Storage

LISTING_TABLE = "landing_files"
_ROW_TABLE_GLOB = "trips_*.parquet"


def table_uri(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in ``data_dir``."""
    return scan_parquet(spark, table_uri(data_dir, name), literal=True)


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    return dict(
        zip(names, run_concurrently(spark, partial(read_table, spark, data_dir), names))
    )


@dataclass(frozen=True)
class UploadArchive:
    """A listing of uploads and the tables containing their rows.

    ``listing`` has one row per upload: ``file_id``, ``bucket``, ``name``, ``created_at`` and
    ``row_table``, which is a key of ``row_tables``, or null if the object is not Parquet.
    """

    listing: DataFrame
    row_tables: Mapping[str, DataFrame]

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, row_tables: Sequence[str] | None = None
    ) -> UploadArchive:
        """Open the archive in ``data_dir``. ``row_tables`` defaults to all ``trips_*`` tables."""
        if row_tables is None:
            files = fnmatch.filter(
                Storage(spark, data_dir).names(data_dir), _ROW_TABLE_GLOB
            )
            row_tables = sorted(name.removesuffix(".parquet") for name in files)
        if not row_tables:
            raise InputNotFound(posixpath.join(data_dir, _ROW_TABLE_GLOB))
        tables = read_tables(spark, data_dir, [LISTING_TABLE, *row_tables])
        return cls(tables.pop(LISTING_TABLE), tables)

    def uploads(self, target_schema: StructType) -> DataFrame:
        """Return the listing with each upload's schema compatibility ``status`` and ``detail``."""
        status = F.lit(UNREADABLE)
        detail = F.lit(None).cast("string")
        for name, table in self.row_tables.items():
            comparison = compare_schemas(table.schema, target_schema)
            status = F.when(F.col("row_table") == name, comparison.status).otherwise(
                status
            )
            detail = F.when(F.col("row_table") == name, comparison.detail).otherwise(
                detail
            )
        uploads_df = self.listing.select(
            "file_id", *FILE_KEY, "created_at", "row_table"
        )
        return uploads_df.withColumns({"status": status, "detail": detail})

    def counted_uploads(self, target_schema: StructType) -> DataFrame:
        """Like :meth:`uploads`, with each upload's row count in ``file_rows``."""
        key_dfs = (
            table.select(_upload_join_keys(name))
            for name, table in self.row_tables.items()
        )
        counts_df = (
            reduce(DataFrame.union, key_dfs).groupBy("file_id", "row_table").count()
        )
        joined_df = self.uploads(target_schema).join(
            counts_df, ["file_id", "row_table"], "left"
        )
        return joined_df.withColumn("file_rows", F.coalesce("count", F.lit(0))).drop(
            "count"
        )

    def rows(self, target_schema: StructType) -> DataFrame:
        """Union compatible tables, selecting ``row_table``, ``file_id`` and the target columns."""
        loadable_dfs = [
            table.select(
                *_upload_join_keys(name), *widened_columns(table.schema, target_schema)
            )
            for name, table in self.row_tables.items()
            if compare_schemas(table.schema, target_schema).status in LOADABLE_STATUSES
        ]
        if loadable_dfs:
            return reduce(DataFrame.union, loadable_dfs)
        keys_df = self.listing.select("row_table", "file_id")
        return create_empty_df(
            keys_df.sparkSession, StructType([*keys_df.schema, *target_schema])
        )


def _upload_join_keys(row_table: str) -> list[Column | str]:
    """Return the keys that join a row to its upload. ``file_id`` is not unique across tables."""
    return [F.lit(row_table).alias("row_table"), "file_id"]


def resolve_deliveries(
    events_df: DataFrame, uploads_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join each delivery to its upload as of delivery time; ``status`` is not_found if unmatched.

    Events are grouped by file, delivery time and ``extra_keys``, with the event count in ``runs``.
    An event's own ``file_id`` is ignored because a run only receives the file name.
    """
    deliveries_df = events_df.groupBy(*FILE_KEY, "delivered_at", *extra_keys).agg(
        F.count("*").alias("runs")
    )
    resolved_df = with_upload_as_of_delivery(deliveries_df, uploads_df).select(
        *deliveries_df.columns, "upload.*"
    )
    return resolved_df.withColumn("status", F.coalesce("status", F.lit(NOT_FOUND)))
