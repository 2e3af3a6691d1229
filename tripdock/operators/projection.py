"""Column projection, previews, row counts and schema alignment, without filtering or cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdock.errors import LOADABLE_STATUSES, ERRORS_BY_STATUS, UnexpectedColumns
from tripdock.functions.schema import (
    TRIP_COLUMNS,
    compare_schemas,
    quoted,
    select_fields,
)

PREVIEW_ROWS = 5


def project_columns(
    df: DataFrame, columns: Sequence[str] = TRIP_COLUMNS, *, source: str = "the input"
) -> DataFrame:
    """Select ``columns`` in the given order. Unlike ``select``, matching is case-sensitive."""
    return df.select(*map(quoted, select_fields(df.schema, columns, source).names))


def preview_rows(
    df: DataFrame, n: int = PREVIEW_ROWS, *, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return up to ``n`` rows, arbitrary unless ``order_by`` is given, which needs a full scan."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def row_counts(source: DataFrame, projected: DataFrame) -> DataFrame:
    """Return one row with ``source_rows`` and ``projected_rows``, counted in a single job."""
    tagged = source.select(F.lit(True).alias("is_source")).union(
        projected.select(F.lit(False))
    )
    return tagged.agg(
        F.count_if("is_source").alias("source_rows"),
        F.count_if(~F.col("is_source")).alias("projected_rows"),
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one built from an empty list."""
    nulls = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*nulls).filter(F.lit(False))


def widened_columns(
    source_schema: StructType, target_schema: StructType
) -> list[Column | str]:
    """Return select expressions casting an already validated source schema to the target schema."""
    return [
        (
            quoted(field.name)
            if source_schema[field.name].dataType == field.dataType
            else F.col(quoted(field.name)).cast(field.dataType).alias(field.name)
        )
        for field in target_schema
    ]


def align_to_schema(
    df: DataFrame, schema: StructType, *, source: str = "the input"
) -> DataFrame:
    """Reorder and cast columns to match ``schema``, raising if that cannot be done losslessly."""
    comparison = compare_schemas(df.schema, schema)
    if comparison.status not in LOADABLE_STATUSES:
        raise ERRORS_BY_STATUS[comparison.status](source, comparison.columns)
    if extra_columns := [name for name in df.columns if name not in schema.names]:
        raise UnexpectedColumns(source, extra_columns)
    return df.select(widened_columns(df.schema, schema))
