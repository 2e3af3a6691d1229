"""The analytics table schema and schema compatibility rules for inputs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripdock.errors import (
    FITS,
    MISSING_COLUMNS,
    NEEDS_WIDENING,
    TYPE_MISMATCH,
    MissingColumns,
)

# The six columns selected from a trip file, in table order. Names match the taxi meter exports.
TRIP_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("tip_amount", DoubleType()),
    ]
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "bigint": ("double",),
    "float": ("double",),
}


class SchemaCompatibility(NamedTuple):
    """Result of comparing an input schema with a table schema: status and affected columns."""

    status: str
    columns: tuple[str, ...] = ()

    @property
    def detail(self) -> str | None:
        return ",".join(self.columns) or None


def can_widen(source: DataType, target: DataType) -> bool:
    """Return whether the ``source`` type can be widened to the ``target`` type.

    Spark would cast between any numeric types, truncating 1.5 to 1. This check uses only the
    types, so whether a file is accepted never depends on its values.
    """
    if isinstance(source, NullType):
        return True
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return 0 <= target.scale - source.scale <= target.precision - source.precision
    return target.simpleString() in _WIDER_TYPES.get(source.simpleString(), ())


def compare_schemas(source: StructType, target: StructType) -> SchemaCompatibility:
    """Validate ``source`` against ``target``. Case-sensitive; ignores order and extra columns."""
    source_types = {field.name: field.dataType for field in source}
    if missing := tuple(name for name in target.names if name not in source_types):
        return SchemaCompatibility(MISSING_COLUMNS, missing)
    mismatched = [
        f
        for f in target
        if source_types[f.name].simpleString() != f.dataType.simpleString()
    ]
    if incompatible := tuple(
        f.name for f in mismatched if not can_widen(source_types[f.name], f.dataType)
    ):
        return SchemaCompatibility(TYPE_MISMATCH, incompatible)
    return SchemaCompatibility(
        NEEDS_WIDENING if mismatched else FITS, tuple(f.name for f in mismatched)
    )


def select_fields(
    schema: StructType, columns: Sequence[str], source: str
) -> StructType:
    """Project ``schema`` onto ``columns``, in order. ``source`` identifies the input in errors."""
    if not columns or len(set(columns)) < len(columns):
        raise ValueError(
            f"expected at least one column and none twice, got {list(columns)}"
        )
    if missing := [name for name in columns if name not in schema.names]:
        raise MissingColumns(source, missing)
    return StructType([schema[name] for name in columns]).toNullable()


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
