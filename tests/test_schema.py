import pytest
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripdock.functions.schema import (
    SchemaCompatibility,
    compare_schemas,
    select_fields,
    can_widen,
)


@pytest.mark.parametrize(
    ("found", "wanted"),
    [
        (ByteType(), ShortType()),
        (IntegerType(), LongType()),
        (LongType(), DoubleType()),
        (FloatType(), DoubleType()),
        (DecimalType(5, 2), DecimalType(7, 3)),
        (NullType(), TimestampNTZType()),
    ],
)
def test_allows_widening_but_not_narrowing(found, wanted):
    assert can_widen(found, wanted)
    assert not can_widen(wanted, found)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        (IntegerType(), FloatType()),
        (LongType(), StringType()),
        (TimestampType(), TimestampNTZType()),
        (DecimalType(5, 2), DecimalType(5, 3)),
    ],
)
def test_incompatible_types_cannot_be_widened(one, other):
    assert not can_widen(one, other)
    assert not can_widen(other, one)


def schema(**types):
    return StructType(
        [StructField(name, data_type()) for name, data_type in types.items()]
    )


@pytest.mark.parametrize(
    ("found", "fit"),
    [
        (
            schema(b=DoubleType, extra=StringType, a=LongType),
            SchemaCompatibility("fits"),
        ),
        (
            schema(b=LongType, a=IntegerType),
            SchemaCompatibility("needs_widening", ("a", "b")),
        ),
        (
            schema(a=DoubleType, b=LongType),
            SchemaCompatibility("type_mismatch", ("a",)),
        ),
        (
            schema(A=LongType, b=StringType),
            SchemaCompatibility("missing_columns", ("a",)),
        ),
        (schema(), SchemaCompatibility("missing_columns", ("a", "b"))),
    ],
)
def test_compare_schemas_reports_most_severe_issue_in_target_column_order(found, fit):
    assert compare_schemas(found, schema(a=LongType, b=DoubleType)) == fit


@pytest.mark.parametrize("columns", [[], ["a", "a"]])
def test_select_fields_rejects_empty_list_or_duplicate_columns(columns):
    with pytest.raises(ValueError):
        select_fields(schema(a=LongType), columns, "input")
