import pytest
from pyspark.sql.types import StructType

from tests.helpers import (
    EDGE_CASE_TRIPS,
    to_multiset,
    to_spark_df,
    lowercase_column_names,
    make_trips,
    collect_sorted_rows,
    wide,
    without_tips,
)
from tripdock import (
    TRIP_COLUMNS,
    MissingColumns,
    TypeMismatch,
    UnexpectedColumns,
    preview_rows,
    project_columns,
    row_counts,
)
from tripdock.operators.projection import align_to_schema


def test_projection_preserves_rows_and_values(spark):
    projected_df = project_columns(to_spark_df(spark, wide(EDGE_CASE_TRIPS)))
    assert tuple(projected_df.columns) == TRIP_COLUMNS
    assert to_multiset(projected_df) == to_multiset(EDGE_CASE_TRIPS)


def test_projection_is_case_sensitive_and_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumns, match="VendorID, tip_amount"):
        project_columns(
            to_spark_df(spark, lowercase_column_names(without_tips(make_trips(1))))
        )


def test_column_names_are_not_parsed_as_expressions(spark):
    df = spark.range(1).selectExpr("1 AS `a.b`", "2 AS `c``d`", "3 AS `*`")
    assert project_columns(df, ["*", "c`d", "a.b"]).first().asDict() == {
        "*": 3,
        "c`d": 2,
        "a.b": 1,
    }


@pytest.mark.parametrize(("rows", "shown"), [(0, 0), (3, 3), (20, 5)])
def test_preview_returns_at_most_five_input_rows(spark, rows, shown):
    source = make_trips(*range(rows))
    preview = to_multiset(preview_rows(to_spark_df(spark, source)))
    assert preview.total() == shown
    assert preview <= to_multiset(source)


def test_ordered_preview_is_deterministic(spark):
    df = to_spark_df(spark, make_trips(5, 3, 9, 1)).repartition(3)
    assert collect_sorted_rows(
        preview_rows(df, 2, order_by=["VendorID"]), "VendorID"
    ) == [(1,), (3,)]


@pytest.mark.parametrize("rows", [EDGE_CASE_TRIPS, make_trips()])
def test_row_counts_include_duplicate_and_null_rows(spark, rows):
    df = to_spark_df(spark, wide(rows))
    assert collect_sorted_rows(row_counts(df, project_columns(df))) == [
        (len(rows), len(rows))
    ]


def test_row_counts_reflect_dropped_rows(spark):
    assert collect_sorted_rows(row_counts(spark.range(5), spark.range(3))) == [(5, 3)]


def test_align_to_schema_reorders_columns_and_widens_types(spark):
    df = spark.sql(f"SELECT {2**53 + 1} AS b, 7 AS a")
    aligned_df = align_to_schema(df, StructType.fromDDL("a bigint, b double"))
    assert aligned_df.dtypes == [("a", "bigint"), ("b", "double")]
    assert collect_sorted_rows(aligned_df) == [(7, float(2**53))]


@pytest.mark.parametrize(
    ("columns", "error"),
    [
        ("1.0D AS a", TypeMismatch),
        ("1 AS A", MissingColumns),
        ("1 AS a, 2 b", UnexpectedColumns),
    ],
)
def test_align_to_schema_raises_on_potential_data_loss(spark, columns, error):
    with pytest.raises(error):
        align_to_schema(spark.sql(f"SELECT {columns}"), StructType.fromDDL("a bigint"))
