"""Profile table schemas and the distribution of values, which loads do not validate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdock.functions.schema import quoted
from tripdock.functions.values import finite_or_null, task_group_salt

MEASURE_COLUMNS = ("passenger_count", "trip_distance", "tip_amount")

# KLL sketches of this size have a normalized rank error of about 0.01%.
_SKETCH_SIZE = 8192


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, name, type and the table's row count."""
    column_metadata = [
        F.struct(
            F.lit(position).alias("column_number"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("column_type"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    row_count_df = df.agg(F.count("*").alias("stored_rows"))
    return row_count_df.select(F.inline(F.array(column_metadata)), "stored_rows")


def profile_columns(
    tables: Mapping[str, DataFrame], columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute statistics per ``source_table`` and ``column_name`` in one pass over each table.

    Null, NaN and infinite values count as ``unusable_rows`` and are excluded from the other
    statistics. The quantiles ``p50`` and ``p99`` are approximate, but are always observed values.
    """
    select_exprs = [
        task_group_salt(),
        *(finite_or_null(F.col(quoted(name))).alias(name) for name in columns),
    ]
    column_stats = F.array(*map(_build_column_stats, columns)).alias("figures")

    def aggregate_by_task_group(table_name: str, df: DataFrame) -> DataFrame:
        # Add an all-null row so that empty tables are also reported. It does not affect any count.
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select()
        values_df = df.select(select_exprs).unionByName(
            placeholder_df, allowMissingColumns=True
        )
        partial_stats_df = values_df.groupBy("task_group").agg(column_stats)
        return partial_stats_df.select(
            F.lit(table_name).alias("source_table"), F.inline("figures")
        )

    count_columns = ("usable_rows", "unusable_rows", "negative_rows")
    return (
        reduce(DataFrame.union, map(aggregate_by_task_group, tables, tables.values()))
        .groupBy("source_table", "column_name")
        .agg(
            *(F.sum(column).alias(column) for column in count_columns),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .withColumns({"p50": _estimate_quantile(0.5), "p99": _estimate_quantile(0.99)})
        .drop("sketch")
    )


def _build_column_stats(column: str) -> Column:
    value = F.col(quoted(column))
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count(value).alias("usable_rows"),
        (F.count("task_group") - F.count(value)).alias("unusable_rows"),
        F.count_if(value < 0).alias("negative_rows"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.kll_sketch_agg_double(value, _SKETCH_SIZE).alias("sketch"),
    )


def _estimate_quantile(probability: float) -> Column:
    quantile = F.kll_sketch_get_quantile_double("sketch", F.lit(probability))
    return F.when(F.col("usable_rows") > 0, quantile)
