"""Loads that count the target's rows before and after writing, for reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripdock.cluster import pin
from tripdock.functions.values import finite_or_null, pickup_date, total
from tripdock.plans.batch import derive_load_ids, try_load
from tripdock.sinks.target import Target, append_table, create_table_if_needed

_ATTEMPT_SCHEMA = (
    "attempt int, uri string, status string, bad_columns string, table_rows bigint"
)


def load_with_control_totals(trips: DataFrame, target: Target) -> DataFrame:
    """Append ``trips`` to ``target`` and return the control totals per ``pickup_date``.

    ``rows_before`` and the ``_after`` totals come from the table and ``rows_appended`` from the
    input, so the counts reconcile only if the append is complete and no other writer ran meanwhile.
    ``distance_after`` and ``tips_after`` exclude null, NaN and infinite values.
    """
    spark = trips.sparkSession
    create_table_if_needed(spark, target, trips.schema)
    before = pin(_aggregate_by_date(target.read(spark), "rows_before"))
    append_table(trips, target)
    after = _aggregate_by_date(
        target.read(spark),
        "rows_after",
        F.sum(finite_or_null(F.col("trip_distance"))).alias("distance_after"),
        F.sum(finite_or_null(F.col("tip_amount"))).alias("tips_after"),
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    totals = reduce(
        union_by_name, [before, _aggregate_by_date(trips, "rows_appended"), after]
    )
    return totals.groupBy("pickup_date").agg(
        *(total(c).alias(c) for c in totals.columns[1:])
    )


def load_in_turn(
    spark: SparkSession,
    uris: Sequence[str],
    target: Target,
    *,
    load_id: str | None = None,
    **options,
) -> DataFrame:
    """Load inputs sequentially and return the status and resulting ``table_rows`` per ``attempt``.

    On a retry with the same ``load_id``, only the inputs that previously failed add rows.
    """
    attempts = []
    for index, (uri, run_id) in enumerate(
        zip(uris, derive_load_ids(load_id, uris)), start=1
    ):
        outcome = try_load(spark, uri, target, load_id=run_id, **options)
        row_count = target.read(spark).count() if target.stored_schema(spark) else 0
        bad_columns = ",".join(outcome.bad_columns) or None
        attempts.append((index, uri, outcome.status, bad_columns, row_count))
    schema = StructType.fromDDL(_ATTEMPT_SCHEMA)
    rows = [dict(zip(schema.names, attempt)) for attempt in attempts]
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(schema)))


def _aggregate_by_date(
    trips: DataFrame, count_alias: str, *extra_aggs: Column
) -> DataFrame:
    return trips.groupBy(pickup_date()).agg(
        F.count("*").alias(count_alias), *extra_aggs
    )
