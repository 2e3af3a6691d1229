"""Running counts over the trip and event streams.

Each monitor keeps its counts in Spark's state store and appends each batch's updates to a
changelog table, so cost scales with batch size rather than history. A companion function
aggregates the changelog into current counts. No watermark is set, so late data is never dropped.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripdock.functions.schema import TRIP_COLUMNS
from tripdock.functions.values import truncate_to_hour, micros_between
from tripdock.sinks.target import Target, append_table, create_table_if_needed
from tripdock.streaming.batches import MicroBatch, start_load_stream

_HOURLY_GROUP_KEYS = ["bucket", "hour_start"]


def monitor_file_rows(
    trips: DataFrame,
    changelog: Target,
    checkpoint: str,
    *,
    watch_every: str | None = None,
) -> StreamingQuery:
    """Count streaming ``trips`` per ``file_id``. Read the results with :func:`file_row_counts`."""
    has_nulls = reduce(operator.or_, (F.col(name).isNull() for name in TRIP_COLUMNS))
    counts = trips.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(has_nulls).alias("incomplete_rows"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )
    return _record_changes(
        counts, lambda updates: updates, changelog, checkpoint, watch_every
    )


def file_row_counts(changelog: DataFrame) -> DataFrame:
    """Return each file's row count, count of rows with a null trip column, and pickup range."""
    # Row counts increase monotonically, so the maximum identifies a file's latest entry.
    counts = F.struct("row_count", "incomplete_rows", "first_pickup", "last_pickup")
    latest = changelog.groupBy("file_id").agg(F.max(counts).alias("latest"))
    return latest.select("file_id", "latest.*")


def monitor_arrivals(
    events: DataFrame,
    changelog: Target,
    checkpoint: str,
    *,
    watch_every: str | None = None,
) -> StreamingQuery:
    """Count streaming ``events`` per bucket and hour. Read the results with :func:`arrival_counts`.

    Streams do not support distinct counts, and ``dropDuplicates`` would shuffle all duplicates of
    an event to one task. Instead, one aggregation uses two grouping sets, both partially aggregated
    before the shuffle: hourly totals, and per-event groups that indicate whether an event is new.
    """
    deliveries = events.select(
        "bucket",
        truncate_to_hour("event_time").alias("hour_start"),
        "event_id",
        micros_between(F.col("event_time"), F.col("delivered_at")).alias("delay"),
        # In a streaming query this is the batch timestamp, which is stable across replays.
        F.current_timestamp().alias("batch_time"),
    )
    aggregates = deliveries.groupingSets(
        [_HOURLY_GROUP_KEYS, [*_HOURLY_GROUP_KEYS, "event_id"]],
        *_HOURLY_GROUP_KEYS,
        "event_id",
    ).agg(
        F.count("*").alias("deliveries"),
        F.max("delay").alias("max_delay_micros"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )

    def aggregate_by_hour(updates: DataFrame) -> DataFrame:
        # The hourly total row has the maximum values, and its null event_id is not counted.
        return updates.groupBy(_HOURLY_GROUP_KEYS).agg(
            F.max("deliveries").alias("deliveries"),
            F.count(F.when(F.col("is_new"), F.col("event_id"))).alias("new_events"),
            F.max("max_delay_micros").alias("max_delay_micros"),
        )

    return _record_changes(
        aggregates, aggregate_by_hour, changelog, checkpoint, watch_every
    )


def arrival_counts(changelog: DataFrame) -> DataFrame:
    """Return deliveries, distinct events and maximum delay per bucket and ``event_time`` hour."""
    return changelog.groupBy(_HOURLY_GROUP_KEYS).agg(
        F.max("deliveries").alias("deliveries"),
        F.sum("new_events").alias("distinct_events"),
        F.max("max_delay_micros").alias("max_delay_micros"),
    )


def _record_changes(
    aggregates: DataFrame,
    build_entries: Callable[[DataFrame], DataFrame],
    changelog: Target,
    checkpoint: str,
    watch_every: str | None,
) -> StreamingQuery:
    create_table_if_needed(
        aggregates.sparkSession, changelog, build_entries(aggregates).schema
    )

    def append_batch(batch: MicroBatch) -> None:
        append_table(build_entries(batch.rows), changelog, load_id=batch.load_id)

    return start_load_stream(
        aggregates,
        append_batch,
        changelog,
        checkpoint,
        watch_every=watch_every,
        stateful=True,
    )
