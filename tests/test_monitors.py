import random
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tests.helpers import (
    NAN,
    BASE_TIME,
    make_events,
    to_spark_df,
    at_minute,
    write_test_file,
    make_arrow_table,
    collect_sorted_rows,
)
from tripdock import Table, watch_events, watch_folder
from tripdock.sources.streams import EVENT_SCHEMA
from tripdock.streaming import monitors


def make_trips_with_file_id(file_id, *rows):
    return make_arrow_table(rows).append_column(
        "file_id", pa.repeat(file_id, len(rows))
    )


def test_file_row_counts_accumulate_across_restarts(spark, landing, target, checkpoint):
    complete_row = (1, BASE_TIME, BASE_TIME, NAN, 1.0, 1.0)
    null_row = (None,) * 6

    def write_and_count(name, *tables):
        trips = pa.concat_tables(tables)
        write_test_file(landing / name, trips)
        stream_df = watch_folder(spark, str(landing), to_spark_df(spark, trips).schema)
        monitors.monitor_file_rows(stream_df, target, checkpoint).awaitTermination()
        return collect_sorted_rows(monitors.file_row_counts(target.read(spark)))

    assert write_and_count("a", make_trips_with_file_id(0)) == []
    initial_counts = write_and_count(
        "b",
        make_trips_with_file_id(1, complete_row, complete_row),
        make_trips_with_file_id(2, null_row),
    )
    assert initial_counts == [(1, 2, 0, BASE_TIME, BASE_TIME), (2, 1, 1, None, None)]
    updated_counts = write_and_count(
        "c", make_trips_with_file_id(1, (1, at_minute(-5), BASE_TIME, 1.0, 1.0, None))
    )
    assert updated_counts == [
        (1, 3, 1, at_minute(-5), BASE_TIME),
        (2, 1, 1, None, None),
    ]


def test_arrival_counts_stay_correct_across_restarts_and_crashes(
    spark, landing, target, checkpoint, monkeypatch
):
    rng = random.Random(0)
    # DST starts on this date in the session time zone, so 02:00-02:59 does not exist.
    timestamps = [
        datetime(2024, 3, 10, hour, minute) for hour in (1, 2, 3) for minute in (0, 59)
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 999999))
    delays = [-5, 0, 1, 7_200_000_001, 200_000_000_000_000_001]
    events_by_bucket_hour = defaultdict(list)

    def generate_event():
        event_id = rng.randrange(4)
        bucket = rng.choice(["b", "B"])
        event_time = rng.choice(timestamps)
        delay = rng.choice(delays)
        events_by_bucket_hour[
            bucket, event_time.replace(minute=0, second=0, microsecond=0)
        ].append((event_id, delay))
        return (
            event_id,
            bucket,
            "x",
            0,
            event_time,
            event_time + timedelta(microseconds=delay),
        )

    def run_monitor():
        events_df = watch_events(spark, str(landing))
        monitors.monitor_arrivals(events_df, target, checkpoint).awaitTermination()

    def raise_connection_error(*_):
        raise ConnectionError("the machine is gone")

    for batch_index in range(3):
        rows = [generate_event() for _ in range(25)]
        write_test_file(
            landing / str(batch_index),
            make_arrow_table(rows, to_arrow_schema(EVENT_SCHEMA)),
        )
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Table, "refresh", raise_connection_error)
                run_monitor()
        run_monitor()
        assert collect_sorted_rows(monitors.arrival_counts(target.read(spark))) == [
            (
                *bucket_hour,
                len(rows),
                len({event_id for event_id, _ in rows}),
                max(delay for _, delay in rows),
            )
            for bucket_hour, rows in sorted(events_by_bucket_hour.items())
        ]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, landing, target, checkpoint
):
    write_test_file(landing / "events", make_events([(1, "b", "x", 0)]))
    query = monitors.monitor_arrivals(
        watch_events(spark, str(landing)), target, checkpoint
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
