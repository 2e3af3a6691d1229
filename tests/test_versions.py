import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import settings, collect_sorted_rows
from tripdock.operators import versions
from tripdock.operators.versions import latest_uploads, with_upload_as_of_delivery

UPLOADS_SCHEMA = "file_id bigint, bucket string, name string, created_at bigint"
DELIVERIES_SCHEMA = "event_id bigint, bucket string, name string, delivered_at bigint"


def slices(num_partitions):
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def test_selects_latest_upload_and_breaks_ties_by_highest_id(spark):
    uploads = [(9, "b", "x", 1), (2, "b", "x", 5), (3, "b", "x", 5), (4, "c", "x", 0)]
    latest_df = latest_uploads(
        spark.createDataFrame([*uploads, (5, "b", "X", 0)], UPLOADS_SCHEMA)
    )
    assert collect_sorted_rows(latest_df) == [
        (3, "b", "x", 5),
        (4, "c", "x", 0),
        (5, "b", "X", 0),
    ]


@pytest.mark.parametrize("slice_count", [1, 7, 60])
def test_as_of_join_matches_brute_force_search(spark, slice_count):
    rng = random.Random(slice_count)

    def make_random_rows(count, names):
        ids = rng.sample(range(count), count)
        return [
            (i, rng.choice("bc"), rng.choice(names), rng.randrange(25)) for i in ids
        ]

    uploads = make_random_rows(70, ["hot"] * 5 + ["Hot", "hot ", "", "unread"])
    deliveries = make_random_rows(400, ["hot"] * 5 + ["Hot", "hot ", "", "absent"])
    deliveries += deliveries[:20]

    def find_expected_file_id(bucket, name, delivered_at):
        candidates = [
            (t, i)
            for i, b, n, t in uploads
            if (b, n) == (bucket, name) and t <= delivered_at
        ]
        return max(candidates)[1] if candidates else None

    with settings(spark, slices(slice_count)):
        joined_df = with_upload_as_of_delivery(
            spark.createDataFrame(deliveries, DELIVERIES_SCHEMA),
            spark.createDataFrame(uploads, UPLOADS_SCHEMA),
        )
        assert collect_sorted_rows(joined_df, "event_id", "upload.file_id") == [
            (event_id, find_expected_file_id(*delivery))
            for event_id, *delivery in sorted(deliveries)
        ]


def test_as_of_join_handles_empty_inputs(spark):
    uploads_df = spark.createDataFrame([(1, "b", "x", 0)], UPLOADS_SCHEMA)
    deliveries_df = spark.createDataFrame([(7, "b", "x", 1)], DELIVERIES_SCHEMA)
    assert collect_sorted_rows(
        with_upload_as_of_delivery(deliveries_df, uploads_df.limit(0)), "upload"
    ) == [(None,)]
    assert with_upload_as_of_delivery(deliveries_df.limit(0), uploads_df).isEmpty()


def test_as_of_join_splits_hot_key_across_partitions(spark, monkeypatch):
    timelines, original_pin = [], versions.pin
    monkeypatch.setattr(
        versions, "pin", lambda df: timelines.append(original_pin(df)) or timelines[0]
    )
    hot_key_df = spark.range(40_000).selectExpr("id", "'b' AS bucket", "'x' AS name")
    uploads_df = hot_key_df.selectExpr(
        "id AS file_id", "bucket", "name", "2 * id AS created_at"
    )
    deliveries_df = hot_key_df.selectExpr("*", "2 * id + 1 AS delivered_at")
    with settings(spark, slices(8)):
        joined_df = with_upload_as_of_delivery(deliveries_df, uploads_df)
        assert joined_df.filter("upload.file_id = id").count() == 40_000
    assert timelines[0].groupBy("slice").count().agg(F.max("count")).first()[0] < 20_000
