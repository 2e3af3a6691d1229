import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import helpers
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    make_docs_df,
    generate_text,
    compute_expected_components,
    make_text_batch,
)
from tripdock.llm import joins, labelled_sample
from tripdock.llm.blocking import compare_in_tiles, assign_home_blocks
from tripdock.llm.components import connected_components
from tripdock.llm.texts import NON_SPACE_MASK

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\x0b 😀")), st.integers(1, 30))
def test_word_splitting_is_independent_of_slice_size(strings, slice_size):
    actual = []
    for _, batch in make_text_batch(strings).slices(slice_size):
        words = batch.words(NON_SPACE_MASK.take(batch.data))
        actual += pa.ListArray.from_arrays(words.offsets, words.strings).to_pylist()
    assert actual == [
        [word.decode() for word in (text or "").encode().split()] for text in strings
    ]


def test_salted_join_distributes_hot_key_without_losing_rows(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id AS salt", "if(id % 3 = 0, id, -1) AS key"
    )
    lookup_df = spark.range(-1, 100).selectExpr("id AS key", "id * 2 AS value")
    with helpers.settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], "salt", "left")
        partition_sizes = collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", "left")
        )
    assert max(partition_sizes)[0] < 2 * 9000 / 8


@pytest.mark.parametrize("large_groups", [1, 9])
def test_group_aggregates_are_correct_when_hot_key_spans_partitions(
    spark, monkeypatch, large_groups
):
    monkeypatch.setattr(joins, "LARGE_GROUPS", large_groups)
    skewed_df = spark.range(9000).selectExpr(
        "if(id < 3000, id div 300, -1) AS key", "id"
    )
    with helpers.settings(spark, NO_BROADCAST_NO_AQE_CONF):
        result = joins.with_group_aggregates(
            skewed_df, ["key"], "id", total=F.sum("id")
        ).checkpoint()
    assert collect_sorted_rows(result) == collect_sorted_rows(
        skewed_df.selectExpr("*", "sum(id) OVER (PARTITION BY key)")
    )
    assert (
        max(
            collect_sorted_rows(result.groupBy(F.spark_partition_id()).count(), "count")
        )[0]
        < 3000
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, monkeypatch, limit, is_broadcast):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    with helpers.settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = spark.range(50).join(
            joins.broadcast_if_small(spark.range(10)), "id"
        )
        assert (
            "Broadcast" in helpers.get_executed_plan(joined_df),
            joined_df.count(),
        ) == (is_broadcast, 10)


def test_connected_components_handles_long_chain_star_and_self_loops(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 600)),
        (7, 7),
        (300, 300),
    ]
    result = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    assert dict(result.collect()) == compute_expected_components(
        [*chain, *range(500, 600), 999], edges[:-1]
    )


def test_tile_size_is_bounded_when_all_rows_share_a_bucket(spark):
    items_df = spark.range(600).withColumn("weight", F.lit(1))
    home_blocks_df = assign_home_blocks(
        items_df, lambda batch: np.zeros((len(batch), 1), np.uint64), 50
    )
    [[hot_block]] = home_blocks_df.select(F.min("block")).collect()
    probes_df = home_blocks_df.filter(F.col("block") != hot_block).withColumn(
        "block", F.lit(hot_block)
    )

    def count_tile_rows(tile, num_home_rows, is_first):
        return pa.table(
            {"hosts": [num_home_rows], "guests": [len(tile) - num_home_rows]}
        )

    schema = "hosts long, guests long"
    tiles = compare_in_tiles(
        items_df.select("id"), home_blocks_df, probes_df, count_tile_rows, schema, 50
    ).collect()
    assert sum(tile.guests for tile in tiles) == probes_df.count()
    assert max(max(tile) for tile in tiles) < 80


def test_training_sample_respects_row_and_byte_limits_for_any_partitioning(spark):
    texts = [generate_text(n, 20) for n in range(60)]
    labels = spark.range(70).selectExpr("id AS doc_id", "nullif(id % 3, 2) AS good")
    samples = [
        labelled_sample(
            make_docs_df(spark, texts, n),
            labels,
            "good",
            rows_per_label=9,
            max_bytes=1500,
        )
        for n in (1, 5)
    ]
    first, second = (sample.texts.to_arrow().to_pylist() for sample in samples)
    assert first == second
    assert 1300 < len(samples[0].texts.data) <= 1500
    assert [texts.index(text) % 3 for text in first] == samples[0].labels.tolist()
    assert (
        len(
            labelled_sample(
                make_docs_df(spark, texts), labels, "good", rows_per_label=4
            ).labels
        )
        <= 8
    )
