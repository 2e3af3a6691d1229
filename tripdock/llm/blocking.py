"""Blocking for comparing items that share a hash bucket without materializing all pairs.

Each item is assigned one home *block* of bounded weight, which tends to co-locate similar items.
An item also *probes* other blocks containing members of its buckets. A *tile* is a block plus a
bounded subset of its probes, and is processed by one task. Buckets of any size are thus processed
in bounded chunks, and an item is replicated once per probed block, not once per candidate pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdock.cluster import pin
from tripdock.llm.joins import salted_join, with_group_aggregates
from tripdock.llm.texts import first_occurrence_indices

_MEMBERS_PER_LIST = 16_384


def assign_home_blocks(
    items: DataFrame, key_fn: Callable[[pa.RecordBatch], np.ndarray], capacity: int
) -> DataFrame:
    """Return ``(id, weight, block, keys)`` for the ``items`` that share a bucket.

    ``keys`` lists the shared buckets. ``key_fn`` returns a row of 64-bit bucket keys per item in
    a batch. Items are clustered around the smallest nearby id. A cluster whose total ``weight``
    exceeds ``capacity`` is hash-partitioned into as many blocks as needed.
    """
    clustered = _find_shared_buckets(items, key_fn).groupBy("id")
    clustered = clustered.agg(
        F.min("leader").alias("leader"), F.collect_set("key").alias("keys")
    )
    clustered = pin(
        clustered.join(items.groupBy("id").agg(F.sum("weight").alias("weight")), "id")
    )
    # Resolve one more hop: only items in its own batch and other batches' leaders point to a leader.
    clustered = pin(
        clustered.join(
            clustered.selectExpr("id AS leader", "leader AS chief"), "leader"
        )
    )
    clustered = with_group_aggregates(
        clustered, ["chief"], "id", gathering=F.sum("weight")
    )
    block = F.xxhash64(
        "chief", F.pmod(F.xxhash64("id"), F.ceil(F.col("gathering") / capacity))
    )
    return pin(clustered.select("id", "weight", block.alias("block"), "keys"))


def get_cross_block_members(home_blocks: DataFrame, **aggregates: Column) -> DataFrame:
    """Return a row per ``key`` and item for multi-block buckets, with per-bucket ``aggregates``."""
    members = home_blocks.withColumn("key", F.explode("keys")).drop("keys")
    bounds = {"first_block": F.min("block"), "last_block": F.max("block")}
    members = with_group_aggregates(
        members, ["key"], "id", mates=F.count("*"), **bounds, **aggregates
    )
    return members.filter("first_block < last_block").drop(*bounds)


def find_candidate_blocks(
    probes: DataFrame, members: DataFrame, *columns: str
) -> DataFrame:
    """Return each probe's ``columns``, its ``home`` and every ``block`` it shares a bucket with.

    Both inputs contain rows from :func:`get_cross_block_members`. A probe matches the same blocks
    in many buckets, so blocks are joined as bounded arrays and deduplicated before exploding.
    """
    shard = F.pmod("block", F.ceil(F.col("mates") / _MEMBERS_PER_LIST)).alias("share")
    block_lists = members.groupBy("key", shard).agg(
        F.collect_set("block").alias("blocks")
    )
    candidates = salted_join(probes, block_lists, ["key"], "id")
    distinct_blocks = F.array_distinct(F.flatten(F.collect_list("blocks"))).alias(
        "blocks"
    )
    candidates = candidates.groupBy(
        *columns, F.col("block").alias("home"), "share"
    ).agg(distinct_blocks)
    return candidates.select(*columns, "home", F.explode("blocks").alias("block"))


def compare_in_tiles(
    items: DataFrame,
    home_blocks: DataFrame,
    probes: DataFrame,
    compare: Callable[[pa.Table, int, int], pa.Table],
    schema: str,
    capacity: int,
    *,
    only_visited: bool = False,
) -> DataFrame:
    """Apply ``compare(tile, home_count, start)`` to each tile and return the resulting rows.

    A tile begins with the block's ``home_count`` home items. ``compare`` should compare each row
    from index ``start`` with the home items before it. Pairs of home items are therefore compared
    in only one of the block's tiles, or skipped entirely with ``only_visited``.

    ``items`` contains ``id`` and the columns to compare. ``probes`` contains ``id``, ``weight``,
    the ``block`` to probe and optionally other columns of ``home_blocks``.
    """
    probe_rows = pin(probes.distinct()).withColumn("is_guest", F.lit(True))
    assignments = home_blocks.select(
        *probes.columns, F.lit(False).alias("is_guest")
    ).union(probe_rows)
    probe_weight = F.sum(F.when(F.col("is_guest"), F.col("weight")))
    assignments = with_group_aggregates(
        assignments, ["block"], "id", visiting=probe_weight
    )
    if only_visited:
        assignments = assignments.filter("visiting > 0")
    tile_count = F.greatest(F.ceil(F.col("visiting") / capacity), F.lit(1))
    probe_tiles = F.when(
        F.col("is_guest"), F.array(F.pmod(F.xxhash64("block", "id"), tile_count))
    )
    assignments = assignments.withColumn(
        "tile", F.explode(probe_tiles.otherwise(F.sequence(F.lit(0), tile_count - 1)))
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_guest", "ascending"), ("id", "ascending")])
        home_count = len(tile) - int(tile["is_guest"].to_numpy().sum())
        return compare(
            tile,
            home_count,
            home_count if only_visited or tile["tile"][0].as_py() else 0,
        )

    return (
        assignments.join(items, "id")
        .groupBy("block", "tile")
        .applyInArrow(compare_tile, schema)
    )


def _find_shared_buckets(
    items: DataFrame, key_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return ``(key, id, leader)`` for the members of every bucket with more than one item.

    Only a bucket's first member in each batch is shuffled to the bucket's task to find the minimum
    id. The rest use that first member as their leader, which avoids skew from large buckets.
    """

    def emit_bucket_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("id")
            keys = key_fn(batch)
            ids = batch["id"].to_numpy().repeat(keys.shape[1])
            keys = keys.ravel().view(np.int64)
            first_indices = first_occurrence_indices(keys)
            leaders = pa.array(
                ids[first_indices], mask=np.bincount(first_indices)[first_indices] == 1
            )
            yield pa.record_batch({"key": keys, "id": ids, "leader": leaders})

    bucket_window = Window.partitionBy(
        "key", F.when(F.col("leader") < F.col("id"), F.col("id"))
    )
    min_id = F.when(
        F.count("*").over(bucket_window) > 1, F.min("id").over(bucket_window)
    )
    members = items.mapInArrow(emit_bucket_members, "key long, id long, leader long")
    return members.withColumn("leader", F.least("leader", min_id)).filter(
        "leader IS NOT NULL"
    )
