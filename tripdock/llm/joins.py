"""Join and aggregation helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdock.cluster import pin

SALTS = 256
LARGE_GROUP_ROWS = 256
LARGE_GROUPS = 50_000

# Roughly 100 MB as a hash table, assuming a few integer columns per row.
BROADCAST_ROWS = 2_000_000


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to ``rows`` without sending a large group to a single task.

    Up to ``LARGE_GROUPS`` of the largest groups use partial aggregation and a broadcast join, so
    the aggregate values must be small. The remaining groups use a window. ``rows`` is read twice.
    """
    agg_struct = F.struct(*(agg.alias(name) for name, agg in aggregates.items()))
    skewed = rows.groupBy(*keys).agg(
        agg_struct.alias("of_large_group"), F.count("*").alias("members")
    )
    skewed = skewed.filter(F.col("members") > LARGE_GROUP_ROWS).orderBy(
        F.desc("members")
    )
    rows = rows.join(
        F.broadcast(skewed.limit(LARGE_GROUPS).drop("members")), list(keys), "left"
    )
    precomputed = F.col("of_large_group")
    window = Window.partitionBy(*keys, F.when(precomputed.isNotNull(), F.col(salt_by)))
    columns = {
        name: F.coalesce(precomputed[name], agg.over(window))
        for name, agg in aggregates.items()
    }
    return rows.withColumns(columns).drop("of_large_group")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``table`` with few rows per key, salting the join key to reduce skew.

    The salt is derived from a hash of ``salt_by``. Each ``table`` row is replicated only for the
    salts that occur with its key, which limits replication of rare keys. ``rows`` is read twice.
    """
    salt_column = unique_column_name("salt", rows, table)
    salted = rows.withColumn(salt_column, F.pmod(F.xxhash64(salt_by), F.lit(SALTS)))
    replicated = salted.select(*on, salt_column).distinct().join(table, list(on))
    return salted.join(replicated, [*on, salt_column], how).drop(salt_column)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Pin and count ``ids``, adding a broadcast hint if it has at most ``BROADCAST_ROWS`` rows.

    Assumes a few integer columns per row. Broadcasting avoids shuffling text when joining to the
    corpus. Larger inputs fall back to a shuffle join.
    """
    ids = pin(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
