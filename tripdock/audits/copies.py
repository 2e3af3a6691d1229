"""Detect duplicate loads by row content, since trips have no primary key or source lineage.

Row equality follows ``groupBy`` semantics: null equals null, NaN equals NaN and -0.0 equals 0.0.
Heavily duplicated rows are partially aggregated before any shuffle, so they do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdock.cluster import compute_task_count
from tripdock.functions.schema import quoted
from tripdock.functions.status import is_loadable
from tripdock.functions.values import pickup_date, row_hash, task_group_salt
from tripdock.operators.projection import align_to_schema
from tripdock.sources.archive import UploadArchive

# 2**16 registers give a standard error of 0.4% and use at most 64 KB per date.
_HLL_LG_CONFIG_K = 16

_DIGEST_COLUMNS = ["high", "low"]
_SAMPLE_RATE_DENOMINATOR = 500
_MAX_HOT_KEYS = 1_000
_HOT_KEY_MIN_ROWS = 10_000
ROWS_PER_COMPARISON = 1_000_000


def _count_row_occurrences(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias(count_column))


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each row that occurs more than once in ``df``, with its count in ``copies``."""
    return _count_row_occurrences(df, "copies").filter(F.col("copies") > 1)


def compare_row_counts(landed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each distinct row of either input with its ``landed_copies`` and ``stored_copies``.

    Nearly all trips are unique, so map-side aggregation would hold a task's entire input in
    memory. Rows are repartitioned first, to about :data:`ROWS_PER_COMPARISON` per task. Only hot
    keys, which would skew a partition, are aggregated map-side. Both paths give exact counts.
    """
    combined_df = align_to_schema(landed_df, stored_df.schema).withColumn(
        "is_stored", F.lit(False)
    )
    combined_df = combined_df.union(stored_df.withColumn("is_stored", F.lit(True)))
    columns = list(map(quoted, stored_df.columns))

    def count_by_source(df: DataFrame) -> DataFrame:
        return df.groupBy(columns).agg(
            F.count_if(~F.col("is_stored")).alias("landed_copies"),
            F.count_if("is_stored").alias("stored_copies"),
        )

    num_partitions = compute_task_count(
        combined_df.sparkSession,
        combined_df.count(),
        least=10_000,
        most=ROWS_PER_COMPARISON,
    )
    if not (hot_hashes := _find_hot_hashes(combined_df.select(columns))):
        return count_by_source(combined_df.repartition(num_partitions, *columns))
    is_hot_key = row_hash(stored_df.columns).isin(hot_hashes)
    non_skewed_df = combined_df.filter(~is_hot_key).repartition(
        num_partitions, *columns
    )
    return count_by_source(non_skewed_df).union(
        count_by_source(combined_df.filter(is_hot_key))
    )


def _find_hot_hashes(df: DataFrame) -> list[int]:
    sample_df = df.sample(1 / _SAMPLE_RATE_DENOMINATOR, seed=0)
    counts_df = sample_df.groupBy(row_hash(df.columns).alias("hash")).count()
    hot_keys_df = counts_df.filter(
        F.col("count") * _SAMPLE_RATE_DENOMINATOR >= _HOT_KEY_MIN_ROWS
    )
    return [
        row.hash for row in hot_keys_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]


def estimate_distinct_trips_per_date(df: DataFrame) -> DataFrame:
    """Return exact ``stored_rows`` and approximate ``distinct_trips`` per ``pickup_date``.

    A date with twice as many rows as distinct trips was loaded twice. Only one HLL sketch per
    date and task is shuffled, whereas an exact distinct count would shuffle the whole table.
    """
    sketches_df = (
        df.select(pickup_date(), task_group_salt(), row_hash(df.columns).alias("trip"))
        .groupBy("pickup_date", "task_group")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("trip", _HLL_LG_CONFIG_K).alias("trips"),
        )
    )
    row_count = F.sum("rows")
    distinct_estimate = F.hll_sketch_estimate(F.hll_union_agg("trips"))
    return sketches_df.groupBy("pickup_date").agg(
        row_count.alias("stored_rows"),
        F.least(distinct_estimate, row_count).alias("distinct_trips"),
    )


def find_loaded_uploads(archive: UploadArchive, stored_df: DataFrame) -> DataFrame:
    """Report how much of each schema-compatible upload is already in ``stored_df``.

    ``matched_rows`` counts how many of the upload's ``file_rows`` match stored rows one-to-one.
    ``whole_copies`` is the number of complete copies in the table, or null for an empty upload.

    Trips are compared by a 128-bit digest to avoid shuffling full rows. The table's digests are
    shuffled only once.
    """
    digest_exprs = [
        row_hash(stored_df.columns, seed).alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]
    uploaded_df = archive.rows(stored_df.schema).filter(F.col("file_id").isNotNull())
    file_counts_df = _count_row_occurrences(
        uploaded_df.select("file_id", "row_table", *digest_exprs), "in_file"
    )
    stored_count = F.coalesce("in_table", F.lit(0))
    matches_df = (
        _join_stored_counts(
            file_counts_df,
            _count_row_occurrences(stored_df.select(digest_exprs), "in_table"),
        )
        .groupBy("file_id", "row_table")
        .agg(
            F.sum("in_file").alias("file_rows"),
            F.sum(F.least("in_file", stored_count)).alias("matched_rows"),
            F.min(F.call_function("div", stored_count, F.col("in_file"))).alias(
                "whole_copies"
            ),
        )
    )
    return (
        archive.uploads(stored_df.schema)
        .filter(is_loadable())
        .join(matches_df, ["file_id", "row_table"], "left")
        .select("file_id", "file_rows", "matched_rows", "whole_copies")
        .fillna(0, ["file_rows", "matched_rows"])
    )


def _join_stored_counts(
    file_counts_df: DataFrame, stored_counts_df: DataFrame
) -> DataFrame:
    """Left join stored counts on the digest, avoiding skew from trips found in many uploads.

    Hot keys are detected by sampling and get their counts from a broadcast join. Their join keys
    are then salted to spread those rows across partitions.
    """
    # Including the counts in the hash prevents filter pushdown, so their shuffle can be reused.
    sample_df = file_counts_df.filter(
        F.xxhash64(*file_counts_df.columns) % _SAMPLE_RATE_DENOMINATOR == 0
    )
    hot_keys_df = sample_df.groupBy(_DIGEST_COLUMNS).count().filter("count > 1")
    hot_keys_df = (
        hot_keys_df.orderBy(F.desc("count"), *_DIGEST_COLUMNS)
        .limit(_MAX_HOT_KEYS)
        .select(_DIGEST_COLUMNS)
    )
    hot_key_counts = stored_counts_df.join(F.broadcast(hot_keys_df), _DIGEST_COLUMNS)
    hot_key_counts = hot_key_counts.union(
        hot_keys_df.withColumn("in_table", F.lit(0))
    ).groupBy(_DIGEST_COLUMNS)
    joined_df = file_counts_df.join(
        F.broadcast(hot_key_counts.agg(F.max("in_table").alias("known"))),
        _DIGEST_COLUMNS,
        "left",
    )
    salted_key = F.when(F.col("known").isNull(), F.col("high")).otherwise(
        F.xxhash64("file_id")
    )
    joined_df = joined_df.withColumn("high", salted_key).join(
        stored_counts_df, _DIGEST_COLUMNS, "left"
    )
    return joined_df.withColumn("in_table", F.coalesce("known", "in_table"))
