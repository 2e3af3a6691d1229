"""Detect dates for which a fleet's daily file is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripdock.functions.names import DAILY_TRIPS, DailyNaming, parent_folder


def find_daily_gaps(
    listing_df: DataFrame, *, naming: DailyNaming = DAILY_TRIPS
) -> DataFrame:
    """Return one row per feed and missing date range, based on upload ``bucket`` and ``name``.

    A feed is a folder that has received a daily file. A file is expected for every date from the
    feed's first date to the latest date across all feeds, so stalled feeds are also reported.
    """
    # Deduplicating to one row per feed and date bounds the size of each window partition.
    feed_dates_df = (
        listing_df.select(
            "bucket",
            parent_folder("name").alias("folder"),
            naming.date_of("name").alias("day"),
        )
        .filter(F.col("day").isNotNull())
        .distinct()
    )
    latest_date = feed_dates_df.agg(F.max("day")).scalar()
    next_file_date = F.lead("day").over(
        Window.partitionBy("bucket", "folder").orderBy("day")
    )
    return (
        feed_dates_df.select(
            "bucket",
            "folder",
            F.date_add("day", 1).alias("first_missing"),
            F.coalesce(F.date_sub(next_file_date, 1), latest_date).alias(
                "last_missing"
            ),
        )
        .withColumn("missing_days", F.date_diff("last_missing", "first_missing") + 1)
        .filter(F.col("missing_days") > 0)
    )
