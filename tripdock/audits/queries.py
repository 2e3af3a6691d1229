"""Predefined audit queries over a data directory that stores each table as ``<name>.parquet``.

Queries are paired with reference SQL for the expected result, or for exact values if approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripdock.audits.copies import (
    estimate_distinct_trips_per_date,
    find_loaded_uploads,
    find_duplicate_rows,
)
from tripdock.audits.gaps import find_daily_gaps
from tripdock.audits.profile import profile_columns
from tripdock.audits.runs import reconcile_uploads, get_run_outcomes
from tripdock.functions.schema import TRIP_COLUMNS
from tripdock.functions.sql import TRIP_COLUMNS_SQL, ARCHIVE_CTE_SQL
from tripdock.sources.archive import (
    LISTING_TABLE,
    UploadArchive,
    read_table,
    read_tables,
)

RUN_OUTCOMES_SQL = f"""{ARCHIVE_CTE_SQL}
SELECT event_id, delivered_at, 'gs://' || runs.bucket || '/' || runs.name AS uri,
       file_id AS read_file_id, coalesce(outcome, 'not_found') AS status,
       CASE WHEN outcome = 'loaded' THEN file_rows ELSE 0 END AS appended_rows
FROM runs LEFT JOIN uploads USING (file_id)
"""


def load_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input file, status and appended row count for each delivered event's run."""
    events_df = read_table(spark, data_dir, "arrival_events")
    return get_run_outcomes(events_df, UploadArchive.open(spark, data_dir))


RECONCILED_UPLOADS_SQL = f"""{ARCHIVE_CTE_SQL}
SELECT file_id, file_rows, times AS runs,
       CASE WHEN outcome <> 'loaded' THEN 'unfit'
            WHEN times = 0 THEN 'never_loaded'
            WHEN times = 1 THEN 'loaded_once'
            ELSE 'loaded_repeatedly' END AS status,
       CASE WHEN outcome = 'loaded' THEN file_rows * times ELSE 0 END AS appended_rows
FROM (SELECT *, (SELECT count(*) FROM runs WHERE runs.file_id = u.file_id) AS times FROM uploads u)
"""


def reconcile_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each upload's row count with the rows appended from it across all runs."""
    events_df = read_table(spark, data_dir, "arrival_events")
    return reconcile_uploads(events_df, UploadArchive.open(spark, data_dir))


_TRIP_JOIN_CONDITION = " AND ".join(
    f"f.{name} IS NOT DISTINCT FROM t.{name}" for name in TRIP_COLUMNS
)

LOADED_UPLOADS_SQL = f"""{ARCHIVE_CTE_SQL}
SELECT file_id, coalesce(sum(in_file), 0)::BIGINT AS file_rows,
       sum(least(coalesce(in_file, 0), coalesce(in_table, 0)))::BIGINT AS matched_rows,
       min(coalesce(in_table, 0) // in_file) AS whole_copies
FROM uploads
LEFT JOIN (
    SELECT row_table, file_id, {TRIP_COLUMNS_SQL}, count(*) AS in_file FROM loadable_rows GROUP BY ALL
) f USING (row_table, file_id)
LEFT JOIN (
    SELECT {TRIP_COLUMNS_SQL}, count(*) AS in_table FROM warehouse_trips GROUP BY ALL
) t ON {_TRIP_JOIN_CONDITION}
WHERE outcome = 'loaded'
GROUP BY file_id
"""


def find_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each upload is already in the analytics table, matching on content only."""
    stored_df = read_table(spark, data_dir, "warehouse_trips")
    return find_loaded_uploads(UploadArchive.open(spark, data_dir), stored_df)


DAILY_GAPS_SQL = r"""
WITH named AS (
    SELECT bucket, regexp_extract(name, '(?s)^.*/') AS folder,
           regexp_extract(name, '(?:^|/)yellow_tripdata_(\d{4}-\d\d-\d\d)\.parquet$', 1) AS digits
    FROM landing_files
), landed AS (
    SELECT DISTINCT bucket, folder, try_cast(digits AS DATE) AS day
    FROM named WHERE day IS NOT NULL AND digits >= '0001'
), expected AS (
    SELECT bucket, folder,
           unnest(generate_series(min(day), (SELECT max(day) FROM landed), INTERVAL 1 DAY))::DATE
           AS day
    FROM landed GROUP BY bucket, folder
), missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY bucket, folder ORDER BY day)::INT AS stretch
    FROM (FROM expected EXCEPT FROM landed)
)
SELECT bucket, folder, min(day) AS first_missing, max(day) AS last_missing,
       count(*)::INT AS missing_days
FROM missing GROUP BY bucket, folder, stretch
"""


def daily_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges for which a fleet's daily file is missing."""
    return find_daily_gaps(read_table(spark, data_dir, LISTING_TABLE))


DUPLICATE_ROWS_SQL = f"""
SELECT {TRIP_COLUMNS_SQL}, count(*) AS copies FROM warehouse_trips GROUP BY ALL HAVING count(*) > 1
"""


def repeated_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate trips in the analytics table."""
    return find_duplicate_rows(read_table(spark, data_dir, "warehouse_trips"))


EXACT_DISTINCT_TRIPS_SQL = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_date, sum(copies)::BIGINT AS stored_rows,
       count(*) AS distinct_trips
FROM (SELECT {TRIP_COLUMNS_SQL}, count(*) AS copies FROM warehouse_trips GROUP BY ALL)
GROUP BY ALL
"""


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows and estimate distinct trips per pickup date to detect duplicate loads."""
    return estimate_distinct_trips_per_date(
        read_table(spark, data_dir, "warehouse_trips")
    )


def loaded_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measure columns of the stored trips and both loadable schema versions."""
    return profile_columns(
        read_tables(spark, data_dir, ["warehouse_trips", "trips_v1", "trips_v2"])
    )
