"""Reference SQL fragments (DuckDB dialect) defining the expected results of built-in queries."""

from tripdock.functions.schema import TRIP_COLUMNS

TRIP_COLUMNS_SQL = ", ".join(TRIP_COLUMNS)

WIDENED_TRIP_COLUMNS_SQL = """
    VendorID::BIGINT AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    passenger_count::DOUBLE AS passenger_count, trip_distance, tip_amount
"""

# Prepend to a SELECT to define the upload archive CTEs that most queries need.
ARCHIVE_CTE_SQL = f"""
WITH loadable_rows AS (
    SELECT 'trips_v1' AS row_table, file_id, {WIDENED_TRIP_COLUMNS_SQL} FROM trips_v1
    UNION ALL SELECT 'trips_v2', file_id, {WIDENED_TRIP_COLUMNS_SQL} FROM trips_v2
), upload_sizes AS (
    SELECT row_table, file_id, count(*) AS file_rows
    FROM (
        SELECT row_table, file_id FROM loadable_rows
        UNION ALL SELECT 'trips_lowercase', file_id FROM trips_lowercase
        UNION ALL SELECT 'trips_no_tip', file_id FROM trips_no_tip
    )
    GROUP BY ALL
), uploads AS (
    SELECT file_id, bucket, name, created_at, row_table, coalesce(file_rows, 0) AS file_rows,
           CASE WHEN row_table IN ('trips_v1', 'trips_v2') THEN 'loaded'
                WHEN row_table IN ('trips_lowercase', 'trips_no_tip') THEN 'missing_columns'
                ELSE 'unreadable' END AS outcome
    FROM landing_files LEFT JOIN upload_sizes USING (row_table, file_id)
), latest_uploads AS (
    SELECT * FROM uploads
    QUALIFY row_number() OVER (PARTITION BY bucket, name ORDER BY created_at DESC, file_id DESC) = 1
), runs AS (
    SELECT event_id, delivered_at, bucket, name, (
        SELECT u.file_id FROM landing_files u
        WHERE u.bucket = e.bucket AND u.name = e.name AND u.created_at <= e.delivered_at
        ORDER BY u.created_at DESC, u.file_id DESC LIMIT 1
    ) AS file_id
    FROM arrival_events e
)
"""
