"""Read storage notifications from newline-delimited JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdock.operators.versions import FILE_KEY
from tripdock.sources.parquet import naming_input_errors
from tripdock.sources.scans import strict_reader
from tripdock.sources.streams import watch_lines


def read_json_events(spark: SparkSession, uri: str) -> DataFrame:
    """Read the text files at ``uri`` and parse them with :func:`parse_events`."""
    with naming_input_errors(uri):
        return parse_events(strict_reader(spark).text(uri, recursiveFileLookup=True))


def watch_json_events(
    spark: SparkSession, folder: str, *, max_files: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame of events parsed from files arriving in ``folder``."""
    return parse_events(watch_lines(spark, folder, max_files=max_files))


def parse_events(lines_df: DataFrame) -> DataFrame:
    """Parse ``bucket`` and ``name`` from each non-blank line in the ``value`` column.

    A valid event is a complete JSON object with both fields as strings. For any other line, both
    columns are null and ``malformed`` contains the raw ``line`` and the ``reason``.
    """
    # Wrap the line in brackets so that trailing text is rejected instead of silently ignored.
    values = F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))).try_cast(
        "array<variant>"
    )
    parsed_df = lines_df.filter(F.col("value").rlike(r"\S")).withColumn(
        "values", values
    )
    payload = F.when(
        F.size("values") == 1, F.get("values", 0).try_cast("map<string, variant>")
    )
    parsed_df = parsed_df.withColumn("payload", payload)

    def get_field(name: str) -> Column:
        return F.try_element_at("payload", F.lit(name))

    reason = F.when(F.col("payload").isNull(), "not a complete JSON object")
    for name in FILE_KEY:
        is_string = F.schema_of_variant(get_field(name)).eqNullSafe("STRING")
        reason = reason.when(~is_string, f"no text member {name}")
    is_valid = F.col("reason").isNull()
    return parsed_df.withColumn("reason", reason).select(
        *(
            F.when(is_valid, get_field(name).cast("string")).alias(name)
            for name in FILE_KEY
        ),
        F.when(~is_valid, F.struct(F.col("value").alias("line"), "reason")).alias(
            "malformed"
        ),
    )
