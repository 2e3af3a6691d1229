"""Helpers for object URIs, path components and daily file names."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def object_uri(scheme: str) -> Column:
    """Build an unescaped ``scheme://bucket/name`` URI from the ``bucket`` and ``name`` columns."""
    return F.concat(F.lit(f"{scheme}://"), "bucket", F.lit("/"), "name")


def base_name(path_col: str) -> Column:
    """Return the part of ``path_col`` after the last slash."""
    return F.substring_index(path_col, "/", -1)


def parent_folder(path_col: str) -> Column:
    """Return ``path_col`` up to and including its last slash, or an empty string if it has none."""
    return F.left(path_col, F.length(path_col) - F.length(base_name(path_col)))


@dataclass(frozen=True)
class DailyNaming:
    """Naming convention for a fleet's daily files: prefix, ``YYYY-MM-DD``, suffix."""

    prefix: str
    suffix: str

    def file_name(self, day: date) -> str:
        return f"{self.prefix}{day.year:04}-{day.month:02}-{day.day:02}{self.suffix}"

    def date_of(self, path_col: str) -> Column:
        """Parse the date from the daily file name in ``path_col``; null if it does not match."""
        date_pattern = "((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"
        pattern = rf"\A{re.escape(self.prefix)}{date_pattern}{re.escape(self.suffix)}\z"
        return F.regexp_extract(base_name(path_col), pattern, 1).try_cast("date")


# Naming convention for the daily trip files that fleets upload.
DAILY_TRIPS = DailyNaming(prefix="yellow_tripdata_", suffix=".parquet")
