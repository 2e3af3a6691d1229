"""Watch a landing folder and ingest each new file."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripdock.cluster import checkpoint_with_metrics
from tripdock.errors import NOT_FOUND
from tripdock.functions.schema import TRIP_COLUMNS, select_fields
from tripdock.functions.status import is_loaded, is_rejected
from tripdock.operators.projection import align_to_schema, create_empty_df
from tripdock.plans.files import FILE_LOG, append_checked_files, entries_owing_nothing
from tripdock.sinks.target import Target, append_in_parts, create_table_if_needed
from tripdock.sources.files import CheckedFiles, error_for_finding
from tripdock.sources.listing import label_files
from tripdock.sources.streams import watch_uris
from tripdock.storage import Storage, is_hidden
from tripdock.streaming.batches import MicroBatch, start_load_stream

# Marker, checksum and temporary files that Hadoop writers create alongside data files.
MARKER_PATTERNS = ("_SUCCESS", ".*.crc", "_temporary/")


def ingest_arrivals(
    spark: SparkSession,
    landing_folder: str,
    target: Target,
    checkpoint: str,
    schema: StructType,
    *,
    columns: Sequence[str] = TRIP_COLUMNS,
    ignore: Sequence[str] = MARKER_PATTERNS,
    max_files: int | None = None,
    watch_every: str | None = None,
) -> StreamingQuery:
    """Append ``columns`` from each new file under ``landing_folder``, exactly once per path.

    Only names matching ``ignore`` are skipped; ``*`` is a wildcard and a trailing slash denotes
    a folder. ``schema`` is the expected file schema and supplies the types if the target must be
    created. A file with schema drift is still loaded if its types can be widened to the table's.

    An unreadable or incomplete file is logged and fails the query before any file in its batch is
    committed. Replace or remove the file and restart. Overwritten paths are not reloaded; use
    storage events for that.
    """
    expected_schema = select_fields(schema, columns, "the file schema")
    target_schema = create_table_if_needed(spark, target, expected_schema)
    align_to_schema(create_empty_df(spark, expected_schema), target_schema)
    root = Storage(spark, landing_folder).qualify(landing_folder)
    ignore_regex = _build_name_regex(ignore)

    def load_batch(batch: MicroBatch) -> None:
        relative_path = F.substr("uri", F.lit(len(root) + 2))
        discovered_files = batch.rows.filter(~relative_path.rlike(ignore_regex))
        files = discovered_files.union(
            _find_skipped_files(batch, target, root, ignore_regex)
        )
        files, metrics = checkpoint_with_metrics(files, files=F.count("*"))
        if metrics["files"]:
            append_checked_files(
                CheckedFiles.check(files, target_schema, metrics["files"]),
                target,
                load_id=batch.load_id,
                entries_of=entries_owing_nothing,
                approve=partial(_reject_invalid_files, target),
            )

    # Emit a null heartbeat row on every trigger so a batch runs even if Spark finds no files.
    heartbeats = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    arrivals = watch_uris(spark, landing_folder, max_files=max_files)
    arrivals = arrivals.union(heartbeats.select(F.lit(None).cast("string")))
    return start_load_stream(
        arrivals, load_batch, target, checkpoint, watch_every=watch_every
    )


def _build_name_regex(names: Sequence[str]) -> str:
    """Build a regex, valid in both Python and Spark, that matches any of ``names`` in a path."""
    alternatives = [
        "(^|/)"
        + re.escape(name).replace(r"\*", "[^/]*")
        + ("" if name[-1] == "/" else r"(?![\s\S])")
        for name in names
    ]
    return "|".join(alternatives) or "(?!)"


def _find_skipped_files(
    batch: MicroBatch, target: Target, root: str, ignore_regex: str
) -> DataFrame:
    """Find hidden or empty files that Spark's file source skips and this stream has not loaded."""

    def label_path(path: str, size: int | None) -> str | None:
        if size is None:
            return None if re.search(ignore_regex, f"{path}/") else ""
        skipped_by_spark = not size or any(map(is_hidden, path.split("/")))
        return "" if skipped_by_spark and not re.search(ignore_regex, path) else None

    spark = batch.rows.sparkSession
    files = label_files(spark, root, label_path).select("uri")
    if files.isEmpty():
        return files
    is_current_stream = F.col("load_id").startswith(f"{batch.stream_id}/")
    return files.join(
        FILE_LOG.read(spark, target).filter(is_current_stream & is_loaded()),
        "uri",
        "left_anti",
    )


def _reject_invalid_files(target: Target, validated: CheckedFiles) -> None:
    """Log invalid files and raise for the first one. Files that no longer exist are ignored."""
    invalid_files = validated.files.filter(
        is_rejected() & (F.col("status") != NOT_FOUND)
    )
    if validated.first_refused and (
        first_invalid := invalid_files.orderBy("uri").first()
    ):
        logs = {FILE_LOG: entries_owing_nothing(invalid_files)}
        append_in_parts(
            invalid_files.sparkSession,
            target,
            validated.schema,
            lambda load: load.log(logs),
        )
        raise error_for_finding(first_invalid)
