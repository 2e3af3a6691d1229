"""Validate the files listed in a DataFrame and read them in bounded chunks.

The file list stays distributed. Spark's native scan needs its paths on the driver, so they are
collected one chunk at a time, and the scan then also fetches each file's status. That overhead is
worthwhile for a few files, or for large files that Spark can split. In a large load, small files
are read directly by the tasks that hold their paths, and the driver only collects aggregates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdock.cluster import pin, checkpoint_with_metrics, checkpoint_partitioned_by
from tripdock.errors import (
    CHANGING,
    FITS,
    MISSING_COLUMNS,
    NEEDS_WIDENING,
    ERRORS_BY_STATUS,
    TYPE_MISMATCH,
    LoadRefused,
    TypeMismatch,
    UnreadableInput,
)
from tripdock.functions.status import appended_rows, is_loadable
from tripdock.functions.values import total
from tripdock.sources.footers import FINDINGS_SCHEMA, inspect_files
from tripdock.sources.scans import Bundle, Chunk

READS_PER_CHUNK = 20_000
# Small files are bundled when a load exceeds this many reads.
FEW_READS = 1_000
# Spark's native scan would not split a file of this size either.
SMALL_FILE_BYTES = 4 << 20
# A file with many runs is read up to twice this many times across tasks, and its rows replicated.
_MAX_READS_PER_FILE = 64
_MAX_FILE_CHANGES = 1


@dataclass(frozen=True)
class CheckedFiles:
    """Files whose footers were validated against ``schema``, with aggregate metrics.

    ``files`` contains ``uri``, ``runs`` (how many times to load the file) and the findings. If it
    has a ``whole`` column, files with the same value are loaded as an all-or-nothing group.
    """

    files: DataFrame
    schema: StructType
    chunks: int
    reads: int
    rows: int
    first_refused: Row | None
    first_inexact: Row | None

    @classmethod
    def check(
        cls, files_df: DataFrame, schema: StructType, count: int | None = None
    ) -> CheckedFiles:
        """Validate each ``uri`` in ``files_df``. ``runs`` defaults to 1 if the column is absent."""
        runs = F.col("runs") if "runs" in files_df.columns else F.lit(1)
        key_columns = ["uri", "whole"] if "whole" in files_df.columns else ["uri"]
        files_df = files_df.select(
            *key_columns, runs.cast("bigint").alias("runs"), F.lit(0).alias("changes")
        )
        return cls._of_findings(
            inspect_files(files_df, schema, count=count), schema, None
        )

    @classmethod
    def _of_findings(
        cls, findings_df: DataFrame, schema: StructType, num_chunks: int | None
    ) -> CheckedFiles:
        finding = F.struct("uri", "status", "detail")
        files_df, metrics = checkpoint_with_metrics(
            (
                _propagate_rejections(pin(findings_df))
                if "whole" in findings_df.columns
                else findings_df
            ),
            reads=total(
                F.when(_has_rows(), F.least("runs", F.lit(2 * _MAX_READS_PER_FILE)))
            ),
            rows=total(appended_rows()),
            first_refused=F.min(F.when(~is_loadable(), finding)),
            first_inexact=F.min(F.when(F.col("status") != FITS, finding)),
        )
        required_chunks = math.ceil(metrics["reads"] / READS_PER_CHUNK)
        return cls(files_df, schema, num_chunks or required_chunks, **metrics)

    def require_all(self, *, exact: bool = False) -> None:
        """Raise if any file is not loadable or, with ``exact``, requires type widening."""
        if finding := self.first_refused or (exact and self.first_inexact):
            raise error_for_finding(finding)

    def chunks_to_read(
        self, chunk_ids: Collection[int] | None = None
    ) -> Iterator[Chunk]:
        """Yield all chunks, or only ``chunk_ids``. Each file's rows appear ``runs`` times."""
        if not self.chunks:
            return
        reads_df = (
            self._reads()
            if chunk_ids is None
            else self._reads().filter(self._is_in(chunk_ids))
        )
        if self.reads > FEW_READS:
            yield from self._bundled_chunks(reads_df)
            return
        reads_by_chunk = defaultdict(list)
        for read in reads_df.collect():
            reads_by_chunk[read.chunk].append(read)
        for chunk_id in sorted(reads_by_chunk):
            yield Chunk(
                self.files.sparkSession, chunk_id, reads_by_chunk[chunk_id], self.schema
            )

    def _bundled_chunks(self, reads_df: DataFrame) -> Iterator[Chunk]:
        # Only Spark's native scan rebases dates and timestamps written with the legacy calendar.
        needs_spark = F.coalesce(
            F.col("layout").rlike('"(date|timestamp)"'), F.lit(False)
        )
        reads_df = reads_df.withColumn(
            "bundled", (_file_size() <= SMALL_FILE_BYTES) & ~needs_spark
        )
        if self.chunks > 1:
            reads_df = checkpoint_partitioned_by(reads_df, "chunk")
        totals = reads_df.groupBy("chunk", "bundled", "copies")
        totals = totals.agg(F.count("*"), F.sum(_file_size()), F.sum("file_rows"))
        bundles = defaultdict(list)
        unbundled_chunk_ids = set()
        for chunk_id, is_bundled, copies, *metrics in totals.collect():
            if is_bundled:
                files_df = reads_df.filter(
                    f"chunk = {chunk_id} AND bundled AND copies = {copies}"
                )
                bundles[chunk_id].append(
                    Bundle(files_df.select("uri", "version"), copies, *metrics)
                )
            else:
                unbundled_chunk_ids.add(chunk_id)
        for chunk_id in sorted(unbundled_chunk_ids | bundles.keys()):
            unbundled_df = reads_df.filter(f"chunk = {chunk_id} AND NOT bundled")
            unbundled_reads = (
                unbundled_df.collect() if chunk_id in unbundled_chunk_ids else []
            )
            yield Chunk(
                self.files.sparkSession,
                chunk_id,
                unbundled_reads,
                self.schema,
                bundles[chunk_id],
            )

    def check_again(self, chunk_ids: Collection[int]) -> CheckedFiles:
        """Revalidate the files in ``chunk_ids``, decoding their rows to diagnose a failed read.

        Files that change repeatedly are rejected.
        """
        needs_recheck = _has_rows() & self._is_in(chunk_ids)
        candidates_df = self.files.filter(needs_recheck)
        count, size = candidates_df.agg(F.count("*"), total(_file_size())).first()
        recheck_df = candidates_df.withColumnRenamed("version", "before").drop(
            *FINDINGS_SCHEMA.names
        )
        recheck_df = inspect_files(
            recheck_df, self.schema, decode=True, count=count, size=size
        )
        changes = F.col("changes") + (
            ~F.col("version").eqNullSafe(F.col("before"))
        ).cast("int")
        status = F.when(is_loadable() & (changes > _MAX_FILE_CHANGES), CHANGING)
        recheck_df = recheck_df.withColumns(
            {"changes": changes, "status": status.otherwise(F.col("status"))}
        )
        findings_df = self.files.filter(~needs_recheck).unionByName(
            recheck_df.drop("before")
        )
        return self._of_findings(findings_df, self.schema, self.chunks)

    def bypassing_spark(self, chunk_ids: Collection[int]) -> CheckedFiles:
        """Return a copy with the files in ``chunk_ids`` marked to be read with Arrow."""
        layout = F.when(~self._is_in(chunk_ids), F.col("layout"))
        return replace(self, files=self.files.withColumn("layout", layout))

    def chunks_changed_since(self, previous: CheckedFiles) -> set[int]:
        stale_chunks_df = (
            previous._reads().exceptAll(self._reads()).select("chunk").distinct()
        )
        return {row.chunk for row in stale_chunks_df.collect()}

    def _reads(self) -> DataFrame:
        """Return one row per file read, with its replication factor (``copies``) and chunk ID.

        Factors are powers of two, so a chunk needs few scans regardless of how ``runs`` varies.
        """
        runs = F.col("runs")
        exponent = F.greatest(
            F.length(F.bin(runs)) - _MAX_READS_PER_FILE.bit_length(), F.lit(0)
        )
        max_copies = F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent)
        powers = F.transform(
            F.sequence(F.lit(0), exponent), lambda bit: F.pow(2, bit).cast("bigint")
        )
        copies = F.concat(
            F.array_repeat(
                max_copies, F.call_function("div", runs, max_copies).cast("int")
            ),
            F.filter(powers, lambda mask: (runs % max_copies).bitwiseAND(mask) > 0),
        )
        reads_df = self.files.filter(_has_rows()).select(
            "uri", "version", "layout", "file_rows", F.explode(copies).alias("copies")
        )
        return reads_df.withColumn("chunk", self._chunk())

    def _chunk(self) -> Column:
        return F.pmod(F.xxhash64("uri"), F.lit(self.chunks))

    def _is_in(self, chunk_ids: Collection[int]) -> Column:
        return self._chunk().isin(list(chunk_ids))


def error_for_finding(finding: Row) -> LoadRefused:
    """Build the exception for a file's ``uri``, ``status`` and ``detail``."""
    if finding.status in (MISSING_COLUMNS, TYPE_MISMATCH, NEEDS_WIDENING):
        return ERRORS_BY_STATUS.get(finding.status, TypeMismatch)(
            finding.uri, finding.detail.split(",")
        )
    return ERRORS_BY_STATUS.get(finding.status, UnreadableInput)(
        finding.uri, reason=finding.detail
    )


def _has_rows() -> Column:
    return is_loadable() & (F.col("file_rows") > 0) & (F.col("runs") > 0)


def _file_size() -> Column:
    """Extract the file size in bytes from the prefix of ``version``."""
    return F.substring_index("version", "@", 1).cast("bigint")


def _propagate_rejections(findings_df: DataFrame) -> DataFrame:
    """Apply the status of the first rejected file in each ``whole`` group to its valid files."""
    rejections = findings_df.filter(~is_loadable()).groupBy("whole")
    rejections = rejections.agg(
        F.min(F.struct("uri", "status", "detail")).alias("culprit")
    )
    inherits_rejection = is_loadable() & F.col("culprit").isNotNull()
    status_columns = {
        name: F.when(inherits_rejection, F.col(f"culprit.{name}")).otherwise(
            F.col(name)
        )
        for name in ("status", "detail")
    }
    # Force a sort-merge join: Spark cannot estimate either side's size, so a broadcast is unsafe.
    findings_df = findings_df.join(rejections.hint("merge"), "whole", "left")
    return findings_df.withColumns(status_columns).drop("culprit")
