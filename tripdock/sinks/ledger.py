"""A table's ``_loads`` directory, which makes appends idempotent and safe to run concurrently.

Two Spark jobs that append to one Parquet directory share its ``_temporary`` directory and delete
each other's output. Each load therefore writes to its own staging directory, hidden from readers.
It then writes a commit record (receipt) and moves its files into place. That record is the commit
point: an uncommitted load has added nothing, and if a run crashes after committing, the next run
or reader finishes publishing its load.

    _loads/schema/              the schema set by the table's first load
    _loads/staged/<attempt>/    rows and log entries of in-progress loads
    _loads/receipts/<load>/     one commit record per committed load
    _loads/logs/<log>/          Parquet audit logs of what the loads read
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripdock.errors import LoadInterrupted
from tripdock.storage import Storage

_MAX_PARALLEL_MOVES = 32
_FILES_PER_MOVE_WORKER = 16
_LISTING_PAGE_SIZE = 1_000
_MOVE_RETRY_DELAYS = (0.1, 1.0)


@dataclass
class LoadAttempt:
    """The staging directory of one load attempt, and the subdirectories that hold its rows."""

    folder: str
    parts: list[str] = field(default_factory=lambda: ["rows"])

    @property
    def rows(self) -> str:
        return f"{self.folder}/rows"

    @property
    def logs(self) -> str:
        return f"{self.folder}/logs"


class LoadLedger:
    """The commit log of loads into the table stored at ``table_folder``."""

    def __init__(self, spark: SparkSession, table_folder: str):
        self._spark = spark
        self._storage = Storage(spark, table_folder)
        self._table_folder = table_folder
        self._schema = f"{table_folder}/_loads/schema"
        self._staged = f"{table_folder}/_loads/staged"
        self._receipts = f"{table_folder}/_loads/receipts"
        self._logs = f"{table_folder}/_loads/logs"

    def schema(self) -> StructType | None:
        schema_json = self._read_note(self._schema)
        return schema_json and StructType.fromJson(schema_json)

    def agree_on_schema(self, schema: StructType) -> StructType:
        """Store ``schema`` if none exists and return the stored schema.

        The first writer wins, so runs without a shared catalog use the same schema.
        """
        return StructType.fromJson(self._note_once(self._schema, schema.jsonValue()))

    def confirm_load(self, load_id: str) -> bool:
        """Return whether the load is committed; if so, all its rows are in the table on return."""
        row_count = self.rows_of(load_id)
        self.finish_interrupted_loads()
        return row_count is not None

    def rows_of(self, load_id: str) -> int | None:
        """Return the number of rows the load added, or None if it is not committed."""
        commit = self._read_note(f"{self._receipts}/{_hash_load_id(load_id)}")
        return commit and commit["rows"]

    def has_loads(self) -> bool:
        return self._storage.exists(self._receipts)

    def log_folder(self, log_name: str) -> str | None:
        folder = f"{self._logs}/{log_name}"
        return folder if self._storage.exists(folder) else None

    def run_load(self, load_id: str, write: Callable[[LoadAttempt], int]) -> int:
        """Stage a load with ``write``, then commit and publish it.

        Return the number of rows added, or 0 if another attempt committed first.
        """
        key = _hash_load_id(load_id)
        attempt = LoadAttempt(self._storage.make_private_folder(self._staged, key))
        try:
            row_count = write(attempt)
        except BaseException:
            self._storage.discard(attempt.folder)
            raise
        name = posixpath.basename(attempt.folder)
        commit = {
            "load_id": load_id,
            "attempt": name,
            "parts": attempt.parts,
            "rows": row_count,
        }
        is_first = self._note_once(f"{self._receipts}/{key}", commit) == commit
        if is_first:
            try:
                self._publish(attempt)
            except Exception as error:
                raise LoadInterrupted(load_id, row_count) from error
        self._storage.discard(attempt.folder)
        return row_count if is_first else 0

    def finish_interrupted_loads(self) -> None:
        """Publish the remaining staged files of committed loads. Safe if they are still running."""
        for name in self._storage.names(self._staged):
            commit = self._read_note(f"{self._receipts}/{name.partition('.')[0]}")
            if commit and commit["attempt"] == name:
                self._publish(
                    LoadAttempt(f"{self._staged}/{name}", commit.get("parts", ["rows"]))
                )

    def _publish(self, attempt: LoadAttempt) -> None:
        part_dirs = (f"{attempt.folder}/{part}" for part in attempt.parts)
        if sum(
            self._move_files(part_dir, self._table_folder) for part_dir in part_dirs
        ):
            # Refresh cached data so it includes the new rows, as Spark's own appends do.
            self._spark.catalog.refreshByPath(self._table_folder)
        for log_name in self._storage.names(attempt.logs):
            self._move_files(f"{attempt.logs}/{log_name}", f"{self._logs}/{log_name}")

    def _move_files(self, source: str, destination: str) -> int:
        # Spark puts a random job ID in every file name, so names do not collide across loads.
        names = self._storage.names(source)
        moved_count = 0
        self._storage.make_folder(destination)
        while page := list(islice(names, _LISTING_PAGE_SIZE)):
            max_workers = min(
                _MAX_PARALLEL_MOVES, 1 + len(page) // _FILES_PER_MOVE_WORKER
            )
            with ThreadPoolExecutor(max_workers) as pool:
                list(
                    pool.map(
                        lambda n: self._move(f"{source}/{n}", f"{destination}/{n}"),
                        page,
                    )
                )
            moved_count += len(page)
        return moved_count

    def _move(self, source: str, destination: str) -> None:
        for delay in _MOVE_RETRY_DELAYS:
            try:
                return self._storage.move(source, destination)
            except (OSError, Py4JJavaError):
                time.sleep(delay)
        self._storage.move(source, destination)

    def _read_note(self, folder: str) -> dict | None:
        path = f"{folder}/note.json"
        return (
            json.loads(self._storage.read_text(path))
            if self._storage.exists(path)
            else None
        )

    def _note_once(self, folder: str, record: dict) -> dict:
        """Write ``record`` to ``folder`` unless one already exists, and return the stored record."""
        if existing := self._read_note(folder):
            return existing
        self._storage.write_once(
            f"{folder}/note.json", json.dumps(record), drafts=self._staged
        )
        return json.loads(self._storage.read_text(f"{folder}/note.json"))


def _hash_load_id(load_id: str) -> str:
    return hashlib.sha256(load_id.encode()).hexdigest()[:32]
