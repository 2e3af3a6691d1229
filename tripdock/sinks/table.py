"""Load target backed by a Spark catalog table."""

from __future__ import annotations

import posixpath
import re
import threading
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripdock.cluster import new_scratch_path
from tripdock.functions.schema import quoted
from tripdock.sinks.ledger import LoadLedger
from tripdock.sinks.target import AppendableTable
from tripdock.sources.patterns import escape_wildcards, has_wildcards
from tripdock.storage import Storage

_IDENTIFIER_PART_PATTERN = r"(?:`(?:[^`]|``)+`|[^.`]+)"
_MAX_NAMES_SAMPLED = 100

# Inserts into a file-based table share a temporary folder, so serialize them within an application.
_insert_locks: dict[str, threading.Lock] = {}


class _CatalogEntry(NamedTuple):
    """Table metadata from the catalog."""

    schema: StructType
    location: str | None
    is_flat_parquet: bool


@dataclass(frozen=True)
class Table:
    """A catalog table identified by ``[[catalog.]database.]table``.

    New tables are created as external Parquet tables at ``location``, which defaults to a path
    under the database location. Existing data at that location is preserved even if it is not
    registered in this session's catalog, as on an ephemeral cluster. ``options`` are passed to
    the Parquet writer.

    Loads are staged and then moved into place, so they can run concurrently and be retried.
    Spark's ``INSERT INTO`` is used instead if ``staged=False`` or if the existing table is
    partitioned, bucketed or not Parquet. In that case, concurrent writes from multiple
    applications are safe only with a transactional table format.

    The session's cached table metadata is refreshed after each load, which triggers a file
    listing. Jobs that only write, or read via :meth:`read`, can skip it with ``refreshed=False``.
    """

    name: str
    location: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    database_location: str | None = None
    staged: bool = True
    refreshed: bool = True

    def __post_init__(self) -> None:
        if not re.fullmatch(
            rf"{_IDENTIFIER_PART_PATTERN}(\.{_IDENTIFIER_PART_PATTERN}){{0,2}}",
            self.name,
        ):
            raise ValueError(f"expected [[catalog.]database.]table, got {self.name!r}")
        if self.location and has_wildcards(self.location):
            raise ValueError(
                f"Spark would read the location {self.location!r} as a pattern"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, including all rows from every committed load."""
        if not spark.catalog.tableExists(self._identifier):
            if schema := self.stored_schema(spark):
                self._register(spark, schema)
        self.ledger(spark).finish_interrupted_loads()
        spark.catalog.refreshTable(self._identifier)
        return spark.table(self._identifier)

    def refresh(self, spark: SparkSession) -> None:
        if self.refreshed and spark.catalog.tableExists(self._identifier):
            spark.catalog.refreshTable(self._identifier)

    def stored_schema(self, spark: SparkSession) -> StructType | None:
        if entry := self._look_up(spark):
            return entry.schema
        return _infer_schema_at(spark, self._unregistered_location(spark))

    def ledger(self, spark: SparkSession) -> LoadLedger:
        return self._ledger(spark, self._look_up(spark))

    def open(self, spark: SparkSession, schema: StructType) -> AppendableTable:
        entry = self._look_up(spark) or self._register(spark, schema)
        if entry.location:
            _check_not_file_sink_folder(spark, entry.location)
        insert = None if self.staged and entry.is_flat_parquet else self._insert
        return AppendableTable(entry.schema, self._ledger(spark, entry), insert)

    @property
    def _parts(self) -> list[str]:
        parts = re.findall(_IDENTIFIER_PART_PATTERN, self.name)
        return [
            part[1:-1].replace("``", "`") if part[0] == "`" else part for part in parts
        ]

    @property
    def _identifier(self) -> str:
        return ".".join(map(quoted, self._parts))

    def _insert(self, df: DataFrame) -> None:
        # Use SQL because DataFrameWriter.insertInto ignores options for file-based tables.
        options_sql = ", ".join(
            f"{_sql_string_literal(k)} = {_sql_string_literal(str(v))}"
            for k, v in self.options.items()
        )
        table = (
            f"{self._identifier} WITH ({options_sql})"
            if options_sql
            else self._identifier
        )
        table = table.replace("{", "{{").replace("}", "}}")
        with _insert_locks.setdefault(self._parts[-1].lower(), threading.Lock()):
            df.sparkSession.sql(f"INSERT INTO {table} SELECT * FROM {{rows}}", rows=df)

    def _database(self, spark: SparkSession) -> str:
        return ".".join(
            map(quoted, self._parts[:-1] or [spark.catalog.currentDatabase()])
        )

    def _ledger(self, spark: SparkSession, entry: _CatalogEntry | None) -> LoadLedger:
        return LoadLedger(
            spark, (entry and entry.location) or self._unregistered_location(spark)
        )

    def _unregistered_location(self, spark: SparkSession) -> str:
        """Resolve the table location to use when the catalog does not provide one."""
        if self.location:
            return Storage(spark, self.location).qualify(self.location)
        if spark.catalog.databaseExists(self._database(spark)):
            metadata = dict(
                spark.sql(f"DESCRIBE DATABASE {self._database(spark)}").collect()
            )
            database_path = metadata["Location"]
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            database_path = (
                self.database_location or f"{warehouse}/{self._parts[-2].lower()}.db"
            )
        return f"{Storage(spark, database_path).qualify(database_path)}/{self._parts[-1].lower()}"

    def _look_up(self, spark: SparkSession) -> _CatalogEntry | None:
        """Fetch table metadata from the catalog, avoiding the file listing of ``spark.table``."""
        if not spark.catalog.tableExists(self._identifier):
            return None
        describe_rows = spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._identifier}"
        ).collect()
        columns = list(takewhile(lambda row: row.data_type, describe_rows))
        metadata = {
            row.col_name: row.data_type for row in describe_rows[len(columns) :]
        }
        try:
            ddl = ", ".join(
                f"{quoted(column.col_name)} {column.data_type}" for column in columns
            )
            schema = StructType.fromDDL(re.sub(r"\b(var)?char\(\d+\)", "string", ddl))
        except ParseException:
            # DESCRIBE truncates very wide struct types.
            schema = spark.table(self._identifier).schema
        location = metadata.get("Location")
        if self.location and location:
            if Storage(spark, location).qualify(
                location
            ) != self._unregistered_location(spark):
                raise ValueError(
                    f"{self.name} lies at {location}, not at {self.location}"
                )
        is_partitioned_or_bucketed = (
            "# Partition Information" in metadata or "Num Buckets" in metadata
        )
        is_parquet = metadata.get("Provider", "").lower() == "parquet"
        return _CatalogEntry(
            schema, location, is_parquet and not is_partitioned_or_bucketed
        )

    def _register(
        self, spark: SparkSession, proposed_schema: StructType
    ) -> _CatalogEntry:
        location = self._unregistered_location(spark)
        proposed_schema = (
            _infer_schema_at(spark, location) or proposed_schema.toNullable()
        )
        schema = LoadLedger(spark, location).agree_on_schema(proposed_schema)
        database_ddl = f"DATABASE IF NOT EXISTS {self._database(spark)}"
        if self.database_location:
            database_ddl += f" LOCATION {_sql_string_literal(self.database_location)}"
        _create_if_not_exists(spark, database_ddl)
        _create_if_not_exists(
            spark,
            f"TABLE IF NOT EXISTS {self._identifier} ({schema.toDDL()})"
            f" USING parquet LOCATION {_sql_string_literal(location)}",
        )
        return self._look_up(spark)


def scratch_table(spark: SparkSession, name: str, **options: str) -> Table:
    """Return a not-yet-created table for trial loads, in a new database in the shared folder."""
    folder = new_scratch_path(spark, "scratch")
    database = posixpath.basename(folder).replace("-", "_")
    return Table(
        f"spark_catalog.{database}.{name}", f"{folder}/{name}", options, folder
    )


def _infer_schema_at(spark: SparkSession, location: str) -> StructType | None:
    """Return the schema of the existing data at ``location``, or None if there is none."""
    if schema := LoadLedger(spark, location).schema():
        return schema
    names = list(islice(Storage(spark, location).names(location), _MAX_NAMES_SAMPLED))
    if any("=" in name for name in names):
        raise ValueError(
            f"{location} is partitioned: register it in the catalog before loading"
        )
    return (
        spark.read.parquet(escape_wildcards(f"{location}/{names[0]}")).schema
        if names
        else None
    )


def _check_not_file_sink_folder(spark: SparkSession, location: str) -> None:
    if Storage(spark, location).exists(f"{location}/_spark_metadata"):
        raise ValueError(
            f"a streaming file sink owns {location}; appended rows would stay hidden"
        )


def _create_if_not_exists(spark: SparkSession, definition: str) -> None:
    try:
        spark.sql(f"CREATE {definition}")
    except AnalysisException as error:
        # IF NOT EXISTS can still race with a concurrent run creating the same object.
        if error.getCondition() not in (
            "SCHEMA_ALREADY_EXISTS",
            "TABLE_OR_VIEW_ALREADY_EXISTS",
        ):
            raise


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
