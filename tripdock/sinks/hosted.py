"""A load target for hosted warehouse tables, using the BigQuery connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripdock.sinks.ledger import LoadLedger
from tripdock.sinks.target import AppendableTable


@dataclass(frozen=True)
class HostedTable:
    """The warehouse table ``project.dataset.table``.

    Executors write the rows to ``staging_bucket``, and the warehouse takes them over from there
    in one load job, the first of which creates the table. ``format`` names the connector, which
    has to be on the cluster's class path; ``options`` go to it.

    Receipts and logs lie in the staging bucket too, or in ``ledger_folder`` if that bucket is
    emptied regularly. A receipt follows the warehouse's load job, so a crash between the two
    makes a retry store that load twice.
    """

    project: str
    dataset: str
    table: str
    staging_bucket: str
    options: Mapping[str, str] = field(default_factory=dict)
    ledger_folder: str | None = None
    format: str = "bigquery"

    @property
    def name(self) -> str:
        return f"{self.project}.{self.dataset}.{self.table}"

    @property
    def writer_options(self) -> dict[str, str]:
        """The write options, keyed by the connector's option names."""
        return {
            "table": self.name,
            "temporaryGcsBucket": self.staging_bucket,
            "createDisposition": "CREATE_IF_NEEDED",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(format=self.format, table=self.name, **self.options)

    def refresh(self, spark: SparkSession) -> None:
        """Do nothing, since every read queries the warehouse directly."""

    def stored_schema(self, spark: SparkSession) -> StructType | None:
        """Return the table's schema, or the ledger's schema (if any) when the table is missing.

        Connectors report "no such table" differently, so before the first load, read errors are
        treated as a missing table. If it does exist, the warehouse validates the rows on write.
        """
        try:
            return self.read(spark).schema
        except (PySparkException, Py4JJavaError) as error:
            if "DATA_SOURCE_NOT_FOUND" in str(error) or self.ledger(spark).has_loads():
                raise
            return self.ledger(spark).schema()

    def ledger(self, spark: SparkSession) -> LoadLedger:
        return LoadLedger(
            spark, self.ledger_folder or f"gs://{self.staging_bucket}/{self.name}"
        )

    def open(self, spark: SparkSession, schema: StructType) -> AppendableTable:
        ledger = self.ledger(spark)
        table_schema = self.stored_schema(spark) or ledger.agree_on_schema(
            schema.toNullable()
        )
        return AppendableTable(table_schema, ledger, self._append)

    def _append(self, df: DataFrame) -> None:
        df.write.save(format=self.format, mode="append", **self.writer_options)
