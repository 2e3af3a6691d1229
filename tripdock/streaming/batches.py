"""Run a stream as a series of micro-batch loads, each committed exactly once.

Spark's streaming file sink is unsuitable here: it tracks a table's files in its own metadata
log, so readers would not see files appended by batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripdock.cluster import releasing_pins, session_defaults
from tripdock.sinks.target import Target

# State is unbounded without a watermark, so keep it on disk rather than in executor memory.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose ``load_id`` is stable across replays after a crash."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def load_id(self) -> str:
        return f"{self.stream_id}/{self.number}"


def start_load_stream(
    stream: DataFrame,
    load_batch: Callable[[MicroBatch], None],
    target: Target,
    checkpoint: str,
    *,
    watch_every: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Call ``load_batch`` on each micro-batch not yet committed to ``target``.

    Progress is tracked in ``checkpoint``. The query stops after processing the available data,
    unless ``watch_every`` sets a trigger interval such as ``"30 seconds"``. A ``stateful`` stream
    runs in update mode, so each batch contains only the groups that changed.
    """
    spark = stream.sparkSession
    ledger = target.ledger(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint produces new load IDs.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError(
                "streams need PySpark's pinned threads (PYSPARK_PIN_THREAD=true)"
            )
        batch = MicroBatch(batch_df, query_id, batch_id)
        if not ledger.confirm_load(batch.load_id):
            with releasing_pins(spark):
                load_batch(batch)
        elif stateful:
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        # Batches run in a cloned session, so refresh the original session's cached file listing.
        target.refresh(spark)

    trigger = {"processingTime": watch_every} if watch_every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    with session_defaults(spark, _STATE_STORE_CONFIG if stateful else {}):
        return (
            writer.outputMode("update" if stateful else "append")
            .trigger(**trigger)
            .start()
        )
