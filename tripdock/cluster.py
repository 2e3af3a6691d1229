"""Cluster utilities for shared scratch storage, checkpointing and task parallelism."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from tripdock.storage import Storage

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_checkpoint_dir: ContextVar[str | None] = ContextVar("pin_folder", default=None)

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results, which must survive executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors reach"
            )
        sc.setCheckpointDir(
            configured_dir or "file:" + tempfile.mkdtemp(prefix="tripdock-")
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def create_scratch_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer for a new directory that is only read if the write succeeds.

    This lets tasks commit their own files (committer v2), avoiding file renames on the driver.
    """
    committer = "mapreduce.fileoutputcommitter"
    options = {
        f"{committer}.algorithm.version": 2,
        f"{committer}.marksuccessfuljobs": False,
    }
    return df.write.options(**options)


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that downstream steps and task retries all see the same rows."""
    if scoped_dir := _checkpoint_dir.get():
        create_scratch_writer(df).parquet(path := f"{scoped_dir}/{uuid.uuid4().hex}")
        return df.sparkSession.read.schema(df.schema).parquet(path)
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_partitioned_by(df: DataFrame, column: str) -> DataFrame:
    """Checkpoint like :func:`pin`, partitioning by ``column`` to enable partition pruning."""
    path = (
        f"{_checkpoint_dir.get() or get_shared_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    )
    create_scratch_writer(df.repartition(column)).partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_pins(spark: SparkSession) -> Iterator[None]:
    """Write this thread's checkpoints to a private directory that is deleted on exit."""
    storage = Storage(spark, get_shared_dir(spark))
    scoped_dir = storage.make_private_folder(get_shared_dir(spark), "pins")
    token = _checkpoint_dir.set(scoped_dir)
    try:
        yield
    finally:
        _checkpoint_dir.reset(token)
        storage.discard(scoped_dir)


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return pin(df.observe(observation, *metric_cols)), observation.get


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def compute_task_count(
    spark: SparkSession, total_work: int, *, least: int, most: int
) -> int:
    """Return a task count that fills the cluster, with ``least`` to ``most`` work units per task."""
    parallelism = min(spark.sparkContext.defaultParallelism, total_work // least)
    return max(1, parallelism, math.ceil(total_work / most))


def run_concurrently(
    spark: SparkSession,
    run: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Call ``run`` on each item in a thread pool so that its Spark jobs execute concurrently."""
    with ThreadPoolExecutor(at_once) as pool:
        # Each call needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), item) for item in items
        ]
    return [future.result() for future in futures]
