"""List files recursively on the executors and return the listing as a DataFrame."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdock.cluster import checkpoint_with_metrics, compute_task_count
from tripdock.errors import InputNotFound
from tripdock.sources.objects import ObjectStores
from tripdock.storage import Storage

PathFilter = Callable[[str, bool], bool]
PathLabeler = Callable[[str, int | None], str | None]

# Cost is measured in listed entries; one folder listing request takes as long as 100 entries.
_FOLDER_LISTING_COST = 100
LISTING_BUDGET_PER_TASK = 50_000
# Assumed folder size, used to estimate how many folders a task can list within its budget.
_EXPECTED_ENTRIES_PER_FOLDER = 10
_ENTRIES_PER_BATCH = 10_000


def list_files(
    spark: SparkSession,
    root: str,
    path_filter: PathFilter | None = None,
    *,
    effort: int = LISTING_BUDGET_PER_TASK,
) -> DataFrame:
    """Return the ``uri`` and relative ``path`` of all files under ``root``, including hidden ones.

    ``path_filter(path, is_folder)`` can return False to exclude files and entire folders.
    """

    def label(path: str, size: int | None) -> str | None:
        return "" if path_filter is None or path_filter(path, size is None) else None

    return label_files(spark, root, label, effort=effort).drop("label")


def label_files(
    spark: SparkSession,
    root: str,
    label: PathLabeler,
    *,
    effort: int = LISTING_BUDGET_PER_TASK,
) -> DataFrame:
    """Return ``uri``, ``path`` and ``label`` for files where ``label(path, size)`` is not None.

    Folders have a size of None and are pruned if their label is None. Filtering happens inside
    each task. A task traverses its folders until its ``effort`` budget is exhausted, then returns
    the rest to be redistributed in the next pass. A small tree therefore takes a single pass, and
    a skewed bucket containing most of the folders is spread across tasks.
    """
    storage = Storage(spark, root)
    if not storage.is_folder(root):
        raise InputNotFound(root, reason="there is no such folder")
    root = storage.qualify(root) + "/"
    walk = partial(_walk_in_batches, root, label, effort)
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    is_folder = F.col("label").isNull()
    pass_results = []
    folders_per_task = max(
        100, effort // (_FOLDER_LISTING_COST + _EXPECTED_ENTRIES_PER_FOLDER)
    )
    while True:
        entries_df, metrics = checkpoint_with_metrics(
            folders_df.mapInArrow(walk, "path string, label string"),
            folders=F.count_if(is_folder),
        )
        pass_results.append(entries_df.filter(~is_folder))
        if not metrics["folders"]:
            files_df = reduce(DataFrame.union, pass_results)
            return files_df.select(F.concat(F.lit(root), "path").alias("uri"), "*")
        num_tasks = compute_task_count(
            spark, metrics["folders"], least=1, most=folders_per_task
        )
        folders_df = entries_df.filter(is_folder).select("path").repartition(num_tasks)


def _walk_in_batches(
    root: str, label: PathLabeler, effort: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending_folders = deque(
        path for batch in batches for path in batch["path"].to_pylist()
    )
    entries = _walk(root, label, effort, pending_folders)
    while batch_entries := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(c, pa.string()) for c in zip(*batch_entries)], ["path", "label"]
        )


def _walk(
    root: str, label: PathLabeler, effort: int, pending_folders: deque[str]
) -> Iterator[tuple[str, str | None]]:
    """Yield ``(path, label)`` per file and ``(path, None)`` per folder deferred to the next pass."""
    stores = ObjectStores()
    while pending_folders and effort > 0:
        folder = pending_folders.popleft()
        effort -= _FOLDER_LISTING_COST
        for name, size in stores.entries(root + folder):
            effort -= 1
            if (entry_label := label(folder + name, size)) is None:
                continue
            if size is not None:
                yield folder + name, entry_label
            elif effort > 0:
                pending_folders.append(f"{folder}{name}/")
            else:
                yield f"{folder}{name}/", None
    yield from ((folder, None) for folder in pending_folders)
