"""Synthetic text generators and shared reference implementations for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdock.llm.texts import TextBatch

_SYLLABLES = "ka lo mi ne su va po ri du fe ba gé zu ñi".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "\0",
    "é日本語😀",
    "a" * 5000,
    "word " * 30_000,
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def make_docs_df(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    return rows_of(spark, enumerate(texts), partitions)


def rows_of(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in ("id", "version", "salt", *names)}
    )


def make_text_batch(strings: Iterable[str | None]) -> TextBatch:
    return TextBatch.of(pa.array(strings, pa.string()))


def read_sample_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def compute_expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
