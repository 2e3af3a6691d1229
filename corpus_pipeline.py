"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the SparkSession, the previous stage's output, and the data directory, from which
it may read ``labels`` and ``benchmark``. Every stage except the last preserves its input columns,
including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdock.cluster import new_scratch_path
from tripdock.llm import (
    decontaminate,
    drop_near_duplicates,
    fit_quality_model,
    labelled_sample,
    remove_repeated_passages,
)
from tripdock.llm.joins import unique_column_name
from tripdock.llm.queries import DECISION_THRESHOLD, read_corpus_table, with_token_ids

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Executors and their Python workers retain the buffers of each stage's largest batch. The
    setting is not restored, because the DataFrame is evaluated lazily after the stage returns.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "8m"))
        return stage(spark, docs, sf_dir)

    return run_stage


@_with_arrow_batch_limit
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    The classifier is trained on the labelled documents in ``sf_dir``. If there are none, the input
    is returned unchanged.
    """
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    sample = labelled_sample(corpus, labels, "quality")
    if not len(sample.texts):
        return docs
    return docs.filter(fit_quality_model(sample).score("text") >= DECISION_THRESHOLD)


@_with_arrow_batch_limit
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


@_with_arrow_batch_limit
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages seen in an earlier document, and drop documents this leaves empty."""
    removed_col = unique_column_name("removed", docs)
    deduped_df = remove_repeated_passages(docs, removed_column=removed_col)
    is_changed = F.size(removed_col) > 0
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
    return deduped_df.filter(~is_changed | (F.col("text") != "")).drop(removed_col)


@_with_arrow_batch_limit
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different values."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@_with_arrow_batch_limit
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that it round-trips. Null text yields null token ids."""
    return with_token_ids(docs)


STAGES = [
    ("quality_filter", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediates to shared storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return final_stage(spark, docs, sf_dir)
