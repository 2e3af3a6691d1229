import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    make_docs_df,
    rows_of,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tripdock.llm import PieceTokenizer


def generate_sentences(seed, count):
    lines = (
        " of the ".join(words(100 * seed + line, 8)).capitalize() + "."
        for line in range(count)
    )
    return "\n".join(lines)


def test_each_stage_processes_previous_stage_output(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    shared_passage = generate_sentences(1, 4)
    benchmark_item = read_sample_rows(data_dir, "benchmark")[0]["text"]
    rows = [
        (1, f"{generate_sentences(2, 10)}\n{shared_passage}"),
        (1, f"{generate_sentences(2, 10)}\n{shared_passage}"),
        (2, f"{generate_sentences(2, 10)}\n{shared_passage} And so on."),
        (3, f"{shared_passage}\n{generate_sentences(3, 10)}"),
        (4, f"{generate_sentences(4, 10)} {benchmark_item}"),
        (5, shared_passage),
        # Synthetic text that is intentionally low quality.
        (6, "BUY!! NOW!! " * 50),
        (7, None),
        (8, ""),
        (None, generate_sentences(5, 2000)),
    ]
    docs = rows_of(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs = with_conflicting_columns(docs, "removed", "score", "kept", "pieces")
    input_dtypes, ids_per_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert docs.filter("n_chars != length(text) OR removed != 'mine'").isEmpty()
        stage(spark, docs, str(data_dir)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_per_stage.append(
            [doc_id for [doc_id] in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_per_stage == [
        [None, *ids]
        for ids in ([1, 1, 2, 3, 4, 5], [1, 3, 4, 5], [1, 3, 4], [1, 3], [1, 3])
    ]
    decoded_df = docs.filter("doc_id = 3").select(PieceTokenizer().decode("token_ids"))
    assert collect_sorted_rows(decoded_df) == [(generate_sentences(3, 10),)]


def test_pipeline_keeps_most_high_quality_and_drops_all_low_quality_docs(
    spark, data_root
):
    data_dir = data_root / "sf0.001"
    output_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, str(data_dir))
        .filter("lossless")
        .collect()
    }
    high_quality_ids, low_quality_ids = (
        {r["doc_id"] for r in read_sample_rows(data_dir, "labels") if r["quality"] == q}
        for q in (1, 0)
    )
    assert not output_ids & low_quality_ids
    assert len(output_ids & high_quality_ids) > 0.8 * len(high_quality_ids)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_pipeline_handles_empty_texts_and_labels(spark, data_root, tmp_path, texts):
    shutil.copy(data_root / "sf0.001/benchmark.parquet", tmp_path)
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(result, "doc_id", "n_tokens") == [
        (n, 0) for n in range(len(texts))
    ]
