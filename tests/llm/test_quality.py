from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    make_text_batch,
    with_conflicting_columns,
    words,
)
from tripdock.llm import fit_quality_model
from tripdock.llm.quality import forward_backward
from tripdock.llm.queries import quality_scores
from tripdock.llm.training import TrainingSample


def good_line(seed):
    return generate_text(seed, 10 + seed % 20).capitalize() + "."


def bad_line(seed):
    # Synthetic text that is intentionally low quality.
    return "### ".join(words(seed, 10 + seed % 20)).upper()


@pytest.fixture(scope="module")
def model():
    line_factories = [good_line, bad_line] * 60
    texts = [
        "\n".join(make_line(9 * n + line) for line in range(4))
        for n, make_line in enumerate(line_factories)
    ]
    return fit_quality_model(
        TrainingSample(make_text_batch(texts), np.array([True, False] * 60))
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 8, 10])
    emissions = rng.normal(size=10) * 3
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for chain in filter(len, np.split(emissions, offsets[1:-1])):
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            paths @ chain + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_partition += np.log(weights.sum())
    result = forward_backward(emissions, transitions, offsets)
    assert (result.good, result.pairs) == (
        pytest.approx(marginals),
        pytest.approx(transition_counts),
    )
    assert result.log_total == pytest.approx(log_partition)


def test_detects_low_quality_lines_and_weights_score_by_length(spark, model):
    lines = [
        good_line(1),
        good_line(2),
        " ",
        bad_line(3),
        bad_line(19),
        good_line(5),
        good_line(6),
    ]
    docs = make_docs_df(spark, ["\n".join(lines)])
    [[labels, score]] = docs.select(
        model.label_lines("text"), model.score("text")
    ).collect()
    assert {label.line: label.good for label in labels} == {
        n: n not in (3, 4) for n in (0, 1, 3, 4, 5, 6)
    }
    lengths = [len(line.encode()) for line in lines if line.strip()]
    assert score == pytest.approx(
        np.average([label.p_good for label in labels], weights=lengths)
    )


def test_ambiguous_line_takes_label_of_adjacent_lines(spark, model):
    texts = [
        f"{make_line(1)}\nKalo MI\n{make_line(2)}"
        for make_line in (good_line, bad_line)
    ]
    middle_labels_df = make_docs_df(spark, texts).select(
        "doc_id", model.label_lines("text")[1]["good"]
    )
    assert collect_sorted_rows(middle_labels_df) == [(0, True), (1, False)]


def test_edge_case_scores_are_independent_of_batching(spark, model):
    texts = [*EDGE_CASE_TEXTS, "Line.\n" * 50_000, good_line(0)] * 2
    docs = with_conflicting_columns(make_docs_df(spark, texts), "score")
    scores = [
        score
        for _, score in collect_sorted_rows(docs.select("doc_id", model.score("text")))
    ]
    assert scores == pytest.approx(
        [model.score_texts(make_text_batch([text]))[0] for text in texts]
    )
    assert scores[:3] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        collect_sorted_rows(make_docs_df(spark, []).select(model.score("text"))) == []
    )


@pytest.mark.parametrize("texts", [[], ["", " "]])
def test_empty_training_data_yields_neutral_score(texts):
    model = fit_quality_model(
        TrainingSample(make_text_batch(texts), np.ones(len(texts), bool))
    )
    assert model.score_texts(make_text_batch(["Some\ntext"])).tolist() == [0.5]


def test_classifies_held_out_documents_accurately_in_one_pass(spark, data_root):
    scores_df = quality_scores(spark, str(data_root / "sf0.01"))
    assert (
        get_executed_plan(scores_df).count("EvalPython"),
        "Exchange" in get_executed_plan(scores_df),
    ) == (1, False)
    labels = spark.read.parquet(str(data_root / "sf0.01/labels.parquet"))
    held_out_df = scores_df.filter("held_out").join(labels, "doc_id")
    positive_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.95
