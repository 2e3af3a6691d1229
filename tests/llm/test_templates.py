import re

import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    rows_of,
    read_sample_rows,
    with_conflicting_columns,
)
from tripdock.llm import decontaminate, find_leaks
from tripdock.llm.queries import contaminated_documents

# The benchmark questions are synthetic.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and then {} walks {} {} to the river."
    " How much farther does {} walk than {} on the way?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Mara", 3, "km", "Tobi", 5, "km", "Tobi", "Mara"
)
SHORT_BENCHMARK_ITEM = "What is the capital of Zorbia?"


@pytest.fixture
def benchmark(spark):
    items = [
        BENCHMARK_ITEM,
        SHORT_BENCHMARK_ITEM,
        "Yes or no?",
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
        None,
        "",
    ]
    items_df = rows_of(
        spark, [*enumerate(items), (0, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]
    )
    return with_conflicting_columns(items_df.toDF("item_id", "text"), "key")


def test_detects_copied_and_reparameterised_questions(spark, benchmark):
    texts = [
        f"{generate_text(0, 40)} {BENCHMARK_ITEM} {generate_text(1, 40)}",
        BENCHMARK_ITEM.upper().replace(" ", ",\n"),
        QUESTION_TEMPLATE.format(
            "Élise", "1,200.5", "miles", "Kofi", "seven", "miles", "Kofi", "Élise"
        ),
        " ".join(BENCHMARK_ITEM.split()[5:20]),
        f"{BENCHMARK_ITEM} "
        + QUESTION_TEMPLATE.format("Ana", 1, "feet", "Bo", 2, "feet", "Bo", "Ana"),
        f"Quiz time. {SHORT_BENCHMARK_ITEM} Nobody knows.",
    ]
    assert collect_sorted_rows(
        find_leaks(make_docs_df(spark, texts), benchmark).drop("share")
    ) == [
        (0, 0, 27, False),
        (1, 0, 27, False),
        (2, 0, 27, True),
        (3, 0, 15, False),
        (4, 0, 27, True),
        (5, 1, 6, False),
    ]


def test_near_misses_are_not_flagged(spark, benchmark):
    texts = [
        QUESTION_TEMPLATE.format("Ana", 3, "feet", "Bo", 3, "hours", "Cy", "Di"),
        " ".join(BENCHMARK_ITEM.split()[:10]),
        "Yes or no?",
        "9 8 7 6 5 4 3 2 1 0 19 18 17 16",
        "What is the capital",
        "of Zorbia?",
        *EDGE_CASE_TEXTS,
    ]
    assert (
        collect_sorted_rows(find_leaks(make_docs_df(spark, texts, 1), benchmark)) == []
    )


def test_decontaminate_drops_contaminated_rows_and_preserves_columns(spark, benchmark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (None, BENCHMARK_ITEM),
    ]
    docs_df = with_conflicting_columns(rows_of(spark, rows), "item_id", "key").select(
        "id", "*"
    )
    docs_df = docs_df.toDF("first", *docs_df.columns[1:])
    clean_df = decontaminate(docs_df, benchmark)
    assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id")) == (
        docs_df.columns,
        [(None,), (2,), (2,), (3,)],
    )


def test_empty_inputs_produce_no_leaks(spark, benchmark):
    assert find_leaks(make_docs_df(spark, []), benchmark).isEmpty()
    assert (
        decontaminate(make_docs_df(spark, [BENCHMARK_ITEM]), benchmark.limit(0)).count()
        == 1
    )


def test_sample_corpus_results_are_bounded_by_brute_force_ngram_search(
    spark, data_root
):
    def extract_ngrams(text, ngram_size):
        words = re.findall(r"\w+", text.lower())
        return {
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        }

    def find_overlapping_doc_ids(ngram_size):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(row["text"], ngram_size)
                for row in read_sample_rows(data_dir, "benchmark")
            )
        )
        docs = read_sample_rows(data_dir, "documents")
        return {
            row["doc_id"]
            for row in docs
            if benchmark_ngrams & extract_ngrams(row["text"], ngram_size)
        }

    data_dir = data_root / "sf0.01"
    result = contaminated_documents(spark, str(data_dir)).collect()
    assert len(result) == 1000
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in result if row.contaminated}
        <= find_overlapping_doc_ids(8)
    )
