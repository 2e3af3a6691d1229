import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    rows_of,
    read_sample_rows,
    compute_expected_components,
    make_text_batch,
    with_conflicting_columns,
    words,
)
from tripdock.llm import MinHashIndex, drop_near_duplicates, near_duplicates
from tripdock.llm.queries import near_duplicate_documents


def brute_force_dedup(texts, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2)
        if (overlap := len(shingles_a & shingles_b))
        and 100 * overlap
        >= threshold_percent * (len(shingles_a) + len(shingles_b) - overlap)
    ]
    roots = compute_expected_components(shingles, edges)
    return sorted((n, len(shingles[n]), roots[n], roots[n] == n) for n in shingles)


def mutate_text(original_tokens, seed, num_edits):
    rng = random.Random(seed)
    tokens = list(original_tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
@pytest.mark.parametrize("bits", [1, 16])
def test_signatures_within_hamming_radius_always_share_a_key(chunk_errors, bits):
    index = MinHashIndex(bits=bits, chunk_errors=chunk_errors)
    rng = np.random.default_rng(0)
    originals = rng.integers(1 << bits, size=(300, index.slots), dtype=np.uint16)
    mutated = originals.copy()
    mutated[0, np.linspace(0, index.slots - 1, index.radius).astype(int)] ^= 1
    for row in mutated[1:]:
        row[rng.choice(index.slots, index.radius, replace=False)] ^= 1
    assert (index.keys(originals) == index.keys(mutated)).any(axis=1).all()


def test_slot_mismatches_are_independent_and_estimate_jaccard_distance():
    index = MinHashIndex(shingle_words=1)
    texts = [
        " ".join(f"{n}w{i + shift}" for i in range(90))
        for n in range(2000)
        for shift in (0, 10)
    ]
    signatures = index.signatures(*index.shingle_sets(make_text_batch(texts)))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(128 * 0.2 * 0.8, rel=0.15)


def test_sample_corpus_matches_brute_force(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(data_root / "sf0.01", "documents")
    }
    result = near_duplicate_documents(spark, str(data_root / "sf0.01"))
    assert result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert collect_sorted_rows(result) == brute_force_dedup(texts, 3, 85)


def test_no_edges_are_lost_when_cluster_spans_many_blocks(spark):
    cluster = [mutate_text(words(0, 150), seed, seed % 6) for seed in range(150)]
    chain = [
        " ".join(words(1, 600)[start : start + 150]) for start in range(0, 450, 15)
    ]
    texts = [
        *cluster,
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two words",
        "two words É",
    ]
    random.Random(0).shuffle(texts)
    docs = with_conflicting_columns(make_docs_df(spark, texts), "kept", "signature")
    result = near_duplicates(docs, block_bytes=10_000)
    assert collect_sorted_rows(result) == brute_force_dedup(
        dict(enumerate(texts)), 5, 80
    )


def test_similarity_threshold_is_inclusive(spark):
    sizes = {"a": (100, 85), "b": (100, 84)}
    texts = [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix in sizes
        for n in sizes[prefix]
    ]
    result = near_duplicates(
        make_docs_df(spark, texts), MinHashIndex(shingle_words=1, percent=85)
    )
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a + " more"),
        (None, text_a),
        (7, text_b),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(rows_of(spark, rows), "kept", "count").select(
        "text", "*"
    )
    docs = docs.toDF("first", *docs.columns[1:])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (n, "mine") for n in (None, 3, 4, 5, 7)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()
