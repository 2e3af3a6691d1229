import numpy as np
import pyarrow as pa

from tests.helpers import INF, NAN, collect_sorted_rows
from tests.llm.helpers import (
    read_sample_rows,
    compute_expected_components,
    with_conflicting_columns,
)
from tripdock.llm import ProjectionIndex, near_duplicate_vectors
from tripdock.llm.queries import near_duplicate_embeddings

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(
        spark.createDataFrame(table), "vector", "group"
    ).repartition(3)


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = compute_expected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (n, degree - 1, roots[n], roots[n] == n)
        for n, degree in zip(ids, adjacency.sum(1))
    )


def test_sample_embeddings_match_brute_force(spark, data_root):
    rows = [
        tuple(row.values())
        for row in read_sample_rows(data_root / "sf0.1", "embeddings")
    ]
    result = near_duplicate_embeddings(spark, str(data_root / "sf0.1"))
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert collect_sorted_rows(result) == brute_force_dedup(rows)


def test_counts_each_edge_once_when_cluster_spans_many_blocks(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=24) + rng.normal(size=(200, 24)) * rng.uniform(
        0.03, 0.2, (200, 1)
    )
    arc = np.pad(
        [[np.cos(angle), np.sin(angle)] for angle in np.arange(0, 5, 0.15)],
        ((0, 0), (0, 22)),
    )
    vectors = rng.permutation(
        [*cluster, *cluster[:30], *(3 * cluster[:9]), *arc, *rng.normal(size=(80, 24))]
    )
    rows = [(n, vector.tolist(), int(n % 7 == 0)) for n, vector in enumerate(vectors)]
    result = near_duplicate_vectors(
        make_embeddings_df(spark, rows), within="label", block_rows=16
    )
    assert collect_sorted_rows(result) == brute_force_dedup(rows)


def test_lsh_keys_collide_at_threshold_and_rarely_for_orthogonal_vectors():
    rng = np.random.default_rng(0)
    groups = np.zeros(5000, np.int64)
    base, orthogonal = np.linalg.qr(rng.normal(size=(5000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    similar = 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal
    keys = [
        ProjectionIndex().keys(vectors, groups)
        for vectors in (base, similar, orthogonal)
    ]
    assert (keys[0] == keys[1]).any(axis=1).mean() > 0.999
    assert (keys[0] == keys[2]).any(axis=1).mean() < 0.002


def test_handles_edge_case_vectors_and_labels(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, INF]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        *[(32, [1.0, 2.0], 1)] * 2,
    ]
    result = near_duplicate_vectors(
        make_embeddings_df(spark, [*rows, (None, [1.0, 2.0], 1)]), within="label"
    )
    assert collect_sorted_rows(result) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in [*range(12), 20, 21, 22]),
        *((n, 2, 30, n == 30) for n in (30, 31, 32, 32)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
