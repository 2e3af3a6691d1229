"""Near-duplicate vector detection using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine similarity of c corresponds to a distance of sqrt(2 - 2c). Each hash
table projects the normalised vectors onto several Gaussian directions and quantises each projection
into equal-width cells. Vectors that share all cells in at least one table become candidate pairs,
which are verified by exact cosine similarity.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdock.cluster import pin, releasing_pins
from tripdock.llm.blocking import (
    find_candidate_blocks,
    compare_in_tiles,
    assign_home_blocks,
    get_cross_block_members,
)
from tripdock.llm.components import connected_components
from tripdock.llm.joins import with_group_aggregates
from tripdock.llm.texts import mix64


class ProjectionIndex(NamedTuple):
    """LSH parameters for matching vectors with cosine similarity of at least ``min_cosine``.

    ``cell_width`` is a multiple of the Euclidean distance at that threshold. The number of hash
    tables is chosen so that a pair at the threshold is missed with probability at most
    ``miss_rate``. More ``projections`` per table reduce false candidates in a larger corpus, but
    require more tables.
    """

    min_cosine: float = 0.98
    projections: int = 14
    cell_width: float = 6.0
    miss_rate: float = 1e-4
    seed: int = 0

    @property
    def tables(self) -> int:
        width = self.cell_width
        boundary_term = (1 - math.exp(-(width**2) / 2)) * math.sqrt(2 / math.pi) / width
        p_collision = math.erf(width / math.sqrt(2)) - boundary_term
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(p_collision**self.projections))
        )

    def keys(self, vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in every hash table, with separate buckets per group."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        offsets = rng.random(shape)
        salts = rng.integers(1 << 64, size=shape, dtype=np.uint64)
        # Sample these last so that each dimension's values are independent of the vector length.
        directions = rng.standard_normal((vectors.shape[1], *shape))
        directions /= self.cell_width * math.sqrt(2 - 2 * self.min_cosine)
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        keys = np.empty((len(unit_vectors), shape[0]), np.uint64)
        for table in range(shape[0]):
            cells = np.floor(
                unit_vectors @ directions[:, table] + offsets[table]
            ).astype(np.int64)
            keys[:, table] = mix64(cells.view(np.uint64) + salts[table]).sum(axis=1)
        return mix64(keys + groups.view(np.uint64)[:, None])


def near_duplicate_vectors(
    df: DataFrame,
    index: ProjectionIndex = ProjectionIndex(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: Column | str | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Return the integer id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other vectors that match directly, using double-precision cosine
    similarity. ``component_id`` is the smallest id in the connected component, and ``kept`` is
    true for the vector with that id.

    Vectors are compared only if they have the same length and equal, non-null values of
    ``within``. Null, empty and zero vectors never match, nor do vectors with a null or non-finite
    element or rows with a null id. Rows that share an id are treated as one vector (the one with
    the lowest hash, if they differ) and all get the same result. Other columns are ignored.

    Exact duplicates are compared once, and each task holds about twice ``block_rows`` vectors.
    Counting all links takes quadratic time in the size of a group of distinct near-duplicates, but
    the pairs are never written out.
    """
    if not 0 < index.min_cosine < 1:
        raise ValueError(f"expected a cosine between 0 and 1, got {index.min_cosine}")
    rows = df.select(
        F.col(id_column).cast("long"),
        F.col(vector_column).cast("array<double>"),
        F.lit(0) if within is None else within,
    ).toDF("id", "vector", "label")
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid = rows.dropna().filter(
        is_finite & F.exists("vector", lambda value: value != 0)
    )
    valid = valid.withColumn("group", F.xxhash64("label", F.size("vector")))
    hashes = [
        F.xxhash64(F.lit(half), "group", "vector").alias(half)
        for half in ("high", "low")
    ]
    valid = valid.groupBy("id").agg(
        F.min(F.struct(*hashes, "group", "vector")).alias("chosen")
    )
    with releasing_pins(df.sparkSession):
        clusters = _cluster_vectors(
            pin(valid.select("id", "chosen.*")), index, block_rows
        )
        component_id = F.coalesce("root", "id")
        rows = rows.join(clusters, "id", "left")
        return rows.select(
            F.col("id").alias(id_column),
            F.coalesce("degree", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        ).checkpoint()


def _cluster_vectors(
    valid: DataFrame, index: ProjectionIndex, block_rows: int
) -> DataFrame:
    """Return ``(id, degree, root)``, comparing only the lowest id among exact duplicates."""
    distinct = valid.groupBy("high", "low", "group", "vector")
    distinct = pin(distinct.agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    tile_results = pin(
        _compare_within_buckets(distinct.drop("high", "low"), index, block_rows)
    )
    components = connected_components(tile_results.selectExpr("id AS a", "root AS b"))
    link_counts = tile_results.groupBy("id").agg(F.sum("links").alias("links"))
    rows = (
        valid.select("id", "high", "low")
        .join(link_counts, "id", "left")
        .join(components, "id", "left")
    )
    aggregates = {
        "copies": F.count("*"),
        "to_others": F.max("links"),
        "root": F.min(F.coalesce("component", "id")),
    }
    rows = with_group_aggregates(rows, ["high", "low"], "id", **aggregates)
    return rows.selectExpr(
        "id", "copies - 1 + coalesce(to_others, 0) AS degree", "root"
    )


def _compare_within_buckets(
    df: DataFrame, index: ProjectionIndex, block_rows: int
) -> DataFrame:
    """Return ``(id, links, root)`` rows from each tile.

    Cross-block comparisons run in one direction only, so no pair is counted twice.
    """
    home_blocks = assign_home_blocks(
        df.withColumn("weight", F.lit(1)),
        lambda batch: index.keys(
            _to_scaled_matrix(batch["vector"]), batch["group"].to_numpy()
        ),
        block_rows,
    )
    members = pin(get_cross_block_members(home_blocks))
    candidates = (
        find_candidate_blocks(members, members, "id", "weight")
        .filter("block < home")
        .drop("home")
    )
    cluster_fn = partial(_cluster_tile, index.min_cosine)
    schema = "id long, links long, root long"
    return compare_in_tiles(df, home_blocks, candidates, cluster_fn, schema, block_rows)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a zero-padded matrix, scaling each row by a power of two so squares can't overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _cluster_tile(
    min_cosine: float, tile: pa.Table, hosts: int, first: int
) -> pa.Table:
    """Return the link count and local component id for each row with links in this tile."""
    ids, groups, copies = (tile[name].to_numpy() for name in ("id", "group", "copies"))
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    is_link = vectors @ vectors[:hosts].T / np.outer(norms, norms[:hosts]) >= min_cosine
    is_link[:first] = False
    src, dst = np.nonzero(np.tril(is_link & (groups[:, None] == groups[:hosts]), -1))
    link_counts = np.bincount(
        np.r_[src, dst], copies[np.r_[dst, src]], len(ids)
    ).astype(np.int64)

    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )
