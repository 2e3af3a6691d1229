"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature stores b bits of each minimum hash, and the Hamming distance between two signatures is
the number of slots that differ. If two signatures are within radius r and are split into more than
r / (e + 1) chunks, then by the pigeonhole principle some chunk has at most e mismatches. Each chunk
is therefore indexed once for every way to omit e of its slots, so every pair within the radius is
found (Norouzi et al., 2012). Candidate pairs are verified against their full shingle sets.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdock.cluster import pin, releasing_pins
from tripdock.llm.blocking import (
    find_candidate_blocks,
    compare_in_tiles,
    assign_home_blocks,
    get_cross_block_members,
)
from tripdock.llm.components import connected_components
from tripdock.llm.joins import broadcast_if_small, with_group_aggregates
from tripdock.llm.texts import (
    NON_SPACE_MASK,
    ODD_MULTIPLIER,
    TextBatch,
    mix64,
    counts_to_offsets,
    offsets_to_positions,
    window_hashes,
)

# Minimum weight per document, which caps the number of short documents in a block.
_MIN_ITEM_WEIGHT = 2048


class MinHashIndex(NamedTuple):
    """Similarity threshold and MinHash signature settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets (``shingle_words``
    consecutive words per shingle) is at least ``percent`` / 100. ``miss_rate`` is the probability
    that a pair exactly at that threshold falls outside the Hamming radius; it drops sharply for
    more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    slots: int = 128
    bits: int = 16
    chunk_errors: int = 1
    miss_rate: float = 1e-5
    seed: int = 0

    @property
    def radius(self) -> int:
        p_mismatch = 1 - self.percent / 100
        cdf = 0.0
        for errors in range(self.slots):
            coefficient = math.comb(self.slots, errors)
            cdf += (
                coefficient
                * p_mismatch**errors
                * (1 - p_mismatch) ** (self.slots - errors)
            )
            if 1 - cdf <= self.miss_rate:
                return errors
        return self.slots

    def shingle_sets(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets."""
        texts = texts.ascii_lower()
        words = texts.words(NON_SPACE_MASK.take(texts.data))
        remaining = words.room()
        starts = np.flatnonzero(
            (remaining >= self.shingle_words)
            | (offsets_to_positions(words.offsets) == 0)
        )
        shingles = window_hashes(words.hashes(), remaining, self.shingle_words)[starts]
        offsets = np.searchsorted(starts, words.offsets)
        for start, stop in zip(offsets, offsets[1:]):
            shingles[start:stop].sort()
        distinct = np.flatnonzero(
            (shingles != np.roll(shingles, 1)) | (offsets_to_positions(offsets) == 0)
        )
        return shingles[distinct], np.searchsorted(distinct, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the MinHash signature matrix, with one row per shingle set."""
        multipliers = mix64(
            np.arange(self.slots, dtype=np.uint64) + np.uint64(mix64(self.seed + 1))
        )
        values = shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((self.slots, len(offsets) - 1), np.uint64)
        for slot, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
            min_hashes[slot, non_empty] = np.minimum.reduceat(
                values * multiplier, offsets[non_empty]
            )
        return (mix64(min_hashes.T) >> (64 - self.bits)).astype(np.uint16, order="C")

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's bucket keys. Signatures within the radius share at least one."""
        slots = np.arange(self.slots)
        slot_hashes = mix64(signatures + (slots.astype(np.uint64) + 1 << 16))
        keys = []
        for chunk in np.array_split(slots, self.radius // (self.chunk_errors + 1) + 1):
            for key_slots in combinations(
                chunk, max(0, len(chunk) - self.chunk_errors)
            ):
                keys.append(slot_hashes[:, list(key_slots)].sum(axis=1))
        return np.column_stack(keys) * ODD_MULTIPLIER


def near_duplicates(
    docs: DataFrame,
    index: MinHashIndex = MinHashIndex(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the row's connected component of matches, and the document
    with that id is kept. Text is split on ASCII whitespace, and only A to Z are lowercased. A text
    with too few words forms a single shingle. Null or blank texts have no shingles and never match.
    Duplicate rows each get the same result; rows with a null id are kept and have a null component.
    Other columns are ignored.

    Identical shingle sets are deduplicated before comparison. A task holds about twice
    ``block_bytes`` of text regardless of cluster size, and emits at most one edge per document.
    """
    if not (
        0 < index.percent <= 100 and 0 < index.bits <= 16 and index.shingle_words > 0
    ):
        raise ValueError(
            f"expected 1 to 100 percent, 1 to 16 bits and 1 or more words: {index}"
        )
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    texts = texts.withColumn("version", F.hash("text"))
    weight = F.greatest(F.octet_length("text"), F.lit(_MIN_ITEM_WEIGHT)).alias("weight")
    sketches = texts.select(
        "id", "version", weight, _compute_sketch(index, "text").alias("sketch")
    )
    with releasing_pins(docs.sparkSession):
        sketches = pin(sketches.select("id", "version", "weight", "sketch.*"))
        valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
        representative = F.min(F.struct("id", "version", "weight")).alias("first")
        distinct_sets = (
            valid_sketches.groupBy("digest", "signature")
            .agg(representative)
            .select("signature", "first.*")
        )
        components = _cluster_shingle_sets(
            texts, pin(distinct_sets), index, block_bytes
        )

        # Only one representative per shingle set was clustered, so propagate its component.
        rows = sketches.select("id", "n_shingles", "digest").join(
            components, "id", "left"
        )
        is_unmatchable = F.col("id").isNull() | (F.col("n_shingles") == 0)
        min_component = F.min(F.coalesce("component", "id"))
        rows = with_group_aggregates(rows, ["digest"], "id", smallest=min_component)
        component = F.when(is_unmatchable, F.col("id")).otherwise(F.col("smallest"))
        return rows.select(
            F.col("id").alias(id_column),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        ).checkpoint()


def drop_near_duplicates(
    docs: DataFrame,
    index: MinHashIndex = MinHashIndex(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by ``near_duplicates``, with all columns.

    Rows with the same non-null id and text are deduplicated.
    """
    results = near_duplicates(
        docs.select(id_column, text_column).toDF("doc_id", "text"), index
    )
    results = results.dropna().groupBy("doc_id", "kept").count()
    results = pin(results.where("NOT kept OR count > 1"))
    join_key = F.col("doc_id").alias(id_column)
    unique_docs = docs.join(
        broadcast_if_small(results.select(join_key)), id_column, "left_anti"
    )
    duplicate_ids = results.where("kept").select(join_key)
    if duplicate_ids.count():
        deduplicated = docs.join(duplicate_ids, id_column, "left_semi").dropDuplicates(
            [id_column, text_column]
        )
        unique_docs = unique_docs.unionByName(deduplicated)
    return unique_docs.to(docs.schema)


def _compute_sketch(index: MinHashIndex, text_column: str) -> Column:
    @F.arrow_udf("n_shingles long, digest binary, signature binary")
    def sketch(strings: pa.Array) -> pa.Array:
        sizes, digests, signatures = [], [], []
        for _, texts in TextBatch.of(strings).slices():
            shingles, offsets = index.shingle_sets(texts)
            sizes += np.diff(offsets).tolist()
            digests += map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            signatures += map(np.ndarray.tobytes, index.signatures(shingles, offsets))
        columns = [pa.array(sizes), pa.array(digests), pa.array(signatures)]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    return sketch(F.col(text_column).cast("binary"))


def _cluster_shingle_sets(
    texts: DataFrame, distinct_sets: DataFrame, index: MinHashIndex, block_bytes: int
) -> DataFrame:
    """Return ``(id, component)`` for the connected components of matching shingle sets.

    The first pass compares within blocks and sends a few probe rows across blocks, which connects
    a large cluster at linear cost. The second pass compares the candidate pairs still unresolved.
    """
    assignments = assign_home_blocks(
        distinct_sets,
        lambda batch: index.keys(_to_signature_matrix(batch)),
        block_bytes,
    )
    candidate_ids = broadcast_if_small(assignments.select("id"))
    join_keys = ["id", "version"]
    candidate_texts = texts.join(candidate_ids, "id", "left_semi").dropDuplicates(
        join_keys
    )
    items = pin(
        distinct_sets.drop("weight")
        .join(candidate_ids, "id", "left_semi")
        .join(candidate_texts, join_keys)
    )

    def find_edges(
        assignments: DataFrame, probes: DataFrame, only_visited: bool
    ) -> DataFrame:
        compare_fn = partial(_cluster_tile, index)
        schema = "a long, b long"
        return compare_in_tiles(
            items,
            assignments,
            probes,
            compare_fn,
            schema,
            block_bytes,
            only_visited=only_visited,
        )

    singletons = assignments.withColumn("component", F.col("id"))
    components = connected_components(
        find_edges(singletons, _select_block_probes(singletons), only_visited=False)
    )
    assignments = assignments.join(components, "id", "left")
    assignments = assignments.withColumn("component", F.coalesce("component", "id"))
    peer_count = F.count("*").over(Window.partitionBy("block", "component"))
    assignments = pin(assignments.withColumn("peers", peer_count))
    unresolved = pin(_find_unresolved_members(assignments))
    if not unresolved.count():
        return components
    # If two rows in a bucket have different components, at least one is outside the dominant one.
    non_dominant = unresolved.where("component != prevailing")
    probes = find_candidate_blocks(
        non_dominant, unresolved, "id", "weight", "component"
    ).where("block != home")
    return connected_components(
        find_edges(assignments, probes.drop("home"), only_visited=True).union(
            components
        )
    )


def _select_block_probes(assignments: DataFrame) -> DataFrame:
    """For each bucket, route one probe from every other block to the block with most members."""
    probe_aggs = (
        F.min_by(name, F.xxhash64("key", "id")).alias(name) for name in ("id", "weight")
    )
    block_counts = assignments.withColumn("key", F.explode("keys")).groupBy(
        "key", "block"
    )
    block_counts = block_counts.agg(F.count("*").alias("stake"), *probe_aggs)
    block_counts = with_group_aggregates(
        block_counts, ["key"], "block", centre=F.max_by("block", "stake")
    )
    probes = block_counts.where("block != centre")
    return probes.selectExpr("id", "weight", "id AS component", "centre AS block")


def _find_unresolved_members(assignments: DataFrame) -> DataFrame:
    """Return members of buckets that span blocks and components, with the dominant component."""
    members = get_cross_block_members(
        assignments,
        least=F.min("component"),
        greatest=F.max("component"),
        prevailing=F.max_by("component", "peers"),
    )
    return members.where("least < greatest").drop("least", "greatest", "peers")


def _to_signature_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return TextBatch.of(batch["signature"]).data.view(np.uint16).reshape(len(batch), -1)


def _cluster_tile(
    index: MinHashIndex, tile: pa.Table, hosts: int, first: int
) -> pa.Table:
    """Merge the components of matching rows in a tile and return (old, new) component id pairs.

    Each row from index ``first`` on is compared with earlier rows among the first ``hosts`` rows.
    Candidates within the radius are verified nearest first, skipping any already in its component.
    """
    signatures = _to_signature_matrix(tile)
    radius = index.radius
    shingles, offsets = index.shingle_sets(TextBatch.of(tile["text"]))
    codes, unique_shingles = pd.factorize(shingles)
    shingle_sets = np.split(codes, offsets[1:-1])
    sizes = np.diff(offsets)
    old_labels = tile["component"].to_numpy()
    labels = old_labels.copy()
    in_current_set = np.zeros(len(unique_shingles), bool)
    for row in range(first, len(tile)):
        candidates = np.flatnonzero(labels[: min(row, hosts)] != labels[row])
        distances = np.count_nonzero(signatures[candidates] != signatures[row], axis=1)
        candidates = candidates[np.argsort(distances)][
            : np.count_nonzero(distances <= radius)
        ]
        in_current_set[shingle_sets[row]] = True
        batch_size = 1
        while len(candidates):
            batch, candidates = candidates[:batch_size], candidates[batch_size:]
            is_shared = in_current_set[
                np.concatenate([shingle_sets[candidate] for candidate in batch])
            ]
            overlap = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            matches = batch[
                100 * overlap >= index.percent * (sizes[batch] + sizes[row] - overlap)
            ]
            if len(matches):
                merged_labels = np.append(labels[matches], labels[row])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
                candidates = candidates[labels[candidates] != labels[row]]
            batch_size *= 8
        in_current_set[shingle_sets[row]] = False
    return pa.table(
        {"a": old_labels[old_labels != labels], "b": labels[old_labels != labels]}
    )
