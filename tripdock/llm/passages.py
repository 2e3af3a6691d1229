"""Cross-document passage deduplication using content-defined chunking.

A gear rolling hash places a chunk boundary wherever the previous 16 bytes hash to a rare value (Xia
et al., 2016). Boundaries depend only on local content, so a passage produces the same chunks
regardless of its offset or of earlier insertions. Chunks are deduplicated by digest. Each run of
duplicate chunks is then extended byte by byte against its source to find the exact passage bounds.
"""

from __future__ import annotations

import os.path
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdock.cluster import pin
from tripdock.llm.joins import broadcast_if_small, salted_join, unique_column_name
from tripdock.llm.texts import (
    TextBatch,
    first_occurrence_indices,
    hash_strings,
    mix64,
    offsets_to_group_ids,
)

_HASH_BITS = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_WHOLE_WORDS_RE = re.compile(rb"(?<!\S)\S.*(?<=\S)(?=\s)", re.DOTALL)
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


class Chunker(NamedTuple):
    """Content-defined chunker that splits where the top ``mask_bits`` of the gear hash are zero.

    Chunks average about 40 bytes by default. A candidate boundary is skipped if another lies less
    than ``min_bytes`` before it. A segment longer than ``max_bytes`` with no boundary, such as one
    repeated word, is split at its minimum hashes, so fallback boundaries also depend on content
    rather than offset. The shortest passage to detect should be about three times ``max_bytes``.
    """

    mask_bits: int = 4
    min_bytes: int = 16
    max_bytes: int = 96

    def cuts(self, texts: TextBatch) -> np.ndarray:
        """Return the offsets of all chunk boundaries, including the text boundaries."""
        # Vectorise the recurrence h = (h << 1) + gear[byte] by doubling the span on each pass.
        hashes, span = _GEAR_TABLE.take(texts.data), 1
        while span < _HASH_BITS:
            hashes[span:] += hashes[:-span] << span
            span *= 2
        candidates = np.flatnonzero(hashes >> (_HASH_BITS - self.mask_bits) == 0) + 1
        candidate_offsets = candidates.searchsorted(texts.offsets, "right")
        pos_in_text = (
            candidates - texts.offsets[offsets_to_group_ids(candidate_offsets)]
        )
        # Skip each text's first bytes, where the hash still depends on the previous text.
        candidates = candidates[pos_in_text >= _HASH_BITS]
        pos_in_text = pos_in_text[pos_in_text >= _HASH_BITS]
        candidates = candidates[
            np.minimum(np.diff(candidates, prepend=0), pos_in_text) >= self.min_bytes
        ]
        boundaries = np.sort(np.concatenate([candidates, texts.offsets]))
        boundaries = np.sort(
            np.concatenate([boundaries, *self._backup_cuts(hashes, boundaries)])
        )
        return boundaries[np.diff(boundaries, prepend=-1) > 0]

    def _backup_cuts(
        self, hashes: np.ndarray, boundaries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield boundaries for all oversized segments, at each window's rightmost minimum hash."""
        min_step = min(max(self.min_bytes, _HASH_BITS), self.max_bytes)
        steps = np.arange(max(self.max_bytes // 2, min_step), min_step - 1, -1)
        oversized = np.flatnonzero(np.diff(boundaries) > self.max_bytes)
        positions = boundaries[oversized]
        ends = boundaries[oversized + 1]
        while len(positions):
            positions = (
                positions + steps[hashes[positions[:, None] + steps - 1].argmin(axis=1)]
            )
            yield positions
            needs_split = ends - positions > steps[0]
            positions = positions[needs_split]
            ends = ends[needs_split]


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    seed_bytes: int = 48,
    chunker: Chunker = Chunker(),
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str = "removed",
) -> DataFrame:
    """Remove passages of at least ``min_words`` that also occur in a document with a lower id.

    The document with the lowest id keeps the passage, and repeats within a document are preserved.
    Only whole words are removed, and a passage is detected once its consecutive duplicate chunks
    total ``seed_bytes``. If a passage is one repeated phrase, its chunks are indistinguishable and
    a few leading words may remain. ``removed_column`` lists the byte spans removed from the
    original text; an existing column with that name is overwritten and all others pass through.

    No rows are dropped, even if the entire text is removed. Null texts, empty texts and rows with
    a null id are unchanged. Rows that share an id are not deduplicated against each other.

    Digests and spans are shuffled, and the texts are shuffled once for the rewrite.
    """
    join_keys = [F.col(id_column).cast("long"), F.hash(text_column)]
    texts = docs.select(*join_keys, F.col(text_column).cast("binary")).toDF(
        "id", "version", "text"
    )
    texts = texts.dropna()
    runs = pin(
        _merge_adjacent_chunks(_find_duplicate_chunks(texts, chunker)).filter(
            f"stop - start >= {seed_bytes}"
        )
    )
    matches = _with_source_context(runs, texts, 2 * (chunker.max_bytes + _HASH_BITS))
    matches = matches.groupBy("id", "version").agg(
        F.collect_list(F.struct("start", "stop", "is_before", "context"))
    )

    temp_columns = [
        unique_column_name(name, docs)
        for name in ("found_id", "found_version", "found_runs")
    ]
    matches = matches.toDF(*temp_columns)
    joined = docs.join(
        matches, (join_keys[0] == matches[0]) & (join_keys[1] == matches[1]), "left"
    )
    text = F.col(text_column)
    doc_runs = F.col(temp_columns[2])
    matched_text = F.when(doc_runs.isNotNull(), text.cast("binary"))
    edited = joined.withColumn(
        temp_columns[2], _remove_passages(matched_text, doc_runs, min_words)
    )
    edit = F.col(temp_columns[2])
    return edited.withColumns(
        {
            text_column: F.coalesce(edit["text"].cast("string"), text),
            removed_column: edit["spans"],
        }
    ).drop(*temp_columns)


def _find_duplicate_chunks(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Return chunks whose digest also occurs in a document with a lower id, with that source.

    Chunks with a source in the same batch are resolved locally and partitioned by id as well as
    digest. This limits skew: a hot digest's task receives only one document per batch.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, parts = batch.sort_by("id"), []
            for rows, sub_batch in TextBatch.of(batch["text"]).slices():
                boundaries = chunker.cuts(sub_batch)
                doc_indices = offsets_to_group_ids(
                    np.searchsorted(boundaries, sub_batch.offsets)
                )
                spans = (
                    np.array([boundaries[:-1], boundaries[1:]])
                    - sub_batch.offsets[doc_indices]
                ).astype(np.int32)
                digests = hash_strings(
                    TextBatch(sub_batch.data, boundaries).to_arrow()
                ).view(np.int64)
                parts.append((doc_indices + rows.start, *spans, digests))
            doc_indices, starts, stops, digests = map(np.concatenate, zip(*parts))
            ids = batch["id"].to_numpy()[doc_indices]
            versions = batch["version"].to_numpy()[doc_indices]
            first_seen = first_occurrence_indices(digests)
            source = pa.StructArray.from_arrays(
                [ids[first_seen], versions[first_seen], starts[first_seen]],
                ["id", "version", "start"],
                mask=pa.array(ids[first_seen] == ids),
            )
            columns = {"id": ids, "version": versions, "start": starts, "stop": stops}
            yield pa.record_batch({**columns, "digest": digests, "source": source})

    location_schema = "id long, version int, start int"
    chunks = texts.mapInArrow(
        chunk_batches,
        f"{location_schema}, stop int, digest long, source struct<{location_schema}>",
    )
    digest_window = Window.partitionBy(
        "digest", F.when(F.col("source").isNotNull(), F.col("id"))
    )
    first_occurrence = F.min(F.struct("id", "version", "start")).over(digest_window)
    return chunks.withColumn("source", F.coalesce("source", first_occurrence)).filter(
        "source.id < id"
    )


def _merge_adjacent_chunks(chunks: DataFrame) -> DataFrame:
    """Merge contiguous chunks into runs, each with three sources and their relative offsets.

    The first and last chunks may be common phrases whose sources contain no more of the passage.
    ``latest`` has the highest source id, a lower bound for any document containing the whole run.
    """
    doc_window = Window.partitionBy("id", "version").orderBy("start")
    is_run_start = F.col("start") > F.lag("stop", default=-1).over(doc_window)
    chunks = chunks.withColumn("opens_run", is_run_start)
    chunks = chunks.withColumn("run", F.count_if("opens_run").over(doc_window))
    shift = (F.col("source.start") - F.col("start")).alias("shift")
    source = F.struct("source.id", "source.version", shift)
    return chunks.groupBy("id", "version", "run").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.min_by(source, "start").alias("head"),
        F.max_by(source, "start").alias("tail"),
        F.max_by(source, F.expr("struct(source.id, stop - start, start)")).alias(
            "latest"
        ),
    )


def _with_source_context(
    runs: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Return two to four rows per run, each with a source's bytes before or after the run."""

    def build_endpoint(is_before: bool, source_column: str) -> Column:
        source_offset = F.col("start" if is_before else "stop") + F.col(
            f"{source_column}.shift"
        )
        source = F.struct(
            f"{source_column}.id",
            f"{source_column}.version",
            source_offset.alias("start"),
        )
        return F.struct(F.lit(is_before).alias("is_before"), source.alias("source"))

    endpoints = F.array(
        build_endpoint(True, "head"),
        build_endpoint(True, "latest"),
        build_endpoint(False, "tail"),
        build_endpoint(False, "latest"),
    )
    endpoints = runs.select(
        "id", "version", "start", "stop", F.inline(F.array_distinct(endpoints))
    )
    endpoints = endpoints.filter("source.start >= 0")
    lookups = endpoints.select("is_before", "source").distinct()
    lookups = lookups.select("*", "source.id", "source.version")
    sources = broadcast_if_small(endpoints.select("source.id").distinct())
    sources = texts.join(sources, "id", "left_semi").dropDuplicates(["id", "version"])
    source_offset = F.col("source.start")
    prefix_length = F.least(source_offset, F.lit(context_bytes))
    context = F.when(
        F.col("is_before"),
        F.substring("text", source_offset - prefix_length + 1, prefix_length),
    )
    context = context.otherwise(
        F.substring("text", source_offset + 1, context_bytes)
    ).alias("context")
    contexts = lookups.join(sources, ["id", "version"]).select(
        "is_before", "source", context
    )
    return salted_join(endpoints, contexts, ["is_before", "source"], "id")


def _remove_passages(text: Column, runs: Column, min_words: int) -> Column:
    @F.arrow_udf(f"text binary, spans {_SPANS_TYPE}")
    def rewrite_texts(texts: pa.Array, runs: pa.Array) -> pa.Array:
        edits = []
        for text, endpoints in zip(texts, runs):
            spans = (
                _find_passage_spans(text.as_py(), endpoints.as_py(), min_words)
                if endpoints.is_valid
                else []
            )
            edits.append((_remove_spans(text.as_py(), spans) if spans else None, spans))
        span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
        return pa.array(
            edits, pa.struct({"text": pa.binary(), "spans": pa.list_(span_type)})
        )

    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    return rewrite_texts.asNondeterministic()(text, runs)


def _find_passage_spans(
    text: bytes, endpoints: list[dict], min_words: int
) -> list[tuple[int, int]]:
    """Extend runs while they match their sources, merge overlaps, and trim to word boundaries."""
    extended = []
    for endpoint in endpoints:
        start, stop, context = endpoint["start"], endpoint["stop"], endpoint["context"]
        if endpoint["is_before"]:
            preceding = text[max(0, start - len(context)) : start]
            start -= len(os.path.commonprefix([preceding[::-1], context[::-1]]))
        else:
            stop += len(
                os.path.commonprefix([text[stop : stop + len(context)], context])
            )
        extended.append((start, stop))
    merged: list[list[int]] = []
    for start, stop in sorted(extended):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    padded = text + b" "
    matches = (
        _WHOLE_WORDS_RE.search(padded, start, stop + 1) for start, stop in merged
    )
    return [
        match.span()
        for match in matches
        if match and len(match[0].split()) >= min_words
    ]


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove each span and the whitespace after it, or before it if the span ends the text."""
    stops = [stop for _, stop in spans]
    next_starts = [*(start for start, _ in spans[1:]), len(text)]
    segments = [text[stop:start].lstrip() for stop, start in zip(stops, next_starts)]
    remaining = text[: spans[0][0]] + b"".join(segments)
    return remaining if segments[-1] else remaining.rstrip()
