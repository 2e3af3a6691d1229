"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

The CRF labels each line as good or bad based on its own features and those of adjacent lines.
A document's quality score is the length-weighted mean of its lines' forward-backward marginals.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripdock.llm.texts import (
    TextBatch,
    build_char_class_table,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    offsets_to_positions,
    sanitize_utf8,
    window_hashes,
)
from tripdock.llm.training import TrainingSample, minimise

_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(7)
_NUM_FEATURES = 25
_SPLICED_LINES = 8
_CHAIN_LINES = 16


def _classify_character(character: str, category: str) -> int:
    if character.isspace():
        return _SPACE
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character in ".?。？":
        return _STOP
    return _PAUSE if character in ",;:'\"()-‘’“”–—，、" else _SYMBOL


_CHAR_CLASS_TABLE = build_char_class_table(_classify_character)


class LineBatch(NamedTuple):
    """Features, line numbers and lengths of a batch's non-blank lines, with per-text offsets."""

    features: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class QualityModel(NamedTuple):
    """CRF emission weights for the good label and transition weights between adjacent labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1 for the full text. Null or blank texts score 0.

        Rows are scored independently in a single pass, without a shuffle.
        """

        @F.arrow_udf("double")
        def score_quality(strings: pa.Array) -> pa.Array:
            return pa.array(self.score_texts(TextBatch.of(strings)))

        return score_quality(sanitize_utf8(text))

    def label_lines(self, text: Column | str) -> Column:
        """Return each non-blank line's zero-based number, byte length, probability and label."""

        @F.arrow_udf(
            "array<struct<line: long, length: long, p_good: double, good: boolean>>"
        )
        def predict_line_labels(strings: pa.Array) -> pa.Array:
            parts = []
            for _, texts in TextBatch.of(strings).slices():
                lines = _extract_line_features(texts)
                p_good = self._marginals(lines)
                columns = [lines.numbers, lines.lengths, p_good, p_good >= 0.5]
                labels = pa.StructArray.from_arrays(
                    columns, ["line", "length", "p_good", "good"]
                )
                parts.append(pa.ListArray.from_arrays(lines.offsets, labels))
            return pa.concat_arrays(parts)

        return predict_line_labels(sanitize_utf8(text))

    def score_texts(self, texts: TextBatch) -> np.ndarray:
        scores = np.zeros(len(texts))
        for rows, batch in texts.slices():
            lines = _extract_line_features(batch)
            doc_indices = offsets_to_group_ids(lines.offsets)
            weighted_sums = np.bincount(
                doc_indices, lines.lengths * self._marginals(lines), len(batch)
            )
            scores[rows] = weighted_sums / np.bincount(
                doc_indices, lines.lengths, len(batch)
            ).clip(1)
        return scores.clip(0, 1)

    def _marginals(self, lines: LineBatch) -> np.ndarray:
        # Each line contributes to the emission scores of itself, the next line and the previous one.
        contributions = lines.features @ self.weights.reshape(3, -1).T
        emissions = _with_neighbour_features(contributions, lines.offsets)[:, ::4].sum(
            axis=1
        )
        return forward_backward(emissions, self.transitions, lines.offsets).good


def fit_quality_model(
    sample: TrainingSample, *, penalty: float = 1.0, seed: int = 0
) -> QualityModel:
    """Fit the CRF to texts labelled good (1) or bad (0) by L2-regularised maximum likelihood.

    Each line inherits its text's label. Because labels never change within a text, training
    sequences are spliced from short runs of lines from different texts, so the model also learns to
    detect a bad passage in a good document. With no training data, every line scores 0.5.
    """
    batches = [_extract_line_features(texts) for _, texts in sample.texts.slices()]
    if not sum(len(batch.lengths) for batch in batches):
        return QualityModel(np.zeros(3 * _NUM_FEATURES), np.zeros((2, 2)))
    offsets = counts_to_offsets(
        np.concatenate([np.diff(batch.offsets) for batch in batches])
    )
    run_ids = np.cumsum(offsets_to_positions(offsets) % _SPLICED_LINES == 0) - 1
    order = np.argsort(
        np.random.default_rng(seed).random(run_ids[-1] + 1)[run_ids], kind="stable"
    )
    chain_offsets = np.append(np.arange(0, len(order), _CHAIN_LINES), len(order))
    features = _with_neighbour_features(
        np.concatenate([batch.features for batch in batches])[order], chain_offsets
    )
    labels = sample.labels[offsets_to_group_ids(offsets)][order].astype(np.int64)
    non_initial = np.flatnonzero(offsets_to_positions(chain_offsets))
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = (features @ params[4:].astype(np.float32)).astype(np.float64)
        marginals = forward_backward(emissions, params[:4].reshape(2, 2), chain_offsets)
        loss = marginals.log_total - emissions @ labels - params[:4] @ transition_counts
        residuals = (marginals.good - labels).astype(np.float32)
        gradient = np.concatenate(
            [marginals.pairs.ravel() - transition_counts, residuals @ features]
        )
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    best_params = minimise(objective, 4 + features.shape[1], steps=60)
    return QualityModel(best_params[4:], best_params[:4].reshape(2, 2))


class ChainMarginals(NamedTuple):
    """Per-line P(good), expected transition counts, and the log partition function."""

    good: np.ndarray
    pairs: np.ndarray
    log_total: float


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> ChainMarginals:
    """Compute exact marginals of binary chains; ``emissions`` are log-potentials for good."""
    n_preceding = offsets_to_positions(offsets)
    n_following = np.repeat(np.diff(offsets), np.diff(offsets)) - n_preceding - 1
    log_potentials = transitions[:, :, None] * (n_preceding > 0)
    log_potentials[:, 1] += emissions
    log_scales = log_potentials.max(axis=(0, 1))
    potentials = np.exp((log_potentials - log_scales).clip(-200))

    prefixes, prefix_scales = _compute_prefix_products(
        potentials, log_scales, n_preceding
    )
    reversed_potentials = potentials.transpose(1, 0, 2)[:, :, ::-1]
    suffixes, _ = _compute_prefix_products(
        reversed_potentials, log_scales[::-1], n_following[::-1]
    )
    forward = prefixes[0]
    backward = np.where(
        n_following > 0, np.roll(suffixes.sum(axis=0)[:, ::-1], -1, axis=1), 1.0
    )

    unary = forward * backward
    pairwise = np.roll(forward, 1, axis=1)[:, None] * potentials * backward[None]
    log_partitions = np.log(forward.sum(axis=0)) + prefix_scales
    return ChainMarginals(
        unary[1] / unary.sum(axis=0),
        pairwise @ ((n_preceding > 0) / pairwise.sum(axis=(0, 1))),
        log_partitions[n_following == 0].sum(),
    )


def _compute_prefix_products(
    matrices: np.ndarray, log_scales: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled prefix products of each chain's 2x2 matrices and their log scales.

    The scan doubles its span on each pass, so a text with a million lines takes 20 passes.
    """
    products = matrices.copy()
    log_scales = log_scales.copy()
    span = 1
    while span <= positions.max(initial=0):
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        norm = combined.sum(axis=(0, 1))
        in_same_chain = positions[span:] >= span
        np.copyto(right, combined / norm, where=in_same_chain)
        log_scales[span:] += (log_scales[:-span] + np.log(norm)) * in_same_chain
        span *= 2
    return products, log_scales


def _with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, reusing a line's own at chain boundaries."""
    chain_ids = offsets_to_group_ids(offsets)
    line_indices = np.arange(len(features))
    previous = np.maximum(line_indices - 1, offsets[chain_ids])
    following = np.minimum(line_indices + 1, offsets[chain_ids + 1] - 1)
    return np.hstack([features, features[previous], features[following]])


def _extract_line_features(texts: TextBatch) -> LineBatch:
    """Extract vocabulary-independent character and word statistics for each non-blank line."""
    classes = texts.classes(_CHAR_CLASS_TABLE)
    words = texts.words(classes != _SPACE)
    line_boundaries = np.union1d(
        texts.offsets, np.flatnonzero(texts.data == ord("\n")) + 1
    )
    word_offsets = np.searchsorted(words.starts, line_boundaries)
    non_blank = np.flatnonzero(np.diff(word_offsets))
    first_words = word_offsets[non_blank]
    word_counts = np.diff(word_offsets)[non_blank]
    starts = words.starts[first_words]
    ends = words.ends[first_words + word_counts - 1]
    offsets = np.searchsorted(starts, texts.offsets)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_words, dtype=np.int64) / word_counts

    def compute_byte_ratio(char_class: int) -> np.ndarray:
        positions = np.flatnonzero(classes == char_class)
        return (
            np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
        ) / (ends - starts)

    codes, _ = words.dictionary()
    doc_word_hashes = mix64(
        ((offsets_to_group_ids(words.offsets) << 32) + codes + 1).astype(np.uint64)
    )
    word_lengths = words.ends - words.starts
    ratios = [
        *map(compute_byte_ratio, (_UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL)),
        average_over_words((word_lengths <= 3) & (classes[words.starts] == _LOWER)),
        average_over_words(classes[words.ends - 1] == _SYMBOL),
        average_over_words(
            (doc_word_hashes == np.roll(doc_word_hashes, 1))
            & (offsets_to_positions(words.offsets) > 0)
        ),
        average_over_words(
            pd.Index(window_hashes(doc_word_hashes, words.room(), 3)).duplicated()
        ),
    ]
    shape_features = [
        np.ones(len(starts)),
        np.log(word_counts).clip(max=6) / 3,
        1 / word_counts,
        np.log(average_over_words(word_lengths)).clip(max=4) / 2,
        classes[starts] == _UPPER,
        classes[ends - 1] == _STOP,
        classes[ends - 1] == _SYMBOL,
    ]
    features = np.column_stack([*ratios, *np.sqrt(ratios), *shape_features]).astype(
        np.float32
    )
    line_numbers = (
        non_blank
        - np.searchsorted(line_boundaries, texts.offsets)[offsets_to_group_ids(offsets)]
    )
    return LineBatch(features, line_numbers, ends - starts, offsets)
