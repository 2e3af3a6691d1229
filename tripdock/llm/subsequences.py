"""Gap-weighted subsequence kernel on words (Lodhi et al., 2002) and its Nyström feature map.

Word similarity is based on shared three-character subsequences, including the start and end
markers. An occurrence's weight is multiplied by the decay factor for each skipped character, so
insertions weaken a match without breaking it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripdock.llm.texts import (
    TextBatch,
    counts_to_offsets,
    offsets_to_group_ids,
    offsets_to_positions,
)

_ALPHABET_SIZE = 64
_START, _END, _RARE, _FIRST_LETTER = range(4)
_WIDTH = 20
_STRIDE = 8
_BATCH_ROWS = 1024


class SymbolSequences(NamedTuple):
    """Symbol sequences stored as fixed-width rows, with the valid length of each row."""

    symbols: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> SymbolSequences:
        return SymbolSequences(self.symbols[indices], self.lengths[indices])

    def by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(row indices, symbols)`` batches bucketed by length, one sequence per column."""
        for length in np.unique(self.lengths):
            bucket_rows = np.flatnonzero(self.lengths == length)
            for start in range(0, len(bucket_rows), _BATCH_ROWS):
                rows = bucket_rows[start : start + _BATCH_ROWS]
                yield rows, np.ascontiguousarray(self.symbols[rows, :length].T)


class SubsequenceKernel:
    """Normalised subsequence kernel over the 61 most frequent characters in ``words``."""

    def __init__(self, words: pa.Array, decay: float):
        char_counts = np.bincount(TextBatch.of(words).characters()[0])
        top_chars = np.argsort(-char_counts, kind="stable")[
            : _ALPHABET_SIZE - _FIRST_LETTER
        ]
        self._alphabet = np.full(len(char_counts) + 1, _RARE, np.uint8)
        self._alphabet[top_chars] = np.arange(len(top_chars)) + _FIRST_LETTER
        self._decay = np.float32(decay)
        self._triples = {
            length: np.array(list(combinations(range(length), 3)), np.int8).T
            for length in range(3, _WIDTH + 1)
        }

    def spell(self, words: pa.Array) -> tuple[SymbolSequences, np.ndarray]:
        """Encode words as symbol sequences and return them with per-word row offsets.

        Long words are split into overlapping windows, with one row per window.
        """
        texts = TextBatch.of(words)
        code_points, byte_offsets = texts.characters()
        bounds = np.searchsorted(byte_offsets, texts.offsets)
        word_lengths = np.diff(bounds) + 2
        markers = np.tile(np.array([_START, _END], np.uint8), len(word_lengths))
        symbols = np.insert(
            self._alphabet.take(code_points, mode="clip"),
            bounds.repeat(2)[1:-1],
            markers,
        )
        offsets = counts_to_offsets(
            1 + ((word_lengths - _WIDTH).clip(0) + _STRIDE - 1) // _STRIDE
        )
        word_ids = offsets_to_group_ids(offsets)
        window_starts = offsets_to_positions(offsets) * _STRIDE
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(symbols, (0, _WIDTH)), _WIDTH
        )
        lengths = np.minimum(word_lengths[word_ids] - window_starts, _WIDTH)
        return (
            SymbolSequences(
                windows[counts_to_offsets(word_lengths)[word_ids] + window_starts],
                lengths,
            ),
            offsets,
        )

    def norms(self, sequences: SymbolSequences) -> np.ndarray:
        """Compute the norm ``sqrt(K(x, x))`` of each sequence using dynamic programming."""
        squared_norms = np.zeros(len(sequences.lengths), np.float32)
        for rows, symbols in sequences.by_length():
            positions = np.arange(len(symbols), dtype=np.float32)
            gap_weights = np.tril(
                self._decay ** (positions[:, None] - positions - 1).clip(0), -1
            )
            dp = matches = (symbols[:, None] == symbols).astype(np.float32)
            for _ in range(2):
                dp = matches * (gap_weights @ np.tensordot(gap_weights, dp, 1))
            squared_norms[rows] = dp.sum(axis=(0, 1))
        return np.sqrt(squared_norms)

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-column subsequence IDs and the gap weight for each triple of positions."""
        first, second, third = self._triples[len(symbols)]
        symbols = symbols.astype(np.int32)
        subsequences = (
            symbols[first] * _ALPHABET_SIZE + symbols[second]
        ) * _ALPHABET_SIZE + symbols[third]
        return subsequences, self._decay ** (third - first - 2)

    def apply(
        self, weight_table: np.ndarray, sequences: SymbolSequences, norms: np.ndarray
    ) -> np.ndarray:
        """Compute each sequence's normalised score from a lookup table of subsequence weights."""
        scores = np.zeros(len(norms), np.float32)
        for rows, symbols in sequences.by_length():
            subsequences, weights = self.occurrences(symbols)
            scores[rows] = weights @ weight_table.take(subsequences)
        return scores / norms


class NystromMap:
    """Feature map whose dot products approximate the kernel and are exact on the landmarks."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: SymbolSequences):
        self._kernel = kernel
        occurrences = [
            (rows, *kernel.occurrences(symbols))
            for rows, symbols in landmarks.by_length()
        ]
        vocabulary = np.unique(
            np.concatenate([subsequences.ravel() for _, subsequences, _ in occurrences])
        )
        self._slots = np.full(_ALPHABET_SIZE**3, len(vocabulary), np.int32)
        self._slots[vocabulary] = np.arange(len(vocabulary))
        self._profiles = np.zeros(
            (len(vocabulary) + 1, len(landmarks.lengths)), np.float32
        )
        for rows, subsequences, weights in occurrences:
            np.add.at(
                self._profiles, (self._slots[subsequences], rows), weights[:, None]
            )
        self._profiles /= kernel.norms(landmarks)
        eigvals, eigvecs = np.linalg.eigh(
            self.similarities(landmarks).astype(np.float64)
        )
        is_significant = eigvals > 1e-4
        self._whitening = (
            eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])
        ).astype(np.float32)

    def similarities(self, sequences: SymbolSequences) -> np.ndarray:
        """Compute the kernel matrix between the sequences and the landmarks."""
        dot_products = np.zeros(
            (len(sequences.lengths), self._profiles.shape[1]), np.float32
        )
        for rows, symbols in sequences.by_length():
            subsequences, weights = self._kernel.occurrences(symbols)
            for row, profile_indices in zip(rows, self._slots[subsequences.T]):
                dot_products[row] = weights @ self._profiles[profile_indices]
        return dot_products / self._kernel.norms(sequences)[:, None]

    def coordinates(self, sequences: SymbolSequences) -> np.ndarray:
        return self.similarities(sequences) @ self._whitening

    def as_table(self, weights: np.ndarray) -> np.ndarray:
        """Convert linear weights in feature space to a lookup table of subsequence weights.

        The scores are the same, but scoring cost no longer depends on the number of landmarks.
        """
        return (self._profiles @ (self._whitening @ weights.astype(np.float32)))[
            self._slots
        ]
