"""Vectorised text processing on flat arrays, avoiding per-word and per-character Python loops."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are roughly a dozen times the slice size and should fit in the CPU cache.
SLICE_BYTES = 1 << 19

ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_UINT64_MASK = (1 << 64) - 1
_MAX_BMP_CODE_POINT = 0xFFFF
_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Byte class lookup table for splitting words on ASCII whitespace.
NON_SPACE_MASK = np.array(
    [not bytes([byte]).isspace() for byte in range(256)], np.uint8
)


def mix64(value):
    """Apply the SplitMix64 finaliser to a Python integer or a ``uint64`` array."""
    value = value & _UINT64_MASK
    value = (value ^ (value >> 30)) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    value = (value ^ (value >> 27)) * 0x94D049BB133111EB & _UINT64_MASK
    return value ^ (value >> 31)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences, which Spark strings can contain, with U+FFFD."""
    return F.make_valid_utf8(text)


def build_char_class_table(classify: Callable[[str, str], int]) -> np.ndarray:
    """Build a lookup table of ``classify(character, Unicode category)`` by code point.

    The table covers the Basic Multilingual Plane. Its last entry represents all characters outside
    that plane, which are treated as symbols.
    """
    characters = map(chr, range(_MAX_BMP_CODE_POINT))
    classes = [
        classify(character, unicodedata.category(character)) for character in characters
    ]
    return np.array([*classes, classify(chr(_MAX_BMP_CODE_POINT), "So")], np.uint8)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_to_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its group."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def group_maxima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum of each group, or ``-inf`` for an empty group."""
    maxima = np.full(len(offsets) - 1, -np.inf)
    is_nonempty = np.diff(offsets) > 0
    maxima[is_nonempty] = np.maximum.reduceat(values, offsets[:-1][is_nonempty])
    return maxima


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index at which each element's value first occurs."""
    codes, _ = pd.factorize(values)
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


class TextBatch:
    """Texts in a contiguous UTF-8 buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a view of an Arrow string array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        if not len(strings):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    def slices(self, size: int = SLICE_BYTES) -> Iterator[tuple[slice, TextBatch]]:
        """Yield ``(row slice, batch)`` chunks of at most ``size`` bytes.

        Texts are never split, so a text larger than ``size`` gets its own oversized chunk.
        """
        start_row = 0
        while start_row < len(self):
            start_byte = self.offsets[start_row]
            stop_row = max(
                start_row + 1,
                np.searchsorted(self.offsets, start_byte + size, "right") - 1,
            )
            offsets = self.offsets[start_row : stop_row + 1]
            yield slice(start_row, stop_row), TextBatch(
                self.data[start_byte : offsets[-1]], offsets - start_byte
            )
            start_row = stop_row

    def ascii_lower(self) -> TextBatch:
        return TextBatch(_ASCII_LOWER.take(self.data), self.offsets)

    def keeping(self, mask: np.ndarray) -> TextBatch:
        """Filter each text to the bytes selected by ``mask``."""
        removed_counts = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return TextBatch(self.data[mask], self.offsets - removed_counts)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point and starting byte offset of each character."""
        return _decode_code_points(self.data), np.flatnonzero(
            (self.data & 0xC0) != 0x80
        )

    def classes(self, class_table: np.ndarray) -> np.ndarray:
        """Return each byte's character class, using a table from ``build_char_class_table``."""
        classes = class_table.take(self.data)
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        char_classes = class_table.take(
            _decode_code_points(self.data[non_ascii_indices]), mode="clip"
        )
        classes[non_ascii_indices] = char_classes[
            np.cumsum(self.data[non_ascii_indices] >= 0xC0) - 1
        ]
        return classes

    def words(self, classes: np.ndarray) -> WordBatch:
        """Split texts into maximal runs of same-class bytes, treating class 0 as a separator."""
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(classes[bounds[:-1]])
        starts = bounds[word_indices]
        strings = TextBatch(self.data, bounds).to_arrow().take(word_indices)
        return WordBatch(
            strings,
            starts,
            bounds[word_indices + 1],
            np.searchsorted(starts, self.offsets),
        )


class WordBatch:
    """Words from a batch of texts, with their byte spans and per-text word offsets."""

    def __init__(
        self,
        strings: pa.Array,
        starts: np.ndarray,
        ends: np.ndarray,
        offsets: np.ndarray,
    ):
        self.strings = strings
        self.starts = starts
        self.ends = ends
        self.offsets = offsets

    def dictionary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return ``(codes, vocabulary)``."""
        encoded = self.strings.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        codes, vocabulary = self.dictionary()
        return hash_strings(vocabulary)[codes]

    def room(self) -> np.ndarray:
        """Return the number of words remaining in the text at each word, including that word."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            self.offsets[-1]
        )


def window_hashes(
    hashes: np.ndarray, remaining_words: np.ndarray, width: int
) -> np.ndarray:
    """Hash the ``width``-word window starting at each word, truncated at the end of its text."""
    combined_hashes = hashes.copy()
    for shift in range(1, width):
        factor = pow(ODD_MULTIPLIER, shift, 1 << 64)
        combined_hashes[:-shift] += (
            hashes[shift:] * factor * (remaining_words[:-shift] > shift)
        )
    return mix64(combined_hashes)


def _decode_code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)
