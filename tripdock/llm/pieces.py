"""SentencePiece byte-pair encoding with seeded BPE-dropout (Provilkov et al., 2020).

The encoder keeps a priority queue of adjacent symbol pairs that merge into a piece, and pops the
highest-scoring, leftmost candidate first. A merge is dropped if a hash of the seed, the row key,
its position and its pieces falls below the dropout rate. Segmentations therefore vary across rows
and seeds, but are deterministic across task retries.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripdock.llm.texts import (
    ODD_MULTIPLIER,
    TextBatch,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    offsets_to_positions,
    sanitize_utf8,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_MERGED_SENTINEL = -1
# Maximum segment length of each bucket for vectorised merging; longer segments use a heap.
_LENGTH_BUCKETS = (4, 8, 14, 62)
_POSITION_BITS = 6
_GRID_CELLS = 1 << 17


class PieceTokenizer:
    """Encodes and decodes columns with a SentencePiece BPE model that has byte fallback.

    ``model_path`` defaults to the 32k model in the ``TOKENIZER_DIR`` directory. Only the driver
    reads the file; the vocabulary is shipped to the executors. Text is not normalised, and a
    literal "▁" is encoded with byte fallback, so every text round-trips. Invalid UTF-8 bytes
    are replaced with U+FFFD. Rows are processed independently, without a shuffle.
    """

    def __init__(self, model_path: str | None = None):
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        self.vocabulary = Vocabulary(
            sentencepiece.SentencePieceProcessor(model_file=path)
        )

    def encode(
        self,
        text: Column | str,
        key: Column | str,
        *,
        dropout: float = 0.1,
        seed: int = 0,
    ) -> Column:
        """Encode the full text as a struct of piece ``ids`` and a ``lossless`` round-trip flag.

        A ``dropout`` of 0 gives the model's standard ids, and 1 gives single characters. Rows with
        the same text and ``key``, including a null key, get the same ids. An empty text yields an
        empty array, and a null text yields null ``ids``.
        """
        if not 0 <= dropout <= 1:
            raise ValueError(f"expected a dropout rate from 0 to 1, got {dropout}")
        vocabulary = self.vocabulary

        @F.arrow_udf("ids array<int>, lossless boolean")
        def encode_pieces(strings: pa.Array, keys: pa.Array) -> pa.Array:
            parts = []
            for rows, texts in TextBatch.of(strings).slices():
                ids, offsets = vocabulary.encode(
                    texts, keys[rows].to_numpy().view(np.uint64), dropout
                )
                lossless = pc.equal(
                    vocabulary.decode(ids, offsets).to_arrow(), texts.to_arrow()
                )
                id_lists = pa.ListArray.from_arrays(
                    offsets, ids, mask=strings[rows].is_null()
                )
                parts.append(
                    pa.StructArray.from_arrays(
                        [id_lists, lossless], ["ids", "lossless"]
                    )
                )
            return pa.concat_arrays(parts)

        return encode_pieces(
            sanitize_utf8(text), F.xxhash64(F.lit(seed).cast("long"), key)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text, or null for a null array. Null or unknown ids become " ⁇ "."""
        vocabulary = self.vocabulary

        @F.arrow_udf("binary")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            offsets = counts_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            texts = vocabulary.decode(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets
            )
            return pc.if_else(
                id_lists.is_valid(), texts.to_arrow().cast(pa.binary()), None
            )

        return sanitize_utf8(decode_pieces(ids).cast("string"))


class Vocabulary:
    """Lookup tables for a model's pieces. The id ``vocab_size`` is the sentinel for "no piece"."""

    def __init__(self, model):
        self._none = vocab_size = model.vocab_size()
        self._unknown = model.unk_id()
        self._adds_space = model.normalize("a").startswith(_SPACE_MARK)
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )
        if not all(map(model.is_byte, self._byte_ids.tolist())):
            raise ValueError(
                "the model has no byte fallback, so it cannot encode every text"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_ids = {
            model.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
            for piece in range(vocab_size)
            if not any(is_special(piece) for is_special in special_checks)
        }
        surfaces = {piece: text.encode() for text, piece in piece_ids.items()}
        surfaces |= {
            piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids.tolist())
        }
        surfaces[self._unknown] = " ⁇ ".encode()
        self._surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in range(vocab_size)], pa.large_binary()
        )
        self._lengths = np.ones(vocab_size + 1, np.int32)
        self._lengths[list(piece_ids.values())] = list(map(len, piece_ids))
        scores = [*map(model.get_score, range(vocab_size)), -np.inf]
        self._ranks = np.unique(np.negative(scores), return_inverse=True)[1].astype(
            np.int32
        )

        char_ids = {
            ord(text): piece for text, piece in piece_ids.items() if len(text) == 1
        }
        self._characters = np.full(max(char_ids) + 2, vocab_size, np.int32)
        self._characters[list(char_ids)] = list(char_ids.values())
        merges, char_bigrams = {}, set()
        for text, piece in piece_ids.items():
            for split in range(1, len(text)):
                if text[:split] in piece_ids and text[split:] in piece_ids:
                    merges[
                        self._pair(piece_ids[text[:split]], piece_ids[text[split:]])
                    ] = piece
                    char_bigrams.add(
                        self._pair(piece_ids[text[split - 1]], piece_ids[text[split]])
                    )
        self._merges = merges
        self._pairs = pd.Index(list(merges))
        self._pieces_of_pairs = np.array([*merges.values(), vocab_size], np.int32)
        self._neighbours = pd.Index(sorted(char_bigrams))

    def encode(
        self, texts: TextBatch, keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids of all texts and the per-text offsets."""
        if self._adds_space:
            is_non_empty = np.diff(texts.offsets) > 0
            data = np.insert(texts.data, texts.offsets[:-1][is_non_empty], ord(" "))
            texts = TextBatch(data, texts.offsets + counts_to_offsets(is_non_empty))
        code_points, char_starts = texts.characters()
        offsets = np.searchsorted(char_starts, texts.offsets)
        symbols = self._characters.take(code_points, mode="clip")
        salts = (
            keys[offsets_to_group_ids(offsets)]
            + offsets_to_positions(offsets).view(np.uint64) * ODD_MULTIPLIER
        )
        threshold = round(dropout * (1 << 32))

        # A merge cannot span a character bigram that occurs in no piece, so each text splits
        # into short segments that can be merged independently.
        is_boundary = np.ones(len(symbols) + 1, bool)
        bigrams = self._pair(symbols[:-1].astype(np.int64), symbols[1:])
        is_boundary[1:-1] = self._neighbours.get_indexer(bigrams) < 0
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for lower, upper in zip((1, *_LENGTH_BUCKETS), _LENGTH_BUCKETS):
            bucket = np.flatnonzero((lengths > lower) & (lengths <= upper))
            for batch_start in range(0, len(bucket), _GRID_CELLS // upper):
                batch = bucket[batch_start : batch_start + _GRID_CELLS // upper]
                self._merge_side_by_side(
                    symbols, salts, starts[batch], lengths[batch], threshold
                )
        for segment in np.flatnonzero(lengths > _LENGTH_BUCKETS[-1]):
            span = slice(boundaries[segment], boundaries[segment + 1])
            symbols[span] = self._merge_by_heap(
                symbols[span].tolist(), salts[span].tolist(), threshold
            )

        ids = np.full(len(texts.data), _MERGED_SENTINEL, np.int32)
        ids[char_starts] = symbols
        is_byte_fallback = (symbols == self._none).repeat(
            np.diff(char_starts, append=len(ids))
        )
        ids[is_byte_fallback] = self._byte_ids[texts.data[is_byte_fallback]]
        piece_starts = np.flatnonzero(ids != _MERGED_SENTINEL)
        return ids[piece_starts], np.searchsorted(piece_starts, texts.offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> TextBatch:
        ids = np.where((ids >= 0) & (ids < self._none), ids, self._unknown)
        pieces = TextBatch.of(self._surfaces.take(ids))
        texts = TextBatch(pieces.data, pieces.offsets[offsets])
        if not self._adds_space:
            return texts
        text_starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        keep_mask = np.ones(len(texts.data), bool)
        keep_mask[text_starts] = texts.data[text_starts] != ord(" ")
        return texts.keeping(keep_mask)

    def _pair(self, left, right):
        return left * (self._none + 1) + right

    def _is_skipped(self, salt, left, piece, threshold: int):
        return mix64(salt ^ self._pair(left, piece)) >> 32 < threshold

    def _merge_side_by_side(
        self,
        symbols: np.ndarray,
        salts: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        threshold: int,
    ) -> None:
        """Apply BPE merges to a batch of segments in place, one candidate per segment per step.

        Each segment is a grid column, padded with an empty cell above and below. A candidate's
        priority is stored in its left symbol's cell: rank in the high bits, row in the low bits.
        """
        n_columns = len(starts)
        rows = np.arange(lengths.max() + 2, dtype=np.int32)[:, None]
        valid_cells = np.flatnonzero((rows > 0) & (rows <= lengths))
        positions = (starts + rows - 1).ravel()
        grid = np.full(len(positions), self._none, np.int64)
        grid[valid_cells] = symbols[positions[valid_cells]]
        prev_cells = np.arange(len(grid)) - n_columns
        pieces = np.full(len(grid), self._none, np.int32)
        no_merge = self._ranks[self._none] << _POSITION_BITS
        priorities = np.full(len(grid), no_merge, np.int32)

        def update_candidates(left: np.ndarray, right: np.ndarray) -> None:
            merged_ids = self._pieces_of_pairs[
                self._pairs.get_indexer(self._pair(grid[left], grid[right]))
            ]
            pieces[left] = merged_ids
            priorities[left] = (
                self._ranks.take(merged_ids) << _POSITION_BITS
            ) + left // n_columns

        update_candidates(valid_cells, valid_cells + n_columns)
        while True:
            best = priorities.reshape(-1, n_columns).min(axis=0)
            active = np.flatnonzero(best < no_merge)
            if not len(active):
                break
            cells = (best[active] & ((1 << _POSITION_BITS) - 1)).astype(
                np.int64
            ) * n_columns + active
            priorities[cells] = no_merge
            candidates = grid[cells].view(np.uint64), pieces[cells].astype(np.uint64)
            cells = cells[
                ~self._is_skipped(salts[positions[cells]], *candidates, threshold)
            ]
            right_cells = cells + self._lengths[grid[cells]] * np.int64(n_columns)
            grid[cells], grid[right_cells], priorities[right_cells] = (
                pieces[cells],
                _MERGED_SENTINEL,
                no_merge,
            )
            next_cells = cells + self._lengths[grid[cells]] * np.int64(n_columns)
            prev_cells[next_cells] = cells
            update_candidates(
                np.concatenate([prev_cells[cells], cells]),
                np.concatenate([cells, next_cells]),
            )
        symbols[positions[valid_cells]] = grid[valid_cells]

    def _merge_by_heap(
        self, symbols: list[int], salts: list[int], threshold: int
    ) -> list[int]:
        """Apply BPE merges to one long segment using a heap, in near-linear time."""
        lengths = [1] * len(symbols)
        prev_positions = list(range(-1, len(symbols)))
        heap = []

        def push_candidate(left: int) -> None:
            right = left + lengths[left]
            if left >= 0 and right < len(symbols):
                piece = self._merges.get(self._pair(symbols[left], symbols[right]))
                if piece is not None:
                    stop = right + lengths[right]
                    heapq.heappush(
                        heap, (int(self._ranks[piece]), left, right, stop, piece)
                    )

        for position in range(len(symbols)):
            push_candidate(position)
        while heap:
            _, left, right, stop, piece = heapq.heappop(heap)
            is_current = (
                left + lengths[left] == right and right + lengths[right] == stop
            )
            if is_current and not self._is_skipped(
                salts[left], symbols[left], piece, threshold
            ):
                symbols[left], symbols[right] = piece, _MERGED_SENTINEL
                lengths[left], lengths[right], prev_positions[stop] = (
                    stop - left,
                    0,
                    left,
                )
                push_candidate(prev_positions[left])
                push_candidate(left)
        return symbols
