"""Benchmark decontamination that also detects questions with substituted numbers, names and units.

Texts are normalised to templates by replacing each number, name and unit with a typed placeholder
(a slot). Document token windows are hash-joined with benchmark windows, and matches at the same
relative offset form an alignment. An alignment is accepted if its slot bindings are consistent:
values in the benchmark item must map one-to-one to values in the document, within the tolerance
set by ``Overlap.min_consistency``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdock.cluster import pin
from tripdock.llm.joins import broadcast_if_small, salted_join
from tripdock.llm.texts import (
    TextBatch,
    build_char_class_table,
    hash_strings,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    offsets_to_positions,
    sanitize_utf8,
    window_hashes,
)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
""".split()

# Units of length, mass, volume, time, speed, temperature, money and data, in the singular.
UNITS = """
    mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches
    foot feet ft yard mile mg kg milligram gram kilogram ounce oz pound lb ton tonne ml milliliter
    millilitre liter litre cup pint quart gallon second minute hour day week month year mph kph
    degree celsius fahrenheit kelvin cent dollar euro yen rupee usd eur gbp percent byte kb mb gb
    $ € £ ¥ % °
""".split()

# Common English sentence openers, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """
    a after all an and answer are as at before but by calculate can compute did do does each every
    find for from given he her his how i if in is it its let of on question she since so solve
    suppose that the their then there these they this to was we what when where which while who why
    with you
""".split()

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_SEPARATOR, _LETTER, _DIGIT, _SIGN = range(4)
_FILTER_BITS = 27
_MIN_FIXED_WORDS = 3
_WINDOW_SCHEMA = (
    "id long, version int, key long, position int, slots array<long>, length int"
)


def _classify_character(character: str, category: str) -> int:
    if category[0] in "LMN":
        return _DIGIT if category[0] == "N" else _LETTER
    return _SIGN if character in UNITS else _SEPARATOR


_CHAR_CLASS_TABLE = build_char_class_table(_classify_character)


class Overlap(NamedTuple):
    """Thresholds for deciding whether a document leaks a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` tokens or a
    ``min_share`` fraction of the item. Items shorter than the window must match in full. Items
    with fewer than ``shortest_item`` tokens are ignored because such phrases are too common.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.8
    shortest_item: int = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: Overlap = Overlap(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item from ``benchmark (item_id, text)``.

    Each row has both IDs, ``matched_tokens``, ``share`` (the fraction of the item matched) and
    ``reparameterised`` (whether any slot value differs). Matching ignores case and punctuation.
    Null or empty texts and rows with a null ID never match, duplicate rows count once, and other
    columns are ignored.

    The corpus scan only emits windows that pass a 16 MB bitmap filter of the benchmark's hashes.
    """
    allowed_widths = range(
        min(thresholds.shortest_item, thresholds.window), thresholds.window + 1
    )
    item_windows = pin(
        _extract_windows(benchmark.select("item_id", "text"), thresholds.window, None)
    )
    item_windows = item_windows.filter(F.size("slots") >= allowed_widths.start)
    item_widths = sorted(
        width for [width] in item_windows.select(F.size("slots")).distinct().collect()
    )
    prefilter = docs.sparkSession.sparkContext.broadcast(
        (item_widths, _build_bitmap_filter(item_windows))
    )
    doc_windows = pin(
        _extract_windows(
            docs.select(id_column, text_column), thresholds.window, prefilter
        )
    )

    item_windows = item_windows.selectExpr(
        "key", "id AS item_id", "position AS first", "slots AS item_slots", "length"
    )
    tokens = salted_join(
        doc_windows.drop("length"), item_windows, ["key"], "id"
    ).select(
        "*", F.posexplode(F.arrays_zip("item_slots", "slots")).alias("step", "binding")
    )
    binding = F.when(F.col("binding.item_slots").isNotNull(), F.col("binding"))
    offset = F.col("position") - F.col("first")
    alignments = tokens.groupBy("id", "version", "item_id", "length", offset).agg(
        F.collect_set(F.col("first") + F.col("step")).alias("covered"),
        F.collect_set(binding).alias("bindings"),
    )
    distinct_counts = [
        F.size(F.array_distinct(f"bindings.{side}")) for side in ("item_slots", "slots")
    ]
    valid_alignments = alignments.filter(
        F.least(*distinct_counts) >= thresholds.min_consistency * F.size("bindings")
    )
    is_changed = F.exists("bindings", lambda pair: pair["item_slots"] != pair["slots"])
    covered_tokens = valid_alignments.select(
        "*", is_changed.alias("changed"), F.explode("covered").alias("token")
    )
    leaks = covered_tokens.groupBy("id", "item_id").agg(
        F.size(F.collect_set("token")).cast("long").alias("matched_tokens"),
        F.max("length").alias("length"),
        F.max("changed").alias("reparameterised"),
    )
    coverage = F.col("matched_tokens") / F.col("length")
    leaks = leaks.filter(
        (F.col("matched_tokens") >= thresholds.min_tokens)
        | (coverage >= thresholds.min_share)
    )
    return leaks.select(
        F.col("id").alias(id_column),
        "item_id",
        "matched_tokens",
        coverage.alias("share"),
        "reparameterised",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: Overlap = Overlap(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows of ``docs`` whose ID is flagged by ``find_leaks``, preserving the schema."""
    leaks = find_leaks(
        docs.select(id_column, text_column).toDF("doc_id", "text"),
        benchmark,
        thresholds,
    )
    contaminated_ids = broadcast_if_small(
        leaks.select(F.col("doc_id").alias(id_column)).distinct()
    )
    return docs.join(contaminated_ids, id_column, "left_anti").to(docs.schema)


class TokenBatch(NamedTuple):
    """Token hashes and types for a batch of texts, with per-text token offsets."""

    hashes: np.ndarray
    kinds: np.ndarray
    room: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> TokenBatch:
        classes = texts.classes(_CHAR_CLASS_TABLE)
        is_digit = classes == _DIGIT
        between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
        classes[between_digits[np.isin(texts.data[between_digits], list(b".,:/"))]] = (
            _DIGIT
        )
        words = texts.words(classes)
        codes, vocabulary = words.dictionary()
        lowercased = pc.utf8_lower(vocabulary)
        first_chars = pc.utf8_slice_codeunits(vocabulary, 0, 1)

        def is_in(terms: list[str]) -> pa.Array:
            return pc.is_in(lowercased, pa.array(terms, lowercased.type))

        conditions = [
            pc.or_(pc.utf8_is_numeric(first_chars), is_in(NUMBER_WORDS)),
            is_in([unit + suffix for unit in UNITS for suffix in ("", "s")]),
            pc.and_not(pc.utf8_is_upper(first_chars), is_in(SENTENCE_OPENERS)),
        ]
        kinds = np.select(
            list(map(np.asarray, conditions)), [_NUMBER, _UNIT, _NAME], _WORD
        )
        return cls(
            hash_strings(lowercased)[codes], kinds[codes], words.room(), words.offsets
        )

    def windows(
        self, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(join keys, eligibility mask, slot mask)`` for literal, then template windows.

        Literal windows catch copies where a change of case prevents name detection. Template
        windows that are nearly all placeholders are ineligible, as they would match any numeric
        table.
        """
        is_slot = self.kinds != _WORD
        all_true = np.ones(len(is_slot), bool)
        yield window_hashes(self.hashes, self.room, width), all_true, ~all_true
        template = np.where(
            is_slot, mix64(np.arange(4, dtype=np.uint64))[self.kinds], self.hashes
        )
        sizes = np.minimum(self.room, width)
        slot_prefix_sums = counts_to_offsets(is_slot)
        slot_counts = (
            slot_prefix_sums[np.arange(len(sizes)) + sizes] - slot_prefix_sums[:-1]
        )
        is_eligible = (slot_counts > 0) & (sizes - slot_counts >= _MIN_FIXED_WORDS)
        yield window_hashes(template, self.room, width), is_eligible, is_slot


def _extract_windows(texts: DataFrame, width: int, prefilter) -> DataFrame:
    """Extract token windows from ``(id, text)`` rows.

    ``slots`` holds the hash of each slot token and null for other tokens.

    If ``prefilter``, a broadcast ``(widths, bitmap)`` pair, is given, emit only windows of those
    widths that pass the bitmap filter. Otherwise, emit all windows of ``width`` tokens, treating
    a shorter text as a single window.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        widths, bitmap = prefilter.value if prefilter else ([width], None)
        for batch in batches:
            for rows, chunk in TextBatch.of(batch["text"]).slices():
                tokens = TokenBatch.of(chunk)
                for size in widths:
                    for keys, is_eligible, is_slot in tokens.windows(size):
                        is_candidate = tokens.room >= size
                        if bitmap is None:
                            is_candidate |= offsets_to_positions(tokens.offsets) == 0
                        else:
                            bit_indices = (keys >> (64 - _FILTER_BITS)).view(np.int64)
                            is_candidate &= (
                                bitmap[bit_indices >> 6] >> (bit_indices & 63)
                            ) & 1 == 1
                        starts = np.flatnonzero(is_candidate & is_eligible)
                        if len(starts):
                            yield _build_window_batch(
                                batch[rows], tokens, starts, size, keys, is_slot
                            )

    texts = texts.toDF("id", "text")
    texts = texts.select(
        F.col("id").cast("long"), F.hash("text"), sanitize_utf8("text")
    )
    return (
        texts.toDF("id", "version", "text")
        .filter("id IS NOT NULL")
        .mapInArrow(process_partition, _WINDOW_SCHEMA)
    )


def _build_window_batch(
    batch: pa.RecordBatch,
    tokens: TokenBatch,
    starts: np.ndarray,
    width: int,
    keys: np.ndarray,
    is_slot: np.ndarray,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
    offsets = counts_to_offsets(np.minimum(tokens.room[starts], width))
    token_indices = starts[offsets_to_group_ids(offsets)] + offsets_to_positions(
        offsets
    )
    slot_values = pa.array(
        tokens.hashes[token_indices].view(np.int64), mask=~is_slot[token_indices]
    )
    return pa.record_batch(
        {
            "id": batch["id"].take(row_indices),
            "version": batch["version"].take(row_indices),
            "key": keys[starts].view(np.int64),
            "position": (starts - tokens.offsets[row_indices]).astype(np.int32),
            "slots": pa.ListArray.from_arrays(offsets, slot_values),
            "length": np.diff(tokens.offsets)[row_indices].astype(np.int32),
        }
    )


def _build_bitmap_filter(windows: DataFrame) -> np.ndarray:
    """Build a fixed-size membership bitmap indexed by the high bits of each window key."""
    bit_index = F.shiftrightunsigned("key", 64 - _FILTER_BITS).alias("place")
    bitmap_words = windows.select(bit_index).groupBy(
        F.shiftright("place", 6).alias("word")
    )
    bitmap_words = bitmap_words.agg(
        F.expr("bit_or(shiftleft(1L, int(place & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap
