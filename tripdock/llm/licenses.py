"""Licence notice detection using an ordered set of regex rules.

A rule's pattern runs only on texts that contain its keyword. When detections overlap, the
higher-priority rule takes precedence. A detection contained in another of equal or higher priority
is suppressed, so "lesser general public license" does not also count as "general public license".
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripdock.llm.license_rules import RULES, LicenseRule
from tripdock.llm.texts import TextBatch, counts_to_offsets, sanitize_utf8

_WORD_BYTE_MASK = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)], np.uint8
)
_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "pattern": pa.string(),
        "priority": pa.int32(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


def scan_licenses(text: Column | str, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return a struct of the text's total ``n_words`` and its ``detections``, sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. They
    are joined by single spaces before matching, so punctuation and line breaks do not prevent a
    match. Each detection has its rule's ``label``, ``pattern`` and ``priority``, zero-based word
    offsets ``start`` and ``stop`` (exclusive), and a flag for whether it was ``suppressed`` by
    another detection. Ties go to the earlier rule. Null text is treated as empty. The scan runs in
    a single pass without a shuffle.
    """
    rules_by_keyword = defaultdict(list)
    for order, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(
            (order, rule, re.compile(f" (?:{rule.pattern})(?= )".encode()))
        )
    rule_groups = list(rules_by_keyword.values())

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(strings: pa.Array) -> pa.Array:
        keywords = pa.array(list(rules_by_keyword), pa.large_string())
        results = []
        for _, texts in TextBatch.of(strings).slices():
            texts = texts.ascii_lower()
            words = texts.words(_WORD_BYTE_MASK.take(texts.data))
            keyword_ids = pc.index_in(words.strings, keywords).fill_null(-1).to_numpy()
            positions = np.flatnonzero(keyword_ids >= 0)
            bounds = np.searchsorted(positions, words.offsets).tolist()
            for row, (start, stop) in enumerate(zip(words.offsets, words.offsets[1:])):
                matched_ids = set(
                    keyword_ids[positions[bounds[row] : bounds[row + 1]]].tolist()
                )
                candidates = [
                    entry
                    for keyword_id in matched_ids
                    for entry in rule_groups[keyword_id]
                ]
                detections = (
                    _match_rules(words.strings[start:stop], candidates)
                    if candidates
                    else []
                )
                results.append((int(stop - start), detections))
        return pa.array(results, _SCAN_RESULT_TYPE)

    return scan(sanitize_utf8(text))


def _match_rules(
    words: pa.Array, rules: Iterable[tuple[int, LicenseRule, re.Pattern]]
) -> list[tuple]:
    words = TextBatch.of(words)
    text = np.insert(words.data, words.offsets, ord(" ")).tobytes()
    space_offsets = counts_to_offsets(np.diff(words.offsets) + 1)
    matches = []
    for order, rule, pattern in rules:
        for match in pattern.finditer(text):
            start, stop = space_offsets.searchsorted(match.span()).tolist()
            matches.append((-rule.priority, start - stop, order, start, stop, rule))

    # For each word, track the maximum priority and end offset of unsuppressed matches covering it.
    max_priorities, max_ends = np.zeros((2, len(words)), np.int64)
    detections = []
    for _, _, _, start, stop, rule in sorted(matches):
        span = slice(start, stop)
        is_suppressed = bool(
            max_ends[start] >= stop or max_priorities[span].max() > rule.priority
        )
        if not is_suppressed:
            max_priorities[span], max_ends[span] = rule.priority, max_ends[span].clip(
                stop
            )
        detections.append(
            (rule.label, rule.pattern, rule.priority, start, stop, is_suppressed)
        )
    return sorted(detections, key=lambda detection: detection[3])
