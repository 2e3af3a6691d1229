import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import get_executed_plan
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tripdock.llm import scan_licenses
from tripdock.llm.license_rules import RULES, LicenseRule
from tripdock.llm.queries import document_licenses

LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: Apache-2.0": ["apache"],
    "the GNU Lesser\n * General Public License, version 2": ["lgpl"],
    "GNU Affero General Public License or the General Public License": ["agpl", "gpl"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "All rights reserved. Redistribution and use in source and binary forms, with or without "
    "modification, are permitted": ["proprietary", "bsd"],
    "Tous droits réservés": ["proprietary"],
    "Submit license plates; the general public took artistic license at MIT.": [],
}


def winners(scan):
    return [
        detection.label for detection in scan.detections if not detection.suppressed
    ]


def run_license_scan(spark, texts, *rules):
    docs = with_conflicting_columns(make_docs_df(spark, texts), "detections")
    return [
        row[1]
        for row in sorted(
            docs.select("doc_id", scan_licenses("text", *rules)).collect()
        )
    ]


def base_findings(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = {
        b"mit license": "mit",
        b"apache license": "apache",
        b"general public license": "gpl",
    }
    matches = {
        start: label
        for phrase, label in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    position_bounds = min(matches, default=None), max(matches, default=None)
    return (
        len(words),
        len(matches),
        *position_bounds,
        ",".join(sorted(set(matches.values()))),
    )


def test_most_specific_notice_takes_precedence(spark):
    assert list(map(winners, run_license_scan(spark, LICENSE_NOTICE_CASES))) == list(
        LICENSE_NOTICE_CASES.values()
    )


def test_resolves_overlaps_by_priority_then_containment_then_order(spark):
    rules = [
        LicenseRule(10, "long but weak", "c", "a b c d"),
        LicenseRule(20, "inside", "e", "e"),
        LicenseRule(20, "first", "d", "d e f"),
        LicenseRule(20, "second", "d", "d e f"),
        LicenseRule(20, "overlapping", "g", "f g"),
        LicenseRule(5, "freed", "a", "a b"),
        LicenseRule(99, "gated", "z", "a"),
    ]
    [scan] = run_license_scan(spark, ["A b, c-d e f g"], rules)
    assert (winners(scan), len(scan.detections)) == (
        ["freed", "first", "overlapping"],
        6,
    )


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_no_rule_can_match_without_its_keyword(data):
    assert len(set(RULES)) == len(RULES) > 200
    for rule in RULES:
        assert rule.keyword in data.draw(
            st.from_regex(rule.pattern, fullmatch=True)
        ).split(" ")


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_base_phrase_detections_match_naive_search(spark, data_root, tmp_path, corpus):
    texts = {
        "sample": [
            row["text"] for row in read_sample_rows(data_root / "sf0.01", "documents")
        ],
        "odd": [
            *EDGE_CASE_TEXTS,
            *LICENSE_NOTICE_CASES,
            "MIT\0License " * 20_000,
            "émit license",
            "mit license",
        ]
        * 2,
        "empty": [],
    }[corpus]
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = document_licenses(spark, str(tmp_path))
    assert (
        get_executed_plan(result).count("EvalPython"),
        "Exchange" in get_executed_plan(result),
    ) == (1, False)
    rows = sorted(result.collect())
    assert [tuple(row[1:6]) for row in rows] == list(map(base_findings, texts))
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0
