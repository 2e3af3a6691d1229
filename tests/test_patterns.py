import pytest
from hypothesis import given
from hypothesis import strategies as st

from tripdock.sources.patterns import (
    PathPattern,
    escape_wildcards,
    has_wildcards,
    unescape,
)

FILE_NAME_STRATEGY = st.text("ab*?[]{},\\^!-é \n", min_size=1, max_size=8)


@pytest.mark.parametrize(
    ("pattern", "matching", "others"),
    [
        (
            "*.parquet",
            ["a.parquet", ".parquet", "_[x]\n.parquet"],
            ["a.PARQUET", "d/a.parquet"],
        ),
        (
            "*/fleet_*/*",
            ["b/fleet_/x", "b/fleet_1/y"],
            ["b/fleet_1", "b/fleet_1/late/y"],
        ),
        ("d*/", ["d1/x", "d2/late/x"], ["d3", "e/x", "d1/_SUCCESS", "d1/_temporary/x"]),
        ("day-?", ["day-1", "day-é"], ["day-", "day-10"]),
        ("[a-c][^x][!y]", ["bzz"], ["dzz", "bxz", "bzy"]),
        ("{a,b/c,d{1,2},}x", ["ax", "b/cx", "d2x", "x"], ["bx", "dx"]),
        (r"a\[1\]{\,,\}}*", ["a[1],", "a[1]}z"], ["a1,"]),
    ],
)
def test_glob_pattern_matches_full_paths(pattern, matching, others):
    parsed = PathPattern.of(f"gs://bucket/landing/{pattern}")
    assert parsed.root == "gs://bucket/landing/"
    assert [
        path for path in matching + others if parsed.admits(path, False)
    ] == matching


def test_glob_pattern_prunes_folders_that_cannot_contain_matches():
    pattern = PathPattern.of("/landing/*/fleet_*/*.parquet")
    folders = ["a", "a/fleet_1", "a/history", "a/fleet_1/x.parquet"]
    assert [folder for folder in folders if pattern.admits(folder, True)] == [
        "a",
        "a/fleet_1",
    ]


def test_wildcard_in_bucket_name_is_rejected():
    with pytest.raises(ValueError):
        PathPattern.of("gs://landing-*/x.parquet")


@given(FILE_NAME_STRATEGY, FILE_NAME_STRATEGY)
def test_escaped_name_matches_only_itself(name, other_name):
    escaped = escape_wildcards(name)
    assert not has_wildcards(escaped)
    assert unescape(escaped) == name
    pattern = PathPattern.of(f"/{escaped}/{escaped}")
    assert pattern.root == f"/{name}/"
    assert pattern.admits(name, False)
    assert pattern.admits(other_name, False) == (other_name == name)
