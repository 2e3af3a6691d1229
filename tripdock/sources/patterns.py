"""Glob patterns for input URIs in Spark syntax: ``*``, ``?``, ``[a-c]``, ``[^a]`` and ``{a,b}``.

Wildcards never match a slash, and a backslash escapes the next character. A pattern matches
files; with a trailing slash it matches folders and selects all non-hidden files under them.
"""

from __future__ import annotations

import glob
import re
from dataclasses import dataclass
from fnmatch import fnmatchcase

from tripdock.errors import SKIPPED
from tripdock.storage import is_hidden

_ESCAPED_CHAR_RE = re.compile(r"\\(.)", re.DOTALL)
_ESCAPED_OR_BRACES_RE = re.compile(r"\\.|\{((?:\\.|[^{}\\])*)\}", re.DOTALL)
_BRACE_ALTERNATIVE_RE = re.compile(r"((?:\\.|[^,\\])*),", re.DOTALL)
_ESCAPED_OR_NEGATION_RE = re.compile(r"\\(.)|\[\^", re.DOTALL)


def escape_wildcards(uri: str) -> str:
    """Escape glob metacharacters so that ``uri`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


def unescape(pattern: str) -> str:
    return _ESCAPED_CHAR_RE.sub(r"\1", pattern)


def has_wildcards(pattern: str) -> bool:
    return any(character in "*?[{" for character in _ESCAPED_CHAR_RE.sub("", pattern))


def _expand_braces(pattern: str) -> list[str]:
    for match in _ESCAPED_OR_BRACES_RE.finditer(pattern):
        if match[1] is not None:
            prefix, suffix = pattern[: match.start()], pattern[match.end() :]
            alternatives = _BRACE_ALTERNATIVE_RE.findall(match[1] + ",")
            return [
                p for alt in alternatives for p in _expand_braces(prefix + alt + suffix)
            ]
    return [pattern]


def _to_fnmatch_pattern(step: str) -> str:
    return _ESCAPED_OR_NEGATION_RE.sub(
        lambda m: glob.escape(m[1]) if m[1] else "[!", step
    )


@dataclass(frozen=True)
class PathPattern:
    """A glob split into a literal root folder and the path segments of each brace expansion."""

    root: str
    alternatives: tuple[tuple[str, ...], ...]

    @classmethod
    def of(cls, pattern: str) -> PathPattern:
        segments = pattern.split("/")
        root_depth = next(
            (i for i, segment in enumerate(segments) if has_wildcards(segment)),
            len(segments) - 1,
        )
        root = unescape("/".join(segments[:root_depth])) + "/" if root_depth else "./"
        if root.endswith("://"):
            raise ValueError(f"a bucket name cannot hold wildcards: {pattern}")
        suffixes = _expand_braces("/".join(segments[root_depth:]))
        return cls(
            root,
            tuple(
                tuple(map(_to_fnmatch_pattern, suffix.split("/")))
                for suffix in suffixes
            ),
        )

    def admits(self, path: str, is_folder: bool, *, markers: bool = False) -> bool:
        """Return whether root-relative ``path`` is a matching file or a folder that may contain one."""
        parts = path.split("/")
        return any(
            _matches_segments(globs, parts, is_folder, markers)
            for globs in self.alternatives
        )

    def label(self, path: str, size: int | None) -> str | None:
        """Return "" for a match, ``skipped`` for a hidden path in a matched folder, else None."""
        if self.admits(path, size is None):
            return ""
        return SKIPPED if self.admits(path, size is None, markers=True) else None


def _matches_segments(
    globs: tuple[str, ...], parts: list[str], is_folder: bool, markers: bool
) -> bool:
    *folder_globs, file_glob = globs
    if not all(map(fnmatchcase, parts, folder_globs)):
        return False
    remaining = parts[len(folder_globs) :]
    if not remaining:
        return is_folder
    if not file_glob:
        return markers or not any(map(is_hidden, remaining))
    return (
        not is_folder and len(remaining) == 1 and fnmatchcase(remaining[0], file_glob)
    )
