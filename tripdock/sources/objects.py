"""Access individual objects by literal URI from within Spark tasks.

Spark's reader takes paths from the driver rather than from a column, expands globs in them,
and skips empty files and names that begin with ``_`` or ``.``. Tasks that process a DataFrame
of object names therefore use Arrow file systems instead.
"""

from __future__ import annotations

import errno
import io
import os
import posixpath
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

import pyarrow as pa
import pyarrow.fs as pafs

_URI_RE = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)
_BUCKET_RE = re.compile(r"[A-Za-z0-9_.:@-]*")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_DISK_FILESYSTEMS = ("local", "hdfs")
MAX_CONCURRENT_REQUESTS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_with_prefetch(
    fetch: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Map ``fetch`` over ``items`` in order, prefetching because small reads are latency-bound."""
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        pending = deque()
        for item in items:
            pending.append(pool.submit(fetch, item))
            if len(pending) == MAX_CONCURRENT_REQUESTS:
                yield pending.popleft().result()
        while pending:
            yield pending.popleft().result()


def size_from_version(version: str) -> int:
    """Extract the object size from a version string returned by :meth:`ObjectStores.version`."""
    return int(version.partition("@")[0])


class StoreUnavailable(Exception):
    """A storage request failed. This does not imply that the object is missing or corrupt."""


class _ObjectReader(io.RawIOBase):
    """Distinguishes storage failures from file corruption; Arrow raises ``OSError`` for both."""

    def __init__(self, source: pa.NativeFile):
        self._source = source

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        try:
            return self._source.read(None if size < 0 else size)
        except OSError as error:
            raise StoreUnavailable(str(error)) from error

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._source.seek(offset, whence)

    def close(self) -> None:
        self._source.close()
        super().close()


class ObjectStores:
    """Per-task cache of file system connections, keyed by scheme and bucket."""

    def __init__(self) -> None:
        self._connections: dict[tuple[str, str], tuple[pafs.FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[pafs.FileSystem, str]:
        """Resolve ``uri`` to a file system and path, treating ``%`` and ``#`` as literals."""
        scheme, bucket, path = _URI_RE.fullmatch(uri).groups("")
        if (scheme, bucket) not in self._connections:
            root = f"{_ARROW_SCHEMES.get(scheme, scheme or 'file')}://{bucket}/"
            try:
                self._connections[scheme, bucket] = pafs.FileSystem.from_uri(root)
            except (OSError, pa.ArrowException) as error:
                raise StoreUnavailable(f"cannot connect to {root}: {error}") from error
        fs, prefix = self._connections[scheme, bucket]
        return fs, prefix.rstrip("/") + path

    def entries(self, folder: str) -> Iterator[tuple[str, int | None]]:
        """Yield ``(name, size)`` for each direct child of ``folder``; size is None for subfolders.

        Local listings are lazy. Arrow's other file systems can only return a full listing.
        """
        fs, path = self.locate(folder)
        if fs.type_name != "local":
            for info in fs.get_file_info(pafs.FileSelector(path, allow_not_found=True)):
                yield info.base_name, info.size if info.is_file else None
            return
        with suppress(FileNotFoundError), os.scandir(path) as dir_entries:
            for entry in dir_entries:
                with suppress(FileNotFoundError):
                    yield entry.name, None if entry.is_dir() else entry.stat().st_size

    def version(self, uri: str) -> str | None:
        """Return a version string that changes on overwrite, or None if the object is missing."""
        if not _BUCKET_RE.fullmatch(_URI_RE.fullmatch(uri)[2] or ""):
            return None
        fs, path = self.locate(uri)
        # Local and HDFS file systems would resolve ``a/../b`` or ``a//b`` to a different name.
        if fs.type_name in _DISK_FILESYSTEMS and (
            posixpath.normpath(path) != path or "\0" in path
        ):
            return None
        try:
            info = fs.get_file_info(path)
        except PermissionError:
            raise
        except OSError as error:
            if error.errno == errno.ENAMETOOLONG:
                return None
            raise StoreUnavailable(str(error)) from error
        return f"{info.size}@{info.mtime_ns}" if info.is_file else None

    def open(self, uri: str) -> io.RawIOBase:
        """Open the object as a binary stream. Raise ``PermissionError`` if access is denied."""
        fs, path = self.locate(uri)
        try:
            return _ObjectReader(fs.open_input_file(path))
        except PermissionError:
            raise
        except OSError as error:
            raise StoreUnavailable(str(error)) from error
