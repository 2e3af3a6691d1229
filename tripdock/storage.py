"""File operations that Spark does not expose, using the session's Hadoop file systems."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Stores that implement rename as a copy followed by a delete.
_OBJECT_STORES = ("gs", "s3", "s3a")


def is_hidden(name: str) -> bool:
    """Return whether Spark skips this name as a hidden or marker file."""
    is_marker = name.startswith((".", "_metadata", "_common_metadata"))
    return (
        is_marker
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


class Storage:
    """Wrapper around the Hadoop file system for ``uri``. Paths are never expanded as globs."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(uri).getFileSystem(hadoop_conf)
        self._private_folders: set[str] = set()

    def qualify(self, uri: str) -> str:
        """Return the fully qualified URI, ``scheme://bucket/path``, without a trailing slash."""
        qualified = self._fs.makeQualified(self._path(uri)).toUri()
        return f"{qualified.getScheme()}://{qualified.getAuthority() or ''}{qualified.getPath().rstrip('/')}"

    def exists(self, uri: str) -> bool:
        return self._fs.exists(self._path(uri))

    def is_folder(self, uri: str) -> bool:
        return self._fs.isDirectory(self._path(uri))

    def names(self, folder: str) -> Iterator[str]:
        """Yield the non-hidden names in ``folder``, or nothing if it does not exist."""
        try:
            entries = self._fs.listStatusIterator(self._path(folder))
            while entries.hasNext():
                if not is_hidden(name := entries.next().getPath().getName()):
                    yield name
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, uri: str) -> str:
        stream = self._fs.open(self._path(uri))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, uri: str, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path(uri), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_once(self, uri: str, text: str, *, drafts: str) -> None:
        """Atomically write the only file in a new folder, unless another run already did.

        Object store writes are already atomic. On other file systems, the file is staged under
        ``drafts`` and its folder is renamed into place: a file rename can overwrite an existing
        file, but a folder rename never replaces a non-empty folder.
        """
        if self._fs.getUri().getScheme() in _OBJECT_STORES:
            try:
                self.write_text(uri, text)
            except Py4JJavaError:
                if not self.exists(uri):
                    raise
            return
        folder, name = posixpath.split(uri)
        staging_folder = self.make_private_folder(drafts, "draft")
        self.write_text(f"{staging_folder}/{name}", text)
        self.make_folder(posixpath.dirname(folder))
        self.move(staging_folder, folder)
        self.discard(staging_folder)

    def move(self, source: str, destination: str) -> None:
        """Rename ``source``, ignoring failure if another run already created ``destination``."""
        try:
            moved = self._fs.rename(self._path(source), self._path(destination))
        except Py4JJavaError:
            if not self.exists(destination):
                raise
            return
        if not moved and not self.exists(destination):
            raise OSError(f"could not move {source} to {destination}")

    def make_private_folder(self, parent: str, prefix: str) -> str:
        """Create a unique folder ``parent/prefix.<random>`` and return its path."""
        folder = f"{parent}/{prefix}.{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._private_folders.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a private folder created by this instance; raise for any other path."""
        self._private_folders.remove(folder)
        self._fs.delete(self._path(folder), True)
