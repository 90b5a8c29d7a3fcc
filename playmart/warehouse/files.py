"""File utilities for any storage that Spark can read, built on the Hadoop FileSystem API."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

_own_folders: set[str] = set()


class GuardedFileSystem:
    """A wrapper around the Hadoop file system for `location` that restricts deletes.

    It only deletes directories allocated by this process, so no argument, configuration or input
    data can cause it to delete unrelated files.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def parent_path(self, path: str) -> str:
        """Return the absolute path of the parent directory of `path`, without scheme or host."""
        qualified = self._fs.makeQualified(self._path(path))
        return (qualified.getParent() or qualified).toUri().getPath()

    def names(self, directory: str) -> list[str]:
        """List the entry names in `directory`, non-recursively and in sorted order."""
        entries = self._fs.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Write a small file atomically by renaming a temporary file. Return False if `path` exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        published = not self.exists(path) and self._fs.rename(
            temp_path, self._path(path)
        )
        if not published:
            self._fs.delete(temp_path, False)
        return published

    def new_folder(self, parent: str, prefix: str = "") -> str:
        """Allocate a unique directory path under `parent` that :meth:`discard` is allowed to delete."""
        directory = f"{parent}/{prefix}{uuid4().hex}"
        _own_folders.add(directory)
        return directory

    def discard(self, directory: str) -> bool:
        """Delete `directory` if :meth:`new_folder` allocated it or its parent. Return whether it was deleted.

        Deleting the last subdirectory of an allocated parent also deletes the parent.
        """
        parent = directory.rpartition("/")[0]
        if not _own_folders & {directory, parent}:
            return False
        self._fs.delete(self._path(directory), True)
        if directory in _own_folders:
            _own_folders.difference_update(
                [path for path in list(_own_folders) if path.startswith(directory)]
            )
        elif all(name.startswith("_") for name in self.names(parent)):
            self.discard(parent)
        return True
