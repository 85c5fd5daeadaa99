"""Small-file operations on any storage that Spark can access: local, ``hdfs://``, ``s3a://`` and so on.

Used for commit records, run leases and directory listings, never for table data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials and configuration.

    An instance can only delete paths generated by its own :meth:`new_path`.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_paths: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def usage(self, path: str) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or under ``path``."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str = "") -> None:
        """Write a new file. Fails if ``path`` already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, destination: str) -> None:
        """Rename a non-empty directory. Raises ``FileExistsError`` if ``destination`` already exists.

        Exactly one of several concurrent callers succeeds. Unlike a file rename, a directory rename never overwrites:
        if the destination already exists, Hadoop moves the source inside it.
        """
        src_path = self._path(source)
        dst_path = self._path(destination)
        self._fs.mkdirs(dst_path.getParent())
        moved = not self._fs.exists(dst_path) and self._fs.rename(src_path, dst_path)
        if not moved or self.exists(f"{destination}/{src_path.getName()}"):
            error_class = FileExistsError if self._fs.exists(dst_path) else OSError
            raise error_class(f"cannot move {source} to {destination}")

    def new_path(self, folder: str, prefix: str = "", suffix: str = "") -> str:
        """Generate and track a unique path in ``folder`` for a file or directory that the caller will write."""
        path = f"{folder}/{prefix}{uuid.uuid4().hex}{suffix}"
        self._own_paths.add(path)
        return path

    def owns(self, path: str) -> bool:
        """Return whether ``path`` or its parent directory was generated by :meth:`new_path`."""
        return path in self._own_paths or path.rpartition("/")[0] in self._own_paths

    def remove(self, path: str, at_exit: bool = False) -> None:
        """Delete a path owned by this instance, either immediately or on application exit."""
        if not self.owns(path):
            raise PermissionError(f"{path} was not made by this run")
        if at_exit:
            self._fs.deleteOnExit(self._path(path))
        else:
            self._fs.delete(self._path(path), True)
