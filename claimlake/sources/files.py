"""Read and write small control files on any Hadoop-compatible file system."""

import uuid
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from claimlake.errors import NameConflictError


class Folder:
    """A directory on a Hadoop file system, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(self._settings)
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path exists or is a glob with at least one match."""
        return self.exists() or bool(self._files.globStatus(self._path))

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        """Atomically rename the directory to `path`, which must not exist."""
        target_path = self._new_path(path)
        if self._files.exists(target_path) or not self._files.rename(
            self._path, target_path
        ):
            raise NameConflictError(f"{self.path} could not be moved to {path}")

    def is_file(self) -> bool:
        """Return whether the path refers to a single file."""
        return self._files.isFile(self._path)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def last_number(self, suffix: str) -> int:
        """Return the highest n of the files `1<suffix>` to `n<suffix>`.

        Uses exponential search to avoid listing the directory.
        """
        low, high = 0, 1
        while self.has(f"{high}{suffix}"):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.has(f"{mid}{suffix}"):
                low = mid
            else:
                high = mid
        return low

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> bool:
        """Atomically create a file if absent. Returns True for only one concurrent writer."""
        temp_path = self._entry(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            return self._claim(name, temp_path)
        finally:
            self._files.delete(temp_path, False)

    def modified_at(self, name: str) -> float:
        """Return a file's modification time in seconds since the epoch."""
        return self._files.getFileStatus(self._entry(name)).getModificationTime() / 1000

    def touch(self, name: str) -> None:
        """Create or overwrite an empty file, which updates its mtime even on object stores."""
        self._files.create(self._entry(name), True).close()

    def _claim(self, name: str, temp_path) -> bool:
        """Publish the temporary file as `name`, returning False if it already exists.

        An HDFS rename fails if the target exists. A local rename would overwrite it, so a hard
        link is used instead.
        """
        temp_uri = self._files.resolvePath(temp_path).toUri()
        try:
            if temp_uri.getScheme() != "file":
                return not self.has(name) and self._files.rename(
                    temp_path, self._entry(name)
                )
            Path(temp_uri.getPath()).with_name(name).hardlink_to(temp_uri.getPath())
        except (FileExistsError, Py4JJavaError):
            if not self.has(name):
                raise
            return False
        return True

    def _entry(self, name: str):
        return self._new_path(self._path, name)
