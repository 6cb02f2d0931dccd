"""A thin wrapper around the Hadoop FileSystem API that supports any path Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._as_path(self._path, name))

    def names(self) -> Iterator[str]:
        """Lazily yield the names of non-hidden entries, or nothing if this is not a directory."""
        if not self.is_folder():
            return
        entries = self._system.listStatusIterator(self._path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def size(self) -> int:
        """Return the total bytes of all files under this path, as reported by the file system."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. The file must not already exist."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def move_to(self, path: str) -> None:
        target = self._as_path(path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"cannot move {self._path} to {path}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
