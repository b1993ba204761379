"""Small-file I/O and directory listings on any file system configured in Spark."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Supports local, HDFS and cloud paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the entry names in the directory, or return an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._child(name))

    def stamp(self) -> str:
        """Return a best-effort content fingerprint based on total size, file count and modification time."""
        summary = self._fs.getContentSummary(self._path)
        status = self._fs.getFileStatus(self._path)
        return f"{summary.getLength()} bytes in {summary.getFileCount()} files at {status.getModificationTime()}"

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if an existing file is detected."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def temporary_child(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._new_child()
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def short_lived_child(self) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        child = self._new_child()
        try:
            yield child.toString()
        finally:
            self._fs.delete(child, True)

    def _new_child(self):
        child = self._child(f"kithgate-{uuid4().hex}")
        self._fs.mkdirs(child)
        return child

    def _child(self, name: str):
        return self._path_class(self._path, name)
