"""Small-file operations on any Hadoop-compatible file system."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._entry(name))

    def last_name(self, prefix: str) -> str | None:
        """Return the lexicographically last entry name starting with ``prefix``, or None."""
        statuses = self._files.globStatus(self._entry(f"{prefix}*"))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the total size in bytes of each entry matching a glob, keyed by relative path."""
        depth = pattern.count("/") + 1
        paths = (
            status.getPath()
            for status in self._files.globStatus(self._entry(pattern)) or ()
        )
        return {
            "/".join(str(path).split("/")[-depth:]): self._files.getContentSummary(
                path
            ).getLength()
            for path in paths
        }

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name} exists already.")
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")

    def is_writable(self) -> bool:
        """Check write access by creating and deleting a probe file."""
        probe = self._entry(f"_probe-{uuid.uuid4().hex}")
        try:
            self._files.create(probe, False).close()
        except Py4JJavaError:
            return False
        return self._files.delete(probe, False)

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")
