"""Directory listing and small text file I/O on any file system Spark is configured for."""

import os
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def _link_if_absent(temp_path: Path, target_path: Path, text: str) -> bool:
    """Atomically create a local file, returning False if it already exists.

    Uses a hard link because a local rename would overwrite the target.
    """
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_text(text, encoding="utf-8")
    try:
        os.link(temp_path, target_path)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(self._path)
        self._local = None
        if self._system.getUri().getScheme() == "file":
            self._local = Path(self._path.toUri().getPath()).resolve()
            self._path = self._system.makeQualified(self._path_of(str(self._local)))

    def full_path(self) -> str:
        """Return the canonical, fully qualified path for use with Spark."""
        return self._path.toString()

    def uri(self) -> str:
        """Return the full path as a URI with special characters escaped."""
        return self._path.toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._path_of(self._path, name))

    def names(self) -> list[str]:
        """List the names of the files and subdirectories, non-recursively."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(
            self._path_of(self._path, name)
        ).getLength()

    def make(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return False if it already exists.

        With concurrent writers, exactly one succeeds on local disk and HDFS. Object stores do not
        guarantee this, so tables stored there must have a single writer at a time.
        """
        temp_name = f".{name}.{uuid.uuid4().hex}"
        if self._local:
            return _link_if_absent(self._local / temp_name, self._local / name, text)
        temp_path = self._path_of(self._path, temp_name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.has(name) and self._system.rename(
            temp_path, self._path_of(self._path, name)
        ):
            return True
        if self.has(name):
            return False
        raise OSError(f"could not create {self._path.toString()}/{name}")
