"""Helpers for small metadata files on any file system that Spark supports."""

import os
import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object store directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically in any process."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named child, exists."""
        return self._fs.exists(self._at(name))

    def is_folder(self, name: str = "") -> bool:
        """Return whether the path, or the named child, is an existing directory."""
        return self._fs.isDirectory(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._fs.isFile(self._at(""))

    def list(self, name: str = "") -> list[str]:
        """List the sorted non-hidden names in the directory or a subdirectory; empty if missing."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Never overwrites an existing file."""
        target_path = self._at(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".{uuid.uuid4().hex}.tmp"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._fs.getUri().getScheme() == "file":
                # Use a hard link: a local rename would overwrite a concurrently created file.
                os.link(
                    *(
                        self._fs.pathToFile(path).getPath()
                        for path in (temp_path, target_path)
                    )
                )
            elif self._fs.exists(target_path) or not self._fs.rename(
                temp_path, target_path
            ):
                error_type = (
                    FileExistsError if self._fs.exists(target_path) else OSError
                )
                raise error_type(f"{self.path}/{name}")
        finally:
            self._fs.delete(temp_path, False)


class TempFolder(Folder):
    """A randomly named subdirectory. This is the only kind of directory the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._at(""), True)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
