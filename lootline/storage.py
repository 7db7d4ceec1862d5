"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    """The directory count, file count and total size of a directory tree."""

    num_folders: int
    num_files: int
    num_bytes: int


class Storage:
    """Small-file and directory access through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def children(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def holds_data(self, directory: str) -> bool:
        """Return whether a directory has entries Spark would read. Spark skips names starting with ``_`` or ``.``."""
        fs, hadoop_path = self._resolve(directory)
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def usage(self, directory: str) -> DiskUsage:
        """Return the disk usage of a directory, including its subdirectories."""
        fs, hadoop_path = self._resolve(directory)
        summary = fs.getContentSummary(hadoop_path)
        return DiskUsage(
            summary.getDirectoryCount(), summary.getFileCount(), summary.getLength()
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not create {path}")

    def remove_folder(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created in this run."""
        fs, hadoop_path = self._resolve(directory)
        fs.delete(hadoop_path, True)
