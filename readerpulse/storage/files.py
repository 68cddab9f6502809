"""Directory listings and marker files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import date
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_MAX_HEADER_LENGTH = 4096


class HadoopFileSystem:
    """A thin wrapper around Hadoop's ``FileSystem`` for metadata and marker files, not table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def partition_dates(self, table_dir: str, column: str) -> list[date]:
        """Return the partition values of a table partitioned by a date column."""
        prefix = f"{column}="
        names = (name for name in self.names(table_dir) if name.startswith(prefix))
        return [date.fromisoformat(name.removeprefix(prefix)) for name in names]

    def fit_in(self, paths: Iterable[str], limit_bytes: int) -> bool:
        """Return whether the total file size is at most ``limit_bytes``. Paths are URIs, as listed by Spark."""
        remaining_bytes = limit_bytes
        for path in paths:
            fs, hadoop_path = self._resolve(unquote(path))
            remaining_bytes -= fs.getFileStatus(hadoop_path).getLen()
            if remaining_bytes < 0:
                return False
        return True

    def total_bytes(self, pattern: str) -> int:
        """Return the total size of all files at or under the paths matching a glob, or 0 if none match."""
        fs, hadoop_path = self._resolve(pattern)
        matches = fs.globStatus(hadoop_path) or ()
        return sum(
            fs.getContentSummary(status.getPath()).getLength() for status in matches
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_line(self, path: str) -> str:
        """Read the first line of a text file, or of the first non-empty, non-hidden file in a directory."""
        fs, hadoop_path = self._resolve(path)
        for status in fs.listStatus(hadoop_path):
            if status.getLen() and not status.getPath().getName().startswith(
                ("_", ".")
            ):
                with closing(fs.open(status.getPath())) as stream:
                    return (
                        bytes(stream.readNBytes(_MAX_HEADER_LENGTH))
                        .splitlines()[0]
                        .decode("utf-8-sig")
                    )
        return ""

    def holds_files(self, directory: str) -> bool:
        fs, hadoop_path = self._resolve(directory)
        return fs.getContentSummary(hadoop_path).getFileCount() > 0

    def write_text(self, path: str, text: str = "") -> None:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(text.encode())

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = self._make_unique_folder(parent, prefix)
        fs, hadoop_path = self._resolve(path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory that is deleted when the context exits."""
        path = self._make_unique_folder(parent, prefix)
        try:
            yield path
        finally:
            fs, hadoop_path = self._resolve(path)
            fs.delete(hadoop_path, True)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        fs, hadoop_path = self._resolve(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path_class(target)):
            raise OSError(f"Cannot rename {source} to {target}")

    def _make_unique_folder(self, parent: str, prefix: str) -> str:
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        return path

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
