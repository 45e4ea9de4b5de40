"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileStatus:
    """A file or folder name and its modification time in milliseconds."""

    name: str
    modified: int


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


class FileSystem:
    """Wrapper for the Hadoop file system containing ``folder``. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the entry names in ``folder``, or return an empty list if it does not exist."""
        return [status.getPath().getName() for status in self._statuses(folder)]

    def entries(self, folder: str) -> list[FileStatus]:
        """List the status of each entry in ``folder``, or return an empty list if it does not exist."""
        return [
            FileStatus(status.getPath().getName(), status.getModificationTime())
            for status in self._statuses(folder)
        ]

    def move(self, source: str, target: str) -> None:
        """Rename within the file system. Fails if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _statuses(self, folder: str) -> list:
        return (
            list(self._system.listStatus(self._path(folder)))
            if self.exists(folder)
            else []
        )
