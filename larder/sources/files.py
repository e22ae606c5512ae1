"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from larder.session import new_work_dir

# Warehouse data is mostly hex digits and JSON, for which Snappy output is about twice the size of zstd's.
COMPRESSION = "zstd"


class Folder:
    """A folder on local disk, HDFS or an object store. Methods accept relative or absolute paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(location).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def create(self, name: str = ".") -> None:
        self._fs.mkdirs(self._resolve(name))

    def subfolders(self, name: str = ".") -> list[str]:
        entries = self._fs.listStatus(self._resolve(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def date_files_by_name(self, name: str) -> None:
        """Set increasing modification times on a subfolder's files in name order, starting at the latest mtime."""
        entries = sorted(
            self._fs.listStatus(self._resolve(name)),
            key=lambda entry: entry.getPath().getName(),
        )
        for mtime, entry in enumerate(
            entries, max(entry.getModificationTime() for entry in entries)
        ):
            self._fs.setTimes(entry.getPath(), mtime, -1)

    def size(self, name: str) -> int:
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(self / target)
        if not self._fs.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"Could not rename {source} to {self / target}")

    def _resolve(self, name: str):
        return self._hadoop_path(self.path, name)


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet in a new work directory that is deleted when the application exits."""
    work_dir = new_work_dir(df.sparkSession, prefix)
    df.write.parquet(work_dir, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(work_dir)


@contextmanager
def spooled(
    df: DataFrame,
    read_session: SparkSession | None = None,
    compression: str | None = None,
) -> Iterator[DataFrame]:
    """Materialize `df` as Parquet in a new work directory that is deleted when the context exits.

    Unlike a cache, the table survives executor loss, and each read benefits from column pruning.
    """
    spark = read_session or df.sparkSession
    folder = Folder(spark, new_work_dir(spark, "spool"))
    df.write.parquet(folder.path, mode="errorifexists", compression=compression)
    try:
        yield spark.read.schema(df.schema).parquet(folder.path)
    finally:
        folder._fs.delete(folder._resolve("."), True)
