"""File-based topics: append-only message logs whose batches are published atomically."""

from __future__ import annotations

import posixpath
import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import MESSAGE_SCHEMA
from larder.session import configure
from larder.sources.files import COMPRESSION, Folder
from larder.sources.inputs import stream_files


class Topic(Protocol):
    """The topic interface used by the streaming jobs."""

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all messages, starting from the earliest."""

    def deliver(self, batch_folder: str) -> None:
        """Publish the messages stored in a Parquet folder. Retried after a failure."""


class FolderTopic:
    """A topic with one subfolder per batch.

    A batch is written to a staging folder and renamed into place, so the file system must support
    atomic folder renames, as local disks, HDFS and object stores with a hierarchical namespace do.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = MESSAGE_SCHEMA,
        trigger_bytes: int | None = None,
    ):
        self._spark = configure(spark)
        self._folder = Folder(spark, path)
        self._schema = schema
        self._trigger_bytes = trigger_bytes
        self._folder.create()

    def read(self, *batch_names: str) -> DataFrame:
        """Read all messages published so far, or only those in the named batches."""
        paths = [self._folder / name for name in batch_names] or [self._folder.path]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Stream the topic in size-limited micro-batches, which may split a published batch."""
        return stream_files(
            self._spark, self._folder.path, self._schema, self._trigger_bytes
        )

    def stream_batch_names(self) -> DataFrame:
        """Like `stream`, but select only each message's batch name."""
        folder_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        return self.stream().selectExpr(f"{folder_expr} AS batch_name")

    def deliver(self, batch_folder: str) -> None:
        name = posixpath.basename(batch_folder).replace("=", "-")
        if not self._folder.exists(name):
            self._folder.rename(batch_folder, name)

    def publish(self, messages: DataFrame) -> None:
        """Publish `messages` as one batch."""
        staging_path = self._hidden_folder()
        messages.write.parquet(staging_path, compression=COMPRESSION)
        self.deliver(staging_path)

    def publish_in_order(self, messages: DataFrame, file_cnt: int) -> None:
        """Publish `messages` as `file_cnt` files that a stream will read in arrival order."""
        staging_path = self._hidden_folder()
        messages.repartitionByRange(file_cnt, "arrival").write.parquet(
            staging_path, compression=COMPRESSION
        )
        self._folder.date_files_by_name(staging_path)
        self.deliver(staging_path)

    def _hidden_folder(self) -> str:
        # Spark's readers ignore names that start with an underscore.
        return self._folder / f"_incoming/{uuid.uuid4().hex}"
