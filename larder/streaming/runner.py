"""Writes a stream to a layer with exactly-once semantics.

A micro-batch goes through four steps, and the job may fail between any two of them:

1. Its rows and outgoing messages are staged, invisible to readers.
2. They are committed to the layer's commit log, together with the micro-batch id.
3. The result is published: messages to the downstream topic, or rows to a database.
4. Spark checkpoints the source's progress.

After a restart, Spark replays the incomplete micro-batch. If it is already in the commit log,
only step 3 is repeated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.sources.compaction import compact
from larder.sources.layer import Layer, Load, Snapshot
from larder.sources.topics import Topic

_log = logging.getLogger(__name__)

# Compacting larger folders would stall the stream. They are left to the `compact-tables` command.
_MAX_MERGED_FOLDER_BYTES = 256 * 1024 * 1024


class ProgressMismatch(Exception):
    """Raised when the stream's checkpoint does not match the one that the layer's tables were loaded with."""


@dataclass(frozen=True)
class StreamJob:
    """Calls `apply` with a load of `layer` for each micro-batch, then `publish` with the committed snapshot.

    `publish` may be retried with the same snapshot. It is skipped for a micro-batch that
    produced no changes or messages.
    """

    name: str
    source: DataFrame
    layer: Layer
    apply: Callable[[Load, DataFrame], None]
    publish: Callable[[Snapshot], None] | None = None

    def start(self, trigger_interval: str) -> StreamingQuery:
        """Start the query with a processing-time trigger, such as "60 seconds"."""
        return self._writer().trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> Snapshot:
        """Process all available data, stop, and return the layer's latest snapshot."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.layer.snapshot()

    def _writer(self) -> DataStreamWriter:
        checkpoint = self.layer.create().folder / "_checkpoint"
        writer = self.source.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint
        )
        return writer.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with _enable_adaptive_execution(
            batch_df.sparkSession
        ), self.layer.begin() as load:
            last_progress = load.progress.get(
                "stream", {"id": query_id, "batch_id": -1}
            )
            if last_progress["id"] != query_id or last_progress["batch_id"] > batch_id:
                raise ProgressMismatch(
                    f"{self.layer.folder.path} was loaded with another checkpoint: {last_progress}"
                )
            if last_progress["batch_id"] == batch_id:
                # A stateful source saves its state only once the batch has been consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.apply(load, batch_df)
                load.progress["stream"] = {
                    "id": query_id,
                    "batch_id": batch_id,
                    "outbox": load.outbox,
                }
            committed = load.commit()
        if (
            self.publish
            and committed.progress.get("stream", last_progress)["batch_id"] == batch_id
        ):
            self.publish(committed)
        compact(self.layer, max_folder_bytes=_MAX_MERGED_FOLDER_BYTES)
        _log.info(
            "%s finished micro-batch %d at load %d",
            self.name,
            batch_id,
            committed.load_no,
        )


def make_topic_publisher(topic: Topic) -> Callable[[Snapshot], None]:
    """Return a `publish` callback that delivers the last micro-batch's outbox to `topic`."""

    def deliver_outbox(committed: Snapshot) -> None:
        if outbox := committed.progress["stream"]["outbox"]:
            topic.deliver(outbox)

    return deliver_outbox


@contextmanager
def _enable_adaptive_execution(stream_session: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE. Spark disables it for stateful streams, but the downstream merges rely on it."""
    conf_key = "spark.sql.adaptive.enabled"
    original_value = stream_session.conf.get(conf_key)
    stream_session.conf.set(conf_key, "true")
    try:
        yield
    finally:
        stream_session.conf.set(conf_key, original_value)
