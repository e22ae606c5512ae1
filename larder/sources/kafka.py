"""Kafka source and sink. Requires the `spark-sql-kafka-0-10` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from larder.functions.times import to_utc_ntz, trigger_time
from larder.schemas import MESSAGE_SCHEMA, TIME

MAX_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from its earliest offset on first start.

    `client` holds Kafka client settings and must include `bootstrap.servers`. Delivery is at-least-once.
    Each message carries its `arrival` and `batch_ts` in headers, so downstream jobs assign it to its
    original batch regardless of trigger boundaries, and redelivery is idempotent.
    """

    spark: SparkSession
    name: str
    client: Mapping[str, str] = field(repr=False)
    max_messages_per_trigger: int = 10_000_000

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name,
            startingOffsets="earliest",
            includeHeaders=True,
            maxOffsetsPerTrigger=self.max_messages_per_trigger,
            **self._client_options({"isolation.level": "read_committed"}),
        )
        return from_records(reader.load())

    def deliver(self, batch_folder: str) -> None:
        records = to_records(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(batch_folder)
        )
        records.write.format("kafka").options(
            topic=self.name, **self._client_options({"acks": "all"})
        ).save()

    def _client_options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {
            f"kafka.{name}": value
            for name, value in {**defaults, **self.client}.items()
        }


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to topic messages.

    A record without headers gets a unique `arrival` that increases monotonically within its partition, and
    the trigger time as its `batch_ts`.
    """
    return records.select(
        coalesce(
            _get_header("arrival", "bigint"),
            expr(f"offset * {MAX_PARTITIONS} + partition"),
        ).alias("arrival"),
        to_utc_ntz(col("timestamp")).alias("received_at"),
        coalesce(_get_header("batch_ts", TIME), trigger_time()).alias("batch_ts"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("body"),
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert topic messages to rows for Spark's Kafka writer."""
    headers = ", ".join(
        f"struct('{key}' AS key, binary(string({key})) AS value)"
        for key in ("arrival", "batch_ts")
    )
    return messages.selectExpr(
        "binary(message_key) AS key",
        "binary(body) AS value",
        f"array({headers}) AS headers",
    )


def _get_header(key: str, data_type: str) -> Column:
    return expr(
        f"try_cast(string(get(filter(headers, header -> header.key = '{key}'), 0).value) AS {data_type})"
    )
