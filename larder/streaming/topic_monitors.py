"""Monitoring jobs for the raw topic: batch statistics, duplicate messages and lookup results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    min_by,
    octet_length,
    sha2,
    unhex,
    zeroifnull,
)

from larder.functions.json_values import with_json_struct
from larder.plans.decoding import decode_ids
from larder.plans.documents import DocumentStore
from larder.plans.enrichment import look_up_orders
from larder.schemas import ORDER_TYPE, TIME
from larder.sources.inputs import repartition_small_scan
from larder.sources.layer import Layer, Load, Table
from larder.streaming.runner import StreamJob

BATCH_LOG = Table(
    "batch_log",
    {
        "batch_ts": TIME,
        "message_cnt": "bigint",
        "malformed_cnt": "bigint",
        "order_cnt": "bigint",
        "other_cnt": "bigint",
        "first_arrival": "bigint",
        "last_arrival": "bigint",
        "body_bytes": "bigint",
    },
    key=("batch_ts",),
    mutable=True,
)
DISTINCT_MESSAGES = Table(
    "distinct_messages",
    {
        "digest": "binary",
        "first_arrival": "bigint",
        "last_arrival": "bigint",
        "copy_cnt": "bigint",
        "message_key": "string",
    },
    key=("digest",),
    mutable=True,
)
LOOKUP_RESULTS = Table(
    "lookup_results",
    {
        "arrival": "bigint",
        "user_name": "string",
        "user_login": "string",
        "restaurant_name": "string",
        "unknown_item_cnt": "bigint",
        "resolved": "boolean",
    },
    key=("arrival",),
)


def batch_log_job(messages: DataFrame, path: str) -> StreamJob:
    """Build the `batch_log` job: message counts by type for each `batch_ts`."""
    is_object = col("envelope").isNotNull()
    has_order_type = col("envelope.object_type").eqNullSafe(ORDER_TYPE)
    counts = (
        with_json_struct(messages, "body", "object_type: string", "envelope")
        .groupBy("batch_ts")
        .agg(
            count("*").alias("message_cnt"),
            count_if(~is_object).alias("malformed_cnt"),
            count_if(has_order_type).alias("order_cnt"),
            count_if(is_object & ~has_order_type).alias("other_cnt"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
            F.sum(zeroifnull(octet_length("body"))).alias("body_bytes"),
        )
    )
    return _build_upsert_job(counts, path, BATCH_LOG)


def deduplication_job(messages: DataFrame, path: str) -> StreamJob:
    """Build the `distinct_messages` job: count occurrences of each body, however far apart they arrive.

    State is keyed by the body's SHA-256, so bodies are neither shuffled nor stored.
    """
    digest_counts = (
        messages.where("body IS NOT NULL")
        .groupBy(unhex(sha2("body", 256)).alias("digest"))
        .agg(
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
            count("*").alias("copy_cnt"),
            min_by("message_key", "arrival").alias("message_key"),
        )
    )
    return _build_upsert_job(digest_counts, path, DISTINCT_MESSAGES)


def lookup_job(messages: DataFrame, documents: DocumentStore, path: str) -> StreamJob:
    """Build the `lookup_results` job: each order message's document lookup results as of processing time."""

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        orders = load.keep(decode_ids(repartition_small_scan(batch_df)))
        is_resolved = expr("user_found AND restaurant_found AND unknown_item_cnt = 0")
        load.append(
            LOOKUP_RESULTS,
            look_up_orders(orders, documents.for_orders(orders)).withColumn(
                "resolved", is_resolved
            ),
        )

    return StreamJob(
        "lookups",
        messages,
        Layer(messages.sparkSession, path, [LOOKUP_RESULTS]),
        apply_batch,
    )


def _build_upsert_job(aggregates: DataFrame, path: str, table: Table) -> StreamJob:
    """Build a job that upserts the updated rows of a streaming aggregation into `table`."""
    layer = Layer(aggregates.sparkSession, path, [table])
    return StreamJob(
        table.name,
        aggregates,
        layer,
        lambda load, batch_df: load.append(table, batch_df),
    )
