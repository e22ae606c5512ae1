"""Queries that decode, validate, enrich and stage the raw order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from larder.functions.json_values import to_integer, with_json_struct
from larder.plans import staging
from larder.plans.decoding import (
    as_topic_messages,
    decode,
    decode_ids,
    is_order,
    order_as_json,
)
from larder.plans.documents import Documents, DocumentStore, menu_changes
from larder.plans.enrichment import is_accepted, look_up_items
from larder.plans.model import ORDER_EVENTS
from larder.plans.republishing import with_enriched_json
from larder.queries.workspace import (
    read_validated_messages,
    new_layer,
    new_topic,
    new_warehouse,
    read_raw_messages,
)
from larder.session import new_work_dir
from larder.sources import inputs
from larder.sources.files import stored
from larder.streaming.jobs import staging_job
from larder.streaming.topic_monitors import LOOKUP_RESULTS, lookup_job


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order message into a typed row. Unparseable fields become null without affecting the others."""
    return (
        decode(read_raw_messages(spark, data_dir))
        .where(is_order())
        .selectExpr(
            "arrival",
            "object_id",
            "sent_dttm",
            "payload.date AS order_dt",
            "payload.user.id AS user_id",
            "payload.restaurant.id AS restaurant_id",
            "payload.final_status",
            "payload.cost",
            "payload.payment",
            "bigint(array_size(payload.order_items)) AS item_cnt",
            "bigint(array_size(payload.statuses)) AS status_cnt",
        )
    )


def validate_order_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each raw message's validation result. Rejected messages are quarantined, or fail the run if `strict`."""
    validation_results = stored(
        staging.without_accepted_bodies(read_validated_messages(spark, data_dir)).drop(
            "payload"
        ),
        "verdicts",
    )
    staging.count_verdicts(validation_results, strict)
    with new_layer(spark, staging.TABLES).begin() as txn:
        staging.quarantine(txn, validation_results)
        txn.commit()
    return validation_results.select("arrival", "verdict")


def map_menu_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category lookup table used for enrichment, keyed by restaurant and product."""
    return Documents.read(spark, data_dir).menu_categories()


def refresh_restaurant_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log to the restaurant snapshot, store the result, and report each menu's changes."""
    snapshot = Documents.read(spark, data_dir)
    refreshed = snapshot.refreshed(inputs.read(spark, data_dir, "document_writes"))
    return menu_changes(
        snapshot.restaurants, stored(refreshed.restaurants, "restaurant_docs")
    )


def enrich_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order item with its user, restaurant and category, and flag whether all three lookups matched."""
    return (
        look_up_items(
            decode_ids(read_raw_messages(spark, data_dir)),
            Documents.read(spark, data_dir),
        )
        .where("item_no IS NOT NULL")
        .selectExpr(
            "arrival",
            "item_no",
            "product_id",
            "product_name",
            "user_name",
            "user_login",
            "restaurant_name",
            "category",
            "user_found AND restaurant_found AND on_menu AS resolved",
        )
    )


def stream_enrich_live_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic and enrich each order from the documents as of its batch timestamp."""
    messages = inputs.stream(spark, data_dir, "order_messages")
    job = lookup_job(
        messages,
        DocumentStore(data_dir, follow_writes=True),
        new_work_dir(spark, "lookups"),
    )
    return job.catch_up().read(LOOKUP_RESULTS)


def publish_enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every accepted order as enriched JSON, and read the messages back from the topic."""
    topic = new_topic(spark)
    accepted_orders = with_enriched_json(
        read_validated_messages(spark, data_dir).where(is_accepted())
    )
    topic.publish(as_topic_messages(accepted_orders, col("message")))
    message_schema = """object_id: string, payload: struct<
        user: struct<login: string>, restaurant: struct<name: string>,
        order_items: array<struct<category: string>>, comment: string>"""
    return with_json_struct(topic.read(), "body", message_schema, "sent").select(
        "arrival",
        to_integer(col("sent.object_id")).alias("object_id"),
        col("sent.payload.user.login").alias("user_login"),
        col("sent.payload.restaurant.name").alias("restaurant_name"),
        get("sent.payload.order_items.category", 0).alias("first_category"),
        "sent.payload.comment",
        col("body").alias("message"),
    )


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging job over the raw topic and return the flattened staging table."""
    job = staging_job(
        new_warehouse(spark),
        inputs.stream(spark, data_dir, "order_messages"),
        DocumentStore(data_dir),
    )
    staged_orders = job.catch_up().read(ORDER_EVENTS)
    return staged_orders.selectExpr(
        "object_id",
        "sent_dttm",
        "payload.date AS order_dt",
        "payload.cost",
        "payload.payment",
        "payload.final_status",
        "payload.user.id AS user_id",
        "payload.user.name AS user_name",
        "payload.user.login AS user_login",
        "payload.restaurant.id AS restaurant_id",
        "payload.restaurant.name AS restaurant_name",
        "bigint(array_size(payload.order_items)) AS item_cnt",
        "bigint(array_size(array_distinct(array_compact(payload.order_items.category)))) AS category_cnt",
    )


def load_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enriched topic into staging and count the messages that changed each order's row."""
    orders = inputs.read(spark, data_dir, "enriched_orders").where(is_order())
    with new_layer(spark, staging.TABLES).begin() as txn:
        staging.upsert_orders(txn, orders.withColumn("message", order_as_json()))
        staged_orders = txn.commit().read(ORDER_EVENTS)
    staged_orders = staged_orders.select(
        "object_id",
        "sent_dttm",
        "payload.final_status",
        "payload.cost",
        "payload.payment",
    )
    return staged_orders.join(staging.change_counts(orders), "object_id")


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw topic, then retry failed lookups against the refreshed documents."""
    warehouse = new_warehouse(spark)
    with warehouse.staging.begin() as txn:
        staging.load_messages(
            txn, inputs.read(spark, data_dir, "order_messages"), DocumentStore(data_dir)
        )
        txn.commit()
    write_log = inputs.read(spark, data_dir, "document_writes")
    warehouse.retry_quarantine(Documents.read(spark, data_dir).refreshed(write_log))
    return warehouse.staging.read(staging.LAST_RETRY)
