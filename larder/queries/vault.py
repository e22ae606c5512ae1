"""Queries for vault loads from the enriched topic, failure recovery, and historical reporting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, when

from larder.functions.json_values import to_timestamp
from larder.functions.times import instant
from larder.operators.intervals import is_open
from larder.operators.joins import union_all
from larder.plans import model, vault
from larder.plans.marts import decode_events
from larder.plans.warehouse import last_batch_time
from larder.queries.workspace import (
    build_vault,
    new_topic,
    new_warehouse,
    with_validity_as_text,
)
from larder.reports import history
from larder.schemas import ENRICHED_ORDER_SCHEMA
from larder.sources import inputs
from larder.sources.topics import FolderTopic
from larder.streaming import drills
from larder.streaming.jobs import vault_job
from larder.streaming.runner import StreamJob

REPORTING_INSTANT = datetime(2024, 2, 12)


def load_h_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order hub. Each order keeps the order date from its first load."""
    return _load_table(spark, data_dir, model.H_ORDER)


def load_h_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user hub."""
    return _load_table(spark, data_dir, model.H_USER)


def load_h_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product hub. Products come from order items, not from menus."""
    return _load_table(spark, data_dir, model.H_PRODUCT)


def load_h_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the restaurant hub."""
    return _load_table(spark, data_dir, model.H_RESTAURANT)


def load_h_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category hub, using the category name as the business key."""
    return _load_table(spark, data_dir, model.H_CATEGORY)


def load_l_order_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link between each order and every product it has ever contained."""
    return _load_link(spark, data_dir, model.L_ORDER_PRODUCT)


def load_l_order_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link between each order and every user it has ever belonged to."""
    return _load_link(spark, data_dir, model.L_ORDER_USER)


def load_l_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link between each product and every category it has been ordered under."""
    return _load_link(spark, data_dir, model.L_PRODUCT_CATEGORY)


def load_l_product_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link between each product and every restaurant it has been ordered from."""
    return _load_link(spark, data_dir, model.L_PRODUCT_RESTAURANT)


def load_s_order_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order cost and payment satellite, versioned by load time."""
    return _load_satellite(spark, data_dir, model.S_ORDER_COST)


def load_s_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order status satellite, versioned by event time, merging re-sent and corrected histories."""
    return _load_satellite(spark, data_dir, model.S_ORDER_STATUS)


def load_s_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product name satellite from order items, versioned by load time."""
    return _load_satellite(spark, data_dir, model.S_PRODUCT_NAMES)


def load_s_restaurant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the restaurant name satellite, versioned by load time."""
    return _load_satellite(spark, data_dir, model.S_RESTAURANT_NAMES)


def load_s_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user name and login satellite, versioned by load time."""
    return _load_satellite(spark, data_dir, model.S_USER_NAMES)


def order_state_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_INSTANT
) -> DataFrame:
    """Reconstruct each order's point-in-time state from its hub, links and satellites."""
    tables = [model.L_ORDER_PRODUCT, model.S_ORDER_COST, model.S_ORDER_STATUS]
    return history.get_orders_as_of(build_vault(spark, data_dir, tables), as_of)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes to the amounts of previously loaded orders, per load and order day."""
    return history.compute_restatements(
        build_vault(spark, data_dir, [model.S_ORDER_COST])
    )


def publish_closed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an event for each message that closes an order, and read the events back from the topic."""
    topic = new_topic(spark)
    topic.publish(
        vault.build_closed_events(inputs.read(spark, data_dir, "enriched_orders"))
    )
    return decode_events(topic.read()).select(
        "arrival",
        "object_id",
        "sent_dttm",
        to_timestamp(col("payload.date")).alias("order_dt"),
        "payload.user_id",
        array_join("payload.products.product_id", ",").alias("product_ids"),
        array_join("payload.products.category_name", ",").alias("category_names"),
        col("body").alias("event"),
    )


def stream_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vault job over the enriched topic, and return each table's row count after each batch."""
    snapshot = vault_job(
        new_warehouse(spark), inputs.stream(spark, data_dir, "enriched_orders")
    ).catch_up()
    batch_times = inputs.read(spark, data_dir, "enriched_orders").select("batch_ts")
    return history.count_table_rows_as_of(snapshot, batch_times).withColumnRenamed(
        "load_dt", "batch_ts"
    )


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cost history, injecting one failure between a batch's writes and its checkpoint.

    Returns each order's amounts, version count and closed-order event count after the restart.
    """
    topic = new_topic(spark, ENRICHED_ORDER_SCHEMA)
    warehouse = new_warehouse(spark)
    job = vault_job(
        warehouse, topic.stream(), tables=vault.with_hubs(model.S_ORDER_COST)
    )
    _run_up_to_last_batch(job, topic, inputs.read(spark, data_dir, "enriched_orders"))
    drills.fail_before_progress(job)
    snapshot = job.catch_up()

    amounts = [
        F.max(when(is_open(), col(name))).alias(name) for name in ("cost", "payment")
    ]
    costs = (
        snapshot.read(model.S_ORDER_COST)
        .groupBy(model.H_ORDER.pk)
        .agg(*amounts, count("*").alias("version_cnt"))
    )
    event_counts = (
        decode_events(warehouse.closed.read())
        .groupBy(col("object_id").alias("order_id"))
        .count()
    )
    return (
        costs.join(snapshot.read(model.H_ORDER), model.H_ORDER.pk)
        .join(event_counts, "order_id", "left")
        .selectExpr(
            "order_id",
            "cost",
            "payment",
            "version_cnt",
            "zeroifnull(count) AS closed_event_cnt",
        )
    )


def stream_publish_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the last batch after two of three tables are written, then retry it.

    Returns the row count visible to readers in each table after the failure and after the retry.
    """
    tables = [model.H_ORDER, model.L_ORDER_PRODUCT, model.S_ORDER_COST]
    topic = new_topic(spark, ENRICHED_ORDER_SCHEMA)
    warehouse = new_warehouse(spark)
    job = vault_job(warehouse, topic.stream(), tables=vault.with_hubs(*tables))

    def count_visible_rows(phase: str) -> list[DataFrame]:
        snapshot = warehouse.vault.snapshot()
        return [
            snapshot.read(table).selectExpr(
                f"'{phase}' AS phase",
                f"'{table.name}' AS table_name",
                "count(*) AS row_cnt",
            )
            for table in tables
        ]

    _run_up_to_last_batch(job, topic, inputs.read(spark, data_dir, "enriched_orders"))
    drills.fail_between_writes(job, model.S_ORDER_COST)
    counts_after_failure = count_visible_rows("after_failure")
    job.catch_up()
    return union_all(counts_after_failure + count_visible_rows("after_retry"))


def _run_up_to_last_batch(
    job: StreamJob, topic: FolderTopic, messages: DataFrame
) -> None:
    """Run the job on all but the last batch, then publish the last batch without processing it."""
    is_last_batch = col("batch_ts") == instant(last_batch_time(messages))
    topic.publish(messages.where(~is_last_batch))
    job.catch_up()
    topic.publish(messages.where(is_last_batch))


def _load_table(
    spark: SparkSession, data_dir: str, table: model.VaultTable
) -> DataFrame:
    return vault.with_business_keys(build_vault(spark, data_dir, [table]), table)


def _load_link(spark: SparkSession, data_dir: str, link: model.Link) -> DataFrame:
    business_keys = [hub.business_key for hub in link.parents]
    return _load_table(spark, data_dir, link).select(
        link.pk, *link.key, *business_keys, "load_dt", "load_src"
    )


def _load_satellite(
    spark: SparkSession, data_dir: str, satellite: model.Satellite
) -> DataFrame:
    versions = with_validity_as_text(_load_table(spark, data_dir, satellite))
    return versions.select(
        satellite.hub.business_key,
        *satellite.attributes,
        "load_src",
        "start_dt",
        "end_dt",
    )
