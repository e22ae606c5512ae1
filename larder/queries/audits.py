"""Audits of the two topics: schema drift, late and lost messages, and inconsistent order state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.vault import latest_orders_per_batch
from larder.plans.warehouse import last_batch_time
from larder.queries.workspace import read_validated_messages
from larder.reports import audits
from larder.reports.orders import get_current_orders, order_messages
from larder.sources import inputs


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields observed in order messages and when undeclared fields first appeared."""
    return audits.schema_drift(
        inputs.repartition_small_scan(inputs.read(spark, data_dir, "order_messages"))
    )


def failed_poll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 50-message polls that would fail if processed atomically, and count the orders that would be lost."""
    return audits.find_failed_polls(read_validated_messages(spark, data_dir))


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily distribution of message lateness in the enriched topic."""
    return audits.compute_daily_lateness(
        inputs.read(spark, data_dir, "enriched_orders")
    )


def late_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose staged state is stale because an older message arrived last."""
    return audits.find_late_overwrites(
        order_messages(inputs.read(spark, data_dir, "enriched_orders"))
    )


def closed_status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose final status, which triggers recounts, disagrees with the status timeline used for counting."""
    messages = inputs.read(spark, data_dir, "enriched_orders")
    return audits.find_closed_status_mismatches(
        get_current_orders(messages), last_batch_time(messages)
    )


def stale_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order links that are still counted in the marts but absent from the order's latest version."""
    return audits.find_stale_links(
        latest_orders_per_batch(inputs.read(spark, data_dir, "enriched_orders"))
    )
