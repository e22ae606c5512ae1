"""Streaming monitor queries. Each processes an entire topic and returns the monitor's output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.session import new_work_dir
from larder.sources import inputs
from larder.sources.layer import Snapshot
from larder.streaming import order_monitors, topic_monitors
from larder.streaming.runner import StreamJob


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message statistics for each micro-batch of the raw topic."""
    return _run(topic_monitors.batch_log_job, spark, data_dir, "order_messages").read(
        topic_monitors.BATCH_LOG
    )


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw messages, recording the first and last arrival of each."""
    state = _run(topic_monitors.deduplication_job, spark, data_dir, "order_messages")
    return state.read(topic_monitors.DISTINCT_MESSAGES).drop("digest")


def stream_hourly_closed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct closed orders per restaurant and hour, including late-arriving messages."""
    return _run(order_monitors.hourly_closed_job, spark, data_dir).read(
        order_monitors.HOURLY_CLOSED_ORDERS
    )


def stream_restaurant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-restaurant totals, retracting an order's contribution when it is corrected or cancelled."""
    return _run(order_monitors.restaurant_totals_job, spark, data_dir).read(
        order_monitors.RESTAURANT_TOTALS
    )


def stream_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opened order with its close time and latency, if it closed within two hours."""
    return _run(order_monitors.close_latency_job, spark, data_dir).read(
        order_monitors.CLOSE_LATENCIES
    )


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfinished orders whose latest message is more than two hours old."""
    return order_monitors.stalled_orders(
        _run(order_monitors.unfinished_orders_job, spark, data_dir)
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's orders, starting a new session after a gap of more than 30 minutes."""
    return _run(order_monitors.user_sessions_job, spark, data_dir).read(
        order_monitors.USER_SESSIONS
    )


def _run(
    job_factory: Callable[[DataFrame, str], StreamJob],
    spark: SparkSession,
    data_dir: str,
    topic: str = "enriched_orders",
) -> Snapshot:
    return job_factory(
        inputs.stream(spark, data_dir, topic), new_work_dir(spark, "monitor")
    ).catch_up()
