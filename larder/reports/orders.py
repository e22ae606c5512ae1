"""Flattened views of the enriched topic, used as inputs to reports and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col

from larder.functions.times import seconds_between
from larder.operators.merge import get_latest_records
from larder.plans.decoding import is_order
from larder.schemas import CLOSED


def order_messages(enriched: DataFrame) -> DataFrame:
    """Flatten the payload of every order message into columns, including duplicate and superseded messages.

    `product_ids` and `categories` are the distinct non-null values among the order's items.
    """
    return enriched.where(is_order()).selectExpr(
        "object_id AS order_id",
        "arrival",
        "received_at",
        "batch_ts",
        "sent_dttm",
        "payload.user.id AS user_id",
        "payload.restaurant.id AS restaurant_id",
        "payload.date AS order_dt",
        "payload.cost",
        "payload.payment",
        "payload.final_status",
        "payload.order_items AS items",
        "payload.statuses",
        "array_distinct(array_compact(payload.order_items.id)) AS product_ids",
        "array_distinct(array_compact(payload.order_items.category)) AS categories",
    )


def get_current_orders(enriched: DataFrame) -> DataFrame:
    """Return the latest message for each order by `arrival`. Unused columns are pruned from the scan and shuffle."""
    return get_latest_records(order_messages(enriched), ["order_id"], "arrival")


def get_closed_orders(enriched: DataFrame) -> DataFrame:
    """Return the current orders whose final status is closed."""
    return get_current_orders(enriched).where(col("final_status") == CLOSED)


def seconds_to_close() -> Column:
    """Return the seconds from when an order was placed to its earliest closed status."""
    closed_at = array_min(
        F.filter("statuses", lambda entry: entry["status"] == CLOSED)["dttm"]
    )
    return seconds_between(col("order_dt"), closed_at).cast("double")
