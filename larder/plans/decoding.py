"""Deserialize JSON message bodies into typed orders, and serialize orders back to JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, substring, transform, when

from larder.functions.json_values import (
    encode,
    to_integer,
    to_money,
    to_timestamp,
    get_json_type,
    with_json_struct,
)
from larder.schemas import ORDER_TYPE

# Numbers and timestamps are read as strings first, so quoted and unquoted values are parsed the same way.
_RAW_ORDER_SCHEMA = """
    object_id: string, object_type: string, sent_dttm: string,
    payload: struct<
        user: struct<id: string, name: string, login: string>,
        restaurant: struct<id: string, name: string>,
        date: string, cost: string, payment: string, final_status: string,
        order_items: array<struct<id: string, name: string, category: string>>,
        statuses: array<struct<status: string, dttm: string>>>"""
_LOOKUP_IDS_SCHEMA = """
    object_type: string,
    payload: struct<
        user: struct<id: string>, restaurant: struct<id: string>,
        order_items: array<struct<id: string, name: string>>>"""


def is_order() -> Column:
    return col("object_type") == ORDER_TYPE


def decode(messages_df: DataFrame) -> DataFrame:
    """Parse raw or enriched topic messages, adding `object_id, object_type, sent_dttm, payload`.

    Missing or unparseable values become null, and no rows are dropped. Two flags distinguish malformed
    input from missing values: `is_object` is true if the body is a single JSON object, and
    `statuses_misshapen` is true if the optional status list is present but is not an array.
    """
    raw_order = col("_sent")
    payload = raw_order["payload"]
    statuses = transform(
        payload["statuses"],
        lambda entry: entry.withField("dttm", to_timestamp(entry["dttm"])),
    )
    typed_payload = struct(
        payload["user"]
        .withField("id", _scalar_or_null("payload.user.id"))
        .alias("user"),
        payload["restaurant"]
        .withField("id", _scalar_or_null("payload.restaurant.id"))
        .alias("restaurant"),
        to_timestamp(payload["date"]).alias("date"),
        to_money(payload["cost"]).alias("cost"),
        to_money(payload["payment"]).alias("payment"),
        _scalar_or_null("payload.final_status").alias("final_status"),
        payload["order_items"].alias("order_items"),
        statuses.alias("statuses"),
    )
    has_statuses = (get_json_type("body", "$.payload.statuses") != "VOID").eqNullSafe(
        True
    )
    has_malformed_statuses = (
        payload.isNotNull() & payload["statuses"].isNull() & has_statuses
    )
    return with_json_struct(messages_df, "body", _RAW_ORDER_SCHEMA, "_sent").select(
        *messages_df.columns,
        raw_order.isNotNull().alias("is_object"),
        has_malformed_statuses.alias("statuses_misshapen"),
        to_integer(raw_order["object_id"]).alias("object_id"),
        raw_order["object_type"].alias("object_type"),
        to_timestamp(raw_order["sent_dttm"]).alias("sent_dttm"),
        when(payload.isNotNull(), typed_payload).alias("payload"),
    )


def decode_ids(messages_df: DataFrame) -> DataFrame:
    """Return order messages with only the `payload` fields needed for lookups, at under half the cost of `decode`."""
    return (
        with_json_struct(messages_df, "body", _LOOKUP_IDS_SCHEMA, "_sent")
        .select("arrival", "batch_ts", "_sent.*")
        .where(is_order())
    )


def _scalar_or_null(path: str) -> Column:
    """Return the scalar at `path` as a string, or null if the value is a JSON object or array."""
    raw_value = col(f"_sent.{path}")
    return when(
        ~substring(raw_value, 1, 1).isin("{", "[")
        | (get_json_type("body", f"$.{path}") == "STRING"),
        raw_value,
    )


def has_bad_field() -> Column:
    """Return whether a decoded order is missing a required value or has a malformed status list."""
    required_fields = (
        "object_id",
        "sent_dttm",
        "payload.user.id",
        "payload.restaurant.id",
        "payload.date",
        "payload.cost",
        "payload.payment",
        "payload.final_status",
        "payload.order_items",
    )
    return expr(
        f"""{" OR ".join(f"{name} IS NULL" for name in required_fields)}
        OR exists(payload.order_items, item -> item.id IS NULL OR item.name IS NULL)
        OR statuses_misshapen
        OR exists(payload.statuses, entry -> entry.status IS NULL OR entry.dttm IS NULL) IS TRUE"""
    )


def order_as_json() -> Column:
    """Serialize a typed order to the JSON format that `decode` reads."""
    return encode(struct("object_id", "object_type", "sent_dttm", "payload"))


def as_topic_messages(orders_df: DataFrame, body: Column) -> DataFrame:
    """Convert orders to topic messages, keyed by order ID so all versions of an order go to the same partition."""
    return orders_df.select(
        "arrival",
        "received_at",
        "batch_ts",
        col("object_id").cast("string").alias("message_key"),
        body.alias("body"),
    )
