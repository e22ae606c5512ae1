"""Audits that detect where the warehouse's merge rules and data quality issues distort reported metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    map_keys,
    max_by,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from larder.functions.json_values import OBJECT_SCHEMA, with_json_map
from larder.functions.times import DAY, HOUR, MINUTE, WEEK, instant, seconds_between
from larder.operators.constraints import (
    Check,
    ValidationTargets,
    Unique,
    non_negative,
    not_null,
)
from larder.operators.intervals import status_at
from larder.operators.joins import lookup
from larder.operators.ordering import OrderedRows
from larder.plans.enrichment import is_accepted, is_rejected
from larder.plans.model import L_ORDER_PRODUCT, L_ORDER_USER
from larder.schemas import CLOSED, ORDER_TYPE
from larder.session import materialize

# Fields declared in the producers' data contract for order messages, by nesting level.
DECLARED_FIELDS = {
    "envelope": ("object_id", "object_type", "sent_dttm", "payload"),
    "payload": (
        "user",
        "restaurant",
        "date",
        "cost",
        "payment",
        "final_status",
        "order_items",
        "statuses",
    ),
    "item": ("id", "name"),
}

# Inclusive upper bound of each lateness bucket, in seconds. Larger values fall into "longer".
LATENESS_BUCKETS = {
    "in_order": 0,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": WEEK,
}


def schema_drift(messages: DataFrame) -> DataFrame:
    """Profile each field in raw order messages: message count, first and last seen, and whether it is declared."""
    body = col("_body")
    payload = try_element_at(body, lit("payload"))
    items = try_variant_get(payload, "$.order_items", f"array<{OBJECT_SCHEMA}>")
    field_names = {
        "envelope": map_keys(body),
        "payload": map_keys(payload.try_cast(OBJECT_SCHEMA)),
        "item": array_distinct(flatten(transform(array_compact(items), map_keys))),
    }
    levels = [
        struct(
            lit(level).alias("level"),
            field_names[level].alias("fields"),
            lit(list(declared)).alias("agreed"),
        )
        for level, declared in DECLARED_FIELDS.items()
    ]
    return (
        with_json_map(messages, "body", "_body")
        .where(
            try_element_at(body, lit("object_type")).try_cast("string") == ORDER_TYPE
        )
        .select("received_at", inline(array(*levels)))
        .withColumn("field", explode("fields"))
        .groupBy("level", "field")
        .agg(
            expr("count(*) AS message_cnt"),
            expr("min(received_at) AS first_seen"),
            expr("max(received_at) AS last_seen"),
            expr("bool_or(array_contains(agreed, field)) AS declared"),
        )
    )


def find_failed_polls(validated_messages: DataFrame, poll_size: int = 50) -> DataFrame:
    """Find the polls on which an all-or-nothing consumer would fail, and count the orders lost in each.

    An order is lost if none of its accepted messages is in a poll that succeeds.
    """
    outcomes = validated_messages.select(
        "arrival",
        is_rejected().alias("bad"),
        when(is_accepted(), col("object_id")).alias("accepted_id"),
    )
    # Materialize first, because sorting samples its input and would parse every message body again.
    polled = (
        OrderedRows.by(materialize(outcomes), ["arrival"]).row_number("row_no").rows
    )
    polled = polled.withColumn("poll_no", expr(f"(row_no - 1) DIV {poll_size}"))
    polled = polled.withColumn(
        "failed", bool_or("bad").over(Window.partitionBy("poll_no"))
    )
    consumed_ids = (
        polled.where("NOT failed AND accepted_id IS NOT NULL")
        .selectExpr("accepted_id", "true AS safe")
        .distinct()
    )
    return (
        lookup(polled.where("failed"), consumed_ids, ["accepted_id"], "left")
        .groupBy("poll_no")
        .agg(
            expr("min(arrival) AS first_arrival"),
            expr("max(arrival) AS last_arrival"),
            expr("count_if(bad) AS bad_cnt"),
            expr("count(accepted_id) AS accepted_cnt"),
            expr("count(DISTINCT if(safe, NULL, accepted_id)) AS lost_order_cnt"),
        )
    )


def compute_daily_lateness(messages: DataFrame) -> DataFrame:
    """Count messages per received day and lateness bucket.

    Lateness is measured against the running maximum of `sent_dttm` in arrival order.
    """
    message_times = messages.selectExpr(
        "arrival", "sent_dttm", "date(received_at) AS received_day"
    )
    cases = " ".join(
        f"WHEN late <= {limit} THEN '{name}'"
        for name, limit in LATENESS_BUCKETS.items()
    )
    return (
        OrderedRows.by(message_times, ["arrival"])
        .running_max("newest_sent", col("sent_dttm"))
        .rows.withColumn("late", seconds_between(col("sent_dttm"), col("newest_sent")))
        .groupBy("received_day", expr(f"CASE {cases} ELSE 'longer' END AS bucket"))
        .agg(
            expr("count(*) AS message_cnt"),
            expr("bigint(floor(max(late))) AS max_late_seconds"),
        )
    )


def find_late_overwrites(messages: DataFrame) -> DataFrame:
    """Find orders overwritten by a late-arriving older message, with the `arrival` of the message to replay."""
    recency = struct("sent_dttm", "arrival")
    overwritten = (
        messages.groupBy("order_id")
        .agg(
            max_by("sent_dttm", "arrival").alias("staged_sent"),
            F.max("sent_dttm").alias("newest_sent"),
            max_by("final_status", "arrival").alias("staged_status"),
            max_by("final_status", recency).alias("newest_status"),
            max_by("arrival", recency).alias("newest_arrival"),
        )
        .where("staged_sent < newest_sent")
    )
    return (
        lookup(messages.select("order_id", "sent_dttm"), overwritten, ["order_id"])
        .where("sent_dttm > staged_sent")
        .groupBy(*overwritten.columns)
        .agg(count("*").alias("newer_cnt"))
    )


def find_closed_status_mismatches(
    orders: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Find orders that are closed according to either `final_status` or their timeline at `as_of`, but not both."""
    return (
        orders.select(
            "order_id",
            "final_status",
            status_at(col("statuses"), instant(as_of)).alias("timeline_status"),
        )
        .where(f"(final_status <=> '{CLOSED}') != (timeline_status <=> '{CLOSED}')")
        .withColumn(
            "mismatch",
            expr(f"if(final_status = '{CLOSED}', 'announced_only', 'timeline_only')"),
        )
    )


def find_stale_links(orders: DataFrame) -> DataFrame:
    """Find order links created by an earlier load that are absent from the order's latest loaded message.

    `orders` has one row per order and batch, as returned by `larder.plans.vault.latest_orders_per_batch`.
    """
    links_expr = f"stack(2, '{L_ORDER_USER.name}', array(user_id), '{L_ORDER_PRODUCT.name}', item_ids) AS (link_name, ids)"
    window = Window.partitionBy("order_id")
    return (
        orders.selectExpr("order_id", "load_dt", "user_id", "items.id AS item_ids")
        .withColumns(
            {
                "first_load": F.min("load_dt").over(window),
                "last_load": F.max("load_dt").over(window),
            }
        )
        .where("first_load < last_load")
        .selectExpr("order_id", "load_dt", "last_load", links_expr)
        .withColumn("linked_id", explode("ids"))
        .groupBy("order_id", "last_load", "link_name", "linked_id")
        .agg(
            F.min("load_dt").alias("first_batch_ts"),
            F.max("load_dt").alias("last_batch_ts"),
        )
        .where("last_batch_ts < last_load")
        .drop("last_load")
    )


def build_order_validation_rules(orders: DataFrame) -> ValidationTargets:
    """Build the rules that `object_id, payload` rows must satisfy to load into the vault unambiguously."""
    items = orders.selectExpr("inline(payload.order_items)")
    statuses = orders.selectExpr("object_id", "inline(payload.statuses)")
    name_consistency = (
        items.where("id IS NOT NULL")
        .groupBy("id")
        .agg(expr("min(name) = max(name) AS one_name"))
    )
    return [
        (
            orders.select("payload.*"),
            [
                not_null("order_not_null", "date", "cost", "payment"),
                not_null("user_not_null", "user.id", "user.name", "user.login"),
                not_null("restaurant_not_null", "restaurant.id", "restaurant.name"),
                non_negative("amount_non_negative", "cost", "payment"),
            ],
        ),
        (items, [not_null("item_not_null", "id", "name", "category")]),
        (
            statuses,
            [
                not_null("status_not_null", "status", "dttm"),
                Unique("status_unique", ("object_id", "dttm")),
            ],
        ),
        (name_consistency, [Check("product_name_unique", "one_name")]),
    ]
