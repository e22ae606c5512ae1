"""Staging layer: stores the latest enriched message per order by arrival and quarantines rejected messages."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, expr, isnull, lit, sha2, unhex, when

from larder.functions.json_values import json_equals
from larder.functions.times import instant
from larder.operators.joins import KeySet
from larder.operators.merge import get_new_records, get_latest_records
from larder.operators.ordering import OrderedRows
from larder.operators.picking import ROW_ID, with_row_id, filter_by_row_ids
from larder.plans.certification import COLUMN_STATISTICS, certify
from larder.plans.decoding import as_topic_messages, decode, is_order, order_as_json
from larder.plans.documents import Documents, DocumentStore
from larder.plans.enrichment import (
    ACCEPTED,
    LOOKUP_MISSES,
    SKIPPED,
    is_accepted,
    is_rejected,
    validate_and_enrich,
)
from larder.plans.model import LAST_ARRIVALS, ORDER_EVENTS, REJECTED_MESSAGES
from larder.plans.republishing import with_enriched_json
from larder.session import run_concurrently
from larder.sources.inputs import repartition_small_scan
from larder.sources.layer import IS_NEW, Load, Table

_log = logging.getLogger(__name__)

# Per-message results of the most recent `retry_quarantine` run.
LAST_RETRY = Table(
    "last_retry",
    {
        "arrival": "bigint",
        "object_id": "bigint",
        "old_verdict": "string",
        "new_verdict": "string",
        "staged": "boolean",
    },
    key=("arrival",),
)

TABLES = (ORDER_EVENTS, LAST_ARRIVALS, REJECTED_MESSAGES, LAST_RETRY, COLUMN_STATISTICS)
# Progress key for the layer's latest batch timestamp.
_STAGED_UNTIL = "staged_until"


class RejectedMessagesError(Exception):
    """Raised when a batch loaded in strict mode contains rejected messages."""


def load_messages(
    load: Load,
    messages: DataFrame,
    documents: DocumentStore,
    strict: bool = False,
    forwarding: bool = False,
) -> DataFrame:
    """Validate, enrich and stage raw messages. Return the accepted ones, readable until the load ends.

    Rejected messages are quarantined or, in `strict` mode, fail the whole load.
    """
    decoded = load.keep(decode(repartition_small_scan(messages)))
    validated = load.keep(
        _with_output_message(
            validate_and_enrich(
                decoded, documents.for_orders(decoded.where(is_order()))
            )
        )
    )
    accepted = validated.where(is_accepted())
    verdict_counts = count_verdicts(validated, strict)

    write_tasks = [partial(_record_batch_time, load, validated)]
    if verdict_counts.keys() - {ACCEPTED, SKIPPED}:
        write_tasks.append(partial(quarantine, load, validated))
    if ACCEPTED in verdict_counts:
        write_tasks.append(partial(upsert_orders, load, accepted))
        if forwarding:
            write_tasks.append(partial(forward, load, accepted))
    run_concurrently(load.layer.spark, write_tasks)
    return accepted


def count_verdicts(validated: DataFrame, strict: bool = False) -> dict[str, int]:
    """Log and return the message count per verdict. In `strict` mode, raise if any message was rejected."""
    counts = dict(sorted(validated.groupBy("verdict").count().collect()))
    _log.info("verdicts: %s", counts)
    if strict and counts.keys() - {ACCEPTED, SKIPPED}:
        first_rejected_arrival = (
            validated.where(is_rejected()).agg(F.min("arrival")).first()[0]
        )
        raise RejectedMessagesError(
            f"{counts}, first rejected at arrival {first_rejected_arrival}"
        )
    return counts


def forward(load: Load, accepted: DataFrame) -> None:
    """Send every accepted message downstream as enriched JSON, whether or not it changed its order."""
    load.send(as_topic_messages(accepted, col("message")))


def without_accepted_bodies(validated: DataFrame) -> DataFrame:
    """Set `body` to null except on rejected messages, which keep it for the quarantine table."""
    return validated.withColumn("body", when(is_rejected(), col("body")))


def quarantine(load: Load, validated: DataFrame) -> None:
    """Append newly rejected messages to the quarantine table with their body and verdict."""
    rejected = validated.where(is_rejected())
    load.focus(rejected, "arrival")
    load.append(
        REJECTED_MESSAGES,
        get_new_records(load.stored(REJECTED_MESSAGES), rejected, ["arrival"]),
    )


def upsert_orders(load: Load, orders: DataFrame) -> None:
    """Upsert the latest message per order by arrival, regardless of the sender's timestamp.

    An order is rewritten only if that message differs from the stored one. Batches may be loaded out of
    order: a message that arrived before one already processed for the same order is ignored.

    If `orders` is materialized and has row IDs, only messages for previously staged orders are shuffled.
    """
    has_row_id = ROW_ID in orders.columns

    def select_messages(keys: DataFrame) -> DataFrame:
        return (
            filter_by_row_ids(orders, keys, load.keep)
            if has_row_id
            else orders.join(keys, "arrival", "left_semi")
        )

    load.focus(orders, "object_id", exact=False)
    stored_arrivals = load.stored(LAST_ARRIVALS).withColumnRenamed("arrival", "_seen")
    latest_arrivals = get_latest_records(
        orders.select("object_id", "arrival", *([ROW_ID] if has_row_id else [])),
        ["object_id"],
        "arrival",
    )
    new_arrivals = load.keep(
        latest_arrivals.join(stored_arrivals, "object_id", "left").where(
            "_seen IS NULL OR arrival > _seen"
        )
    )

    changed = select_messages(new_arrivals.where("_seen IS NULL")).withColumn(
        IS_NEW, lit(True)
    )
    if load.before.folders_of(ORDER_EVENTS):
        matched = new_arrivals.where("_seen IS NOT NULL")
        stored = load.before.read(
            ORDER_EVENTS, KeySet(matched, "object_id", exact=False)
        )
        stored = stored.selectExpr(
            "object_id", "sent_dttm AS _sent", "message AS _message"
        )
        # Nearly every change has a new sender timestamp, which short-circuits the JSON comparison.
        is_unchanged = equal_null("sent_dttm", "_sent") & json_equals(
            col("message"), col("_message")
        )
        updated = (
            select_messages(matched)
            .join(stored, "object_id", "left")
            .where(~is_unchanged.eqNullSafe(True))
        )
        changed = changed.unionByName(
            updated.withColumn(IS_NEW, isnull("_message")).drop("_sent", "_message")
        )
    load.append_all({LAST_ARRIVALS: new_arrivals, ORDER_EVENTS: changed})
    certify(load, [ORDER_EVENTS])


def retry_quarantine(load: Load, documents: Documents) -> DataFrame:
    """Revalidate quarantined lookup misses against newer documents.

    Messages that now pass are removed from quarantine and staged, unless a later message for the same
    order was accepted. Results are written to `last_retry`. Return the staged messages as a separate
    batch, timestamped one second after the latest batch.
    """
    quarantined = load.stored(REJECTED_MESSAGES)
    is_retriable = col("verdict").isin(*LOOKUP_MISSES)
    lookup_misses = quarantined.where(is_retriable).withColumnRenamed(
        "verdict", "old_verdict"
    )
    validated = load.keep(
        _with_output_message(
            validate_and_enrich(load.keep(decode(lookup_misses)), documents)
        )
    )
    still_quarantined = quarantined.where(~is_retriable).unionByName(
        validated.where(is_rejected()).select(*quarantined.columns)
    )
    load.replace(REJECTED_MESSAGES, still_quarantined)
    upsert_orders(load, validated.where(is_accepted()))

    staged_arrivals = load.written(LAST_ARRIVALS).selectExpr(
        "arrival", "true AS staged"
    )
    retry_results = validated.join(staged_arrivals, "arrival", "left").fillna(
        False, ["staged"]
    )
    load.replace(LAST_RETRY, retry_results.withColumnRenamed("verdict", "new_verdict"))
    released_at = _record_batch_time(load, validated, timedelta(seconds=1))
    return retry_results.where("staged").withColumn("batch_ts", instant(released_at))


def change_counts(orders: DataFrame) -> DataFrame:
    """Count messages and updates per order, as if the typed messages were applied one by one in arrival order.

    `update_cnt` counts the messages that differ from the previous one, and `changed_arrival` identifies
    the last message that inserted or updated the staged row.
    """
    digests = orders.select(
        "object_id", "arrival", unhex(sha2(order_as_json(), 256)).alias("digest")
    )
    return (
        OrderedRows.by(digests, ["arrival"], within=["object_id"])
        .previous("before", "digest")
        .rows.groupBy("object_id")
        .agg(
            expr("count(*) AS message_cnt"),
            expr("count_if(digest != before.digest) AS update_cnt"),
            expr(
                "max(arrival) FILTER (WHERE digest IS DISTINCT FROM before.digest) AS changed_arrival"
            ),
        )
    )


def _record_batch_time(
    load: Load, messages: DataFrame, delay: timedelta = timedelta()
) -> datetime | None:
    """Record and return the layer's high-water mark: the latest batch timestamp seen, plus `delay`."""
    recorded = load.progress.get(_STAGED_UNTIL)
    timestamps = [
        messages.agg(F.max("batch_ts")).first()[0],
        recorded and datetime.fromisoformat(recorded),
    ]
    if not any(timestamps):
        return None
    high_water_mark = max(filter(None, timestamps)) + delay
    load.progress[_STAGED_UNTIL] = high_water_mark.isoformat()
    return high_water_mark


def _with_output_message(validated: DataFrame) -> DataFrame:
    return with_row_id(without_accepted_bodies(with_enriched_json(validated)))
