"""The mart layer: closed-order counts per user and product, and per user and category.

Counters are recomputed from the vault rather than incremented, so redelivered and late messages are never
double-counted. An order is counted at `as_of` if the vault, as loaded by `known_at`, has a closed
status interval containing that timestamp. The two timestamps differ only for late-loaded batches.
Links are insert-only, so an item removed from an order is still counted, and a product is counted in
every category it was ever ordered under.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, lead, struct

from larder.functions.json_values import with_json_struct
from larder.functions.keys import pack_keys, unpack_keys
from larder.functions.times import instant, seconds
from larder.operators.joins import KeySet, lookup
from larder.operators.merge import get_changed_records, get_latest_records
from larder.plans import by_user
from larder.plans.batches import with_load_times
from larder.plans.certification import COLUMN_STATISTICS, certify
from larder.plans.model import (
    H_CATEGORY,
    H_ORDER,
    H_PRODUCT,
    H_USER,
    HUBS,
    L_ORDER_PRODUCT,
    L_ORDER_USER,
    L_PRODUCT_CATEGORY,
    MARTS,
    S_ORDER_STATUS,
    S_PRODUCT_NAMES,
    TAKEN_EVENTS,
    USER_CATEGORY_COUNTERS,
    USER_CLOSINGS,
    USER_PRODUCT_COUNTERS,
    USER_PURCHASES,
    VaultTable,
)
from larder.plans.vault import HAS_INHERITED_KEYS, with_hub_keys, with_hubs
from larder.schemas import CLOSED, ORDER_TYPE
from larder.session import run_concurrently
from larder.sources.layer import Load, Snapshot, Table

TABLES = (*MARTS, TAKEN_EVENTS, COLUMN_STATISTICS)
# Key in the layer's progress state for the high-water mark: the timestamp of the latest event batch.
_COUNTED_UNTIL = "counted_until"

_IN_INTERVAL_CONDITION = "as_of BETWEEN start_dt AND end_dt AND known_at >= known_from AND (known_at < revised_dt) IS NOT FALSE"

CLOSED_EVENT_SCHEMA = """
    object_id: bigint, object_type: string, sent_dttm: string,
    payload: struct<
        final_status: string, date: string, user_id: string,
        products: array<struct<product_id: string, category_name: string>>>"""


def required_vault_tables(*marts: Table) -> list[VaultTable]:
    """Return the vault tables that the given marts depend on."""
    label_tables = {
        USER_PRODUCT_COUNTERS: S_PRODUCT_NAMES,
        USER_CATEGORY_COUNTERS: L_PRODUCT_CATEGORY,
    }
    return with_hubs(
        L_ORDER_USER,
        L_ORDER_PRODUCT,
        *(label_tables[mart] for mart in marts),
        S_ORDER_STATUS,
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse topic messages and return the closed-order events, with their fields as columns."""
    events = with_json_struct(messages, "body", CLOSED_EVENT_SCHEMA, "_event").select(
        *messages.columns, "_event.*"
    )
    return events.where(
        (col("object_type") == ORDER_TYPE) & (col("payload.final_status") == CLOSED)
    )


def ingest_events(load: Load, vault: Snapshot, events: DataFrame) -> None:
    """Store closed-order events (`user_id, batch_ts, arrival, order_id`) and recount their users as of each batch.

    Batches may arrive out of order. After an older batch, the later recounts for its users are replayed.
    """
    load.append(TAKEN_EVENTS, events)
    events = load.written(TAKEN_EVENTS)
    min_batch_ts, max_batch_ts = events.agg(
        F.min("batch_ts"), F.max("batch_ts")
    ).first()
    if min_batch_ts is None:
        return
    counted_until = datetime.fromisoformat(
        load.progress.get(_COUNTED_UNTIL, min_batch_ts.isoformat())
    )
    if min_batch_ts < counted_until:
        stored_events = load.before.scan(TAKEN_EVENTS, KeySet(events, "user_id"))
        events = events.unionByName(
            stored_events.where(col("batch_ts") > instant(min_batch_ts))
        )
    load.progress[_COUNTED_UNTIL] = max(max_batch_ts, counted_until).isoformat()
    requests = with_load_times(vault, events).selectExpr(
        "user_id", "batch_ts AS as_of", "load_dt AS known_at"
    )
    recount(load, vault, requests)


def recount(
    load: Load, vault: Snapshot, requests: DataFrame, marts: Sequence[Table] = MARTS
) -> None:
    """Recompute and upsert the counters of the users in `requests` (`user_id, as_of`) from their full history.

    `known_at` defaults to `as_of` if `requests` has no such column; the two must increase together. A user
    may be requested at several timestamps. The result matches recounting at each in sequence, but each order
    is processed once and other users' orders are not read. A counter that would drop to zero keeps its last
    value; only `rebuild` clears it. The vault may already be loaded past the requested timestamps.
    """
    known_at_sql = "known_at" if "known_at" in requests.columns else "as_of AS known_at"
    requests = load.keep(
        requests.selectExpr("user_id", "as_of", known_at_sql).distinct()
    )
    requests = with_hub_keys(load, vault, requests, [H_USER]).drop("user_id")
    min_known_at, *upper_bounds = requests.agg(
        F.min("known_at"), F.max("as_of"), F.max("known_at")
    ).first()
    if min_known_at is None:
        return
    user_keys = unpack_keys(requests, H_USER.pk)
    users = KeySet(user_keys, H_USER.pk, exact=False)
    closed_orders = _join_latest_request(
        _closed_intervals(_read_with_packed_keys(vault, USER_CLOSINGS, users)),
        requests,
        *upper_bounds,
    )
    purchases = load.keep(
        _join_order_products(
            closed_orders, _read_with_packed_keys(vault, USER_PURCHASES, users)
        )
    )
    products = KeySet(unpack_keys(purchases, H_PRODUCT.pk), H_PRODUCT.pk, exact=False)
    load.focus(
        user_keys.withColumnRenamed(H_USER.pk, "user_id"), "user_id", exact=False
    )

    def upsert(mart: Table) -> None:
        counters = _compute_counters(
            mart, vault, purchases, min_known_at, upper_bounds[1], products
        )
        load.append(
            mart,
            get_changed_records(load.stored(mart), counters, mart.key, mart.values),
        )

    run_concurrently(load.layer.spark, [partial(upsert, mart) for mart in marts])
    certify(load, marts)


def rebuild(
    load: Load,
    vault: Snapshot,
    as_of: datetime | None,
    marts: Sequence[Table] = MARTS,
    known_at: datetime | None = None,
) -> None:
    """Fully refresh the marts for all users from the links and satellites, clearing stale counters and names."""
    known_at = known_at or as_of
    intervals = _closed_intervals(by_user.build_user_closings(vault)).withColumns(
        {"as_of": instant(as_of), "known_at": instant(known_at)}
    )
    purchases = _join_order_products(
        intervals.where(_IN_INTERVAL_CONDITION),
        _read_with_packed_keys(vault, L_ORDER_PRODUCT),
    )
    if len(marts) > 1:
        purchases = load.keep(purchases)
    writes = [
        partial(
            load.replace,
            mart,
            _compute_counters(mart, vault, purchases, known_at, known_at),
        )
        for mart in marts
    ]
    run_concurrently(load.layer.spark, writes)
    certify(load, marts)


def with_business_ids(vault: Snapshot, counters: DataFrame) -> DataFrame:
    """Replace the user and product hub keys in mart rows with business keys. Categories are identified by name."""
    hubs = [hub for hub in (H_USER, H_PRODUCT) if hub.business_key in counters.columns]
    counters = pack_keys(counters, *(hub.business_key for hub in hubs))
    for hub in hubs:
        keyed_counters = counters.withColumnRenamed(hub.business_key, hub.pk)
        key_mapping = _read_with_packed_keys(vault, hub).select(
            hub.pk, hub.business_key
        )
        counters = lookup(keyed_counters, key_mapping, [hub.pk]).select(
            *counters.columns
        )
    return counters.drop("category_id")


def find_counter_drift(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """Return the product counters that differ between an incrementally maintained mart and a full recount."""
    key = list(USER_PRODUCT_COUNTERS.key)
    drift_type_sql = """CASE
        WHEN stored_cnt IS NULL THEN 'missing'
        WHEN recount_cnt IS NULL THEN 'obsolete'
        WHEN stored_cnt != recount_cnt THEN 'count'
        WHEN stored_name != recount_name THEN 'name'
    END AS drift"""
    stored = pack_keys(stored, *key)
    recounted = pack_keys(recounted, *key)
    differences = (
        stored.selectExpr(
            *key, "order_cnt AS stored_cnt", "product_name AS stored_name"
        )
        .join(
            recounted.selectExpr(
                *key, "order_cnt AS recount_cnt", "product_name AS recount_name"
            ),
            key,
            "full",
        )
        .selectExpr(
            *key,
            drift_type_sql,
            "stored_cnt",
            "recount_cnt",
            "stored_name",
            "recount_name",
        )
        .where("drift IS NOT NULL")
    )
    return unpack_keys(differences, *key)


def _read_with_packed_keys(
    vault: Snapshot, table: Table, key_filter: KeySet | None = None
) -> DataFrame:
    return pack_keys(
        vault.read(table, key_filter),
        *(hub.pk for hub in HUBS if hub.pk in table.columns),
    )


def _closed_intervals(closings: DataFrame) -> DataFrame:
    """Return the closed status intervals per user and order, each known from `known_from` until `revised_dt`, if set."""
    revision_window = Window.partitionBy(H_USER.pk, *S_ORDER_STATUS.key).orderBy(
        "load_dt"
    )
    intervals = closings.withColumn(
        "revised_dt", lead("load_dt").over(revision_window)
    ).where("is_closed")
    return intervals.selectExpr(
        H_USER.pk,
        H_ORDER.pk,
        "start_dt",
        "end_dt",
        "greatest(load_dt, linked_dt) AS known_from",
        "revised_dt",
    )


def _join_latest_request(
    intervals: DataFrame,
    requests: DataFrame,
    max_as_of: datetime,
    max_known_at: datetime,
) -> DataFrame:
    """Join each interval to its user's latest request within that interval, dropping unmatched intervals.

    A counter's final value comes from the last recount that matched any order for it. The orders
    matched by that recount are exactly those for which it is also the latest matching request.
    """

    def ends_before(as_of: Column, known_at: Column) -> Column:
        return (col("end_dt") < as_of) | (col("revised_dt") <= known_at).eqNullSafe(
            True
        )

    next_request = lead(struct("as_of", "known_at")).over(
        Window.partitionBy(H_USER.pk).orderBy("known_at")
    )
    # Nearly all intervals extend past the latest request overall. Join those only to their user's last
    # request, to avoid comparing every order of a high-volume user with every batch.
    candidates = requests.withColumn("next", next_request).selectExpr(
        "*", "explode(if(next IS NULL, array(true, false), array(false))) AS outlasts"
    )
    intervals = intervals.withColumn(
        "outlasts", ~ends_before(instant(max_as_of), instant(max_known_at))
    )
    is_latest = isnull("next") | ends_before(col("next.as_of"), col("next.known_at"))
    return lookup(intervals, candidates, [H_USER.pk, "outlasts"]).where(
        expr(_IN_INTERVAL_CONDITION) & is_latest
    )


def _join_order_products(closed_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per user, `known_at`, closed order and product linked to that order by `known_at`."""
    return (
        closed_orders.select(H_ORDER.pk, H_USER.pk, "known_at")
        .distinct()
        .join(
            items, [name for name in (H_ORDER.pk, H_USER.pk) if name in items.columns]
        )
        .where("load_dt <= known_at")
        .select(H_USER.pk, "known_at", H_ORDER.pk, H_PRODUCT.pk)
    )


def _compute_counters(
    mart: Table,
    vault: Snapshot,
    purchases: DataFrame,
    min_known_at: datetime | None,
    max_known_at: datetime | None,
    products: KeySet | None = None,
) -> DataFrame:
    """Aggregate purchases into mart rows, keeping the latest value of each counter.

    `purchases` has packed keys and `known_at` values from `min_known_at` through `max_known_at`.
    """
    compute_fn = (
        _compute_category_counters
        if mart is USER_CATEGORY_COUNTERS
        else _compute_product_counters
    )
    return unpack_keys(
        compute_fn(vault, purchases, min_known_at, max_known_at, products).toDF(
            *mart.columns
        ),
        *mart.key,
    )


def _compute_product_counters(
    vault: Snapshot,
    purchases: DataFrame,
    min_known_at: datetime | None,
    max_known_at: datetime | None,
    products: KeySet | None,
) -> DataFrame:
    key = [H_USER.pk, H_PRODUCT.pk]
    counts = purchases.groupBy(*key, "known_at").agg(count("*").alias("order_cnt"))
    if min_known_at != max_known_at:
        counts = get_latest_records(counts, key, "known_at")
    # A name is valid until the next version starts, including the one-second gap between their intervals.
    names = _read_with_packed_keys(vault, S_PRODUCT_NAMES, products).withColumn(
        "replaced_dt", col("end_dt") + seconds(1)
    )
    names = names.where(col("replaced_dt") > instant(min_known_at))
    named_counts = lookup(counts, names, [H_PRODUCT.pk]).where(
        "start_dt <= known_at AND known_at < replaced_dt"
    )
    if vault.progress.get(HAS_INHERITED_KEYS):
        # Legacy versions may overlap. Keep the latest `start_dt`, breaking ties by the latest `end_dt`.
        named_counts = get_latest_records(named_counts, key, "start_dt", "end_dt")
    return named_counts.select(*key, "productname", "order_cnt")


def _compute_category_counters(
    vault: Snapshot,
    purchases: DataFrame,
    min_known_at: datetime | None,
    max_known_at: datetime | None,
    products: KeySet | None,
) -> DataFrame:
    key = [H_USER.pk, H_CATEGORY.pk]
    counts = (
        lookup(
            purchases,
            _read_with_packed_keys(vault, L_PRODUCT_CATEGORY, products),
            [H_PRODUCT.pk],
        )
        .where("load_dt <= known_at")
        .groupBy(*key, "known_at")
        .agg(count_distinct(H_ORDER.pk).alias("order_cnt"))
    )
    if min_known_at != max_known_at:
        counts = get_latest_records(counts, key, "known_at")
    return lookup(
        counts, _read_with_packed_keys(vault, H_CATEGORY), [H_CATEGORY.pk]
    ).select(*key, "category_name", "order_cnt")
