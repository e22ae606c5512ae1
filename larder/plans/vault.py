"""Data Vault layer: loads enriched orders into hubs, links and satellites.

`batch_ts` is a message's load time. Within a batch, only the latest message per order by arrival is
loaded. Any number of batches can be loaded in a single pass, with the same result as loading them
sequentially, so catching up on a backlog takes no more Spark jobs than a single batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from larder.functions.json_values import encode
from larder.functions.keys import hash_key, ordered_key, pack_keys, unpack_keys
from larder.functions.times import format_timestamp
from larder.operators.intervals import is_open, build_status_intervals
from larder.operators.joins import KeySet, lookup
from larder.operators.merge import (
    get_new_records,
    get_latest_records,
    get_changes_across_loads,
    get_scd2_changes,
)
from larder.operators.picking import ROW_ID, with_row_id, filter_by_row_ids
from larder.plans import by_user
from larder.plans.certification import COLUMN_STATISTICS, certify
from larder.plans.decoding import as_topic_messages, is_order, order_as_json
from larder.plans.model import (
    BY_USER_TABLES,
    H_CATEGORY,
    H_ORDER,
    H_PRODUCT,
    H_RESTAURANT,
    H_USER,
    LATE_BATCHES,
    LOAD_SOURCE,
    RECEIVED_ORDERS,
    S_ORDER_STATUS,
    UNADOPTED_ROWS,
    UNUSABLE_MESSAGES,
    VAULT_TABLES,
    Hub,
    Satellite,
    VaultTable,
)
from larder.schemas import CLOSED, TIME
from larder.session import run_concurrently
from larder.sources.layer import Load, Snapshot

# Tables derived from the loaded batches.
DERIVED_TABLES = (*VAULT_TABLES, *BY_USER_TABLES, LATE_BATCHES, COLUMN_STATISTICS)
TABLES = (*DERIVED_TABLES, RECEIVED_ORDERS, UNUSABLE_MESSAGES, UNADOPTED_ROWS)

# Progress keys: the layer's latest load time, the batches that can still be reloaded, and
# whether any hub keys were inherited from another system.
LOADED_UNTIL = "loaded_until"
OPEN_BATCHES = "open_batches"
HAS_INHERITED_KEYS = "has_inherited_keys"

_ORDER_HUBS = (H_ORDER, H_USER, H_RESTAURANT)
_ITEM_HUBS = (H_PRODUCT, H_CATEGORY)


def unusable_reason() -> Column:
    """Return the reason an order cannot be loaded, or null if it can. Vault columns are not nullable."""
    return expr("""CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN payload.user.id IS NULL OR payload.user.name IS NULL OR payload.user.login IS NULL
            THEN 'incomplete_user'
        WHEN payload.restaurant.id IS NULL OR payload.restaurant.name IS NULL THEN 'incomplete_restaurant'
        WHEN payload.date IS NULL OR payload.cost IS NULL OR payload.payment IS NULL OR object_id IS NULL
            OR payload.final_status IS NULL OR payload.order_items IS NULL THEN 'incomplete_order'
        WHEN exists(payload.order_items, item -> item.id IS NULL OR item.name IS NULL OR item.category IS NULL)
            THEN 'incomplete_item'
        WHEN exists(payload.statuses, entry -> entry.status IS NULL OR entry.dttm IS NULL)
            THEN 'incomplete_status'
        END""")


def filter_usable_messages(messages: DataFrame) -> DataFrame:
    """Return the typed order messages that have all required fields."""
    return messages.where(is_order() & unusable_reason().isNull())


def latest_orders_per_batch(messages: DataFrame) -> DataFrame:
    """Return the latest usable message per order and batch as a flattened row."""
    return get_latest_records(
        _flatten_orders(messages), ["order_id", "load_dt"], "arrival"
    )


def _flatten_orders(messages: DataFrame) -> DataFrame:
    return filter_usable_messages(messages).selectExpr(
        "object_id AS order_id",
        "batch_ts AS load_dt",
        "arrival",
        "payload.date AS order_dt",
        "payload.cost",
        "payload.payment",
        "payload.user.id AS user_id",
        "payload.user.name AS username",
        "payload.user.login AS userlogin",
        "payload.restaurant.id AS restaurant_id",
        "payload.restaurant.name AS restaurantname",
        "payload.order_items AS items",
        "payload.statuses",
    )


def hub_key(hub: Hub, packed: bool = False) -> Column:
    """Compute the hub's surrogate key from its business key column."""
    make_key = ordered_key if hub is H_ORDER else hash_key
    return make_key(hub.name, hub.business_key, packed=packed)


def row_surrogate_key(table: VaultTable) -> Column:
    """Compute a row's surrogate key from its immutable natural key columns."""
    if isinstance(table, Hub):
        return hub_key(table)
    return hash_key(
        table.name, *(expr(f"string({name})") for name in table.natural_key)
    )


def with_hub_keys(
    load: Load, vault: Snapshot, df: DataFrame, hubs: Sequence[Hub]
) -> DataFrame:
    """Add packed hub keys for the business keys in a materialized `df`. Only inherited keys require a lookup.

    If `df` has row IDs, only the business keys go through the lookups; the other columns are joined back once.
    """
    computed_keys = {hub.pk: hub_key(hub, packed=True) for hub in hubs}
    if not vault.progress.get(HAS_INHERITED_KEYS):
        return df.withColumns(computed_keys)
    has_row_id = ROW_ID in df.columns
    keyed = df.select(ROW_ID, *(hub.business_key for hub in hubs)) if has_row_id else df
    for hub in hubs:
        stored_keys = KeySet(df, hub.business_key, exact=False).restrict(
            vault.read(hub).select(hub.business_key, hub.pk)
        )
        keyed = lookup(
            keyed, pack_keys(stored_keys, hub.pk), [hub.business_key], "left"
        )
    if has_row_id:
        keyed = df.join(keyed.select(ROW_ID, *computed_keys), ROW_ID).drop(ROW_ID)
    return load.keep(keyed).withColumns(
        {pk: coalesce(pk, key) for pk, key in computed_keys.items()}
    )


def with_hubs(*tables: VaultTable) -> list[VaultTable]:
    """Return the given tables and their parent hubs, without duplicates."""
    return list(
        dict.fromkeys(
            required for table in tables for required in (*table.parents, table)
        )
    )


def with_business_keys(vault: Snapshot, table: VaultTable) -> DataFrame:
    """Return a table's current rows with the business key of each parent hub."""
    df = vault.read(table)
    for hub in table.parents:
        df = lookup(df, vault.read(hub).select(hub.pk, hub.business_key), [hub.pk])
    return df


def loaded_until(vault: Snapshot) -> datetime | None:
    """Return the vault's latest load time, or None if none is recorded."""
    recorded = vault.progress.get(LOADED_UNTIL)
    return datetime.fromisoformat(recorded) if recorded else None


def load_orders(
    load: Load,
    messages: DataFrame,
    tables: Sequence[VaultTable] = VAULT_TABLES,
    load_src: str = LOAD_SOURCE,
) -> None:
    """Merge typed messages into `tables` and certify the tables. Messages must not predate the vault's last load."""
    item_tables = [
        table
        for table in tables
        if any(hub in _ITEM_HUBS for hub in (table, *table.parents))
    ]
    hubs = [table for table in with_hubs(*tables) if isinstance(table, Hub)]
    # Prune to the columns the target tables need, so that no others are shuffled or materialized.
    required_columns = {
        "order_id",
        "arrival",
        "load_dt",
        *(name for table in (*tables, *hubs) for name in table.columns),
    }
    required_columns |= {
        name
        for name, is_required in (
            ("items", item_tables),
            ("statuses", S_ORDER_STATUS in tables),
        )
        if is_required
    }

    def prepare_source(df: DataFrame, source_hubs: Sequence[Hub]) -> DataFrame:
        hubs_by_pk = {hub.pk: hub for hub in source_hubs if hub in hubs}
        df = with_hub_keys(load, load.before, df, list(hubs_by_pk.values()))
        load.focus(unpack_keys(df, *hubs_by_pk), *hubs_by_pk, exact=False)
        return df

    incoming = _flatten_orders(messages)
    incoming = load.keep(
        with_row_id(
            incoming.select(
                *(name for name in incoming.columns if name in required_columns)
            )
        )
    )
    latest_load_time = incoming.agg(F.max("load_dt")).first()[0]
    if latest_load_time is None:
        return
    load.progress[LOADED_UNTIL] = latest_load_time.isoformat()
    load.progress.pop(OPEN_BATCHES, None)
    arrivals = incoming.selectExpr(
        "order_id", "load_dt", "zeroifnull(arrival) AS arrival", ROW_ID
    )
    orders = prepare_source(
        filter_by_row_ids(
            incoming,
            get_latest_records(arrivals, ["order_id", "load_dt"], "arrival"),
            load.keep,
        ),
        _ORDER_HUBS,
    )
    items = prepare_source(_explode_items(orders), _ITEM_HUBS) if item_tables else None

    def merge_table(table: VaultTable) -> None:
        load.append(
            table,
            _compute_changes(
                table,
                load.stored(table),
                items if table in item_tables else orders,
                load_src,
            ),
        )

    run_concurrently(
        load.layer.spark, [partial(merge_table, table) for table in tables]
    )
    run_concurrently(
        load.layer.spark,
        [partial(certify, load, tables), partial(by_user.extend, load)],
    )


def quarantine(load: Load, messages: DataFrame) -> None:
    """Quarantine the order messages that cannot be loaded, recording the reason."""
    unusable = (
        messages.where(is_order())
        .withColumn("reason", unusable_reason())
        .where("reason IS NOT NULL")
        .withColumn("message", order_as_json())
    )
    load.focus(unusable, "arrival")
    load.append(
        UNUSABLE_MESSAGES,
        get_new_records(load.stored(UNUSABLE_MESSAGES), unusable, ["arrival"]),
    )


def build_closed_events(messages: DataFrame) -> DataFrame:
    """Build one topic message for each usable message whose final status is closed.

    Superseded and redelivered messages also produce an event. The marts recompute their counters rather
    than increment them, so extra events are harmless.
    """
    payload = expr("""struct(
            payload.final_status,
            string(payload.date) AS date,
            payload.user.id AS user_id,
            transform(payload.order_items, item -> struct(item.id AS product_id, item.category AS category_name))
                AS products
        ) AS payload""")
    event = struct(
        "object_id",
        "object_type",
        format_timestamp(col("batch_ts"), 3).alias("sent_dttm"),
        payload,
    )
    return as_topic_messages(filter_closed_messages(messages), encode(event))


def filter_closed_messages(messages: DataFrame) -> DataFrame:
    """Return the usable messages whose final status is closed, regardless of their status history."""
    return filter_usable_messages(messages).where(col("payload.final_status") == CLOSED)


def _explode_items(orders: DataFrame) -> DataFrame:
    order_columns = [
        name
        for name in (H_ORDER.pk, H_RESTAURANT.pk, "arrival", "load_dt")
        if name in orders.columns
    ]
    return orders.selectExpr(
        *order_columns, "posexplode(items) AS (item_no, item)"
    ).selectExpr(
        *order_columns,
        "item_no",
        "item.id AS product_id",
        "item.name AS productname",
        "item.category AS category_name",
    )


def _compute_changes(
    table: VaultTable, stored: DataFrame, source: DataFrame, load_src: str
) -> DataFrame:
    hub_keys = [hub.pk for hub in table.parents]
    stored = pack_keys(stored, *hub_keys)
    # Populate these columns for new rows only after the last shuffle.
    generated_columns = {table.pk: row_surrogate_key(table), "load_src": lit(load_src)}
    if not table.mutable:
        changes = _find_new_rows(table, stored, source)
    elif table is S_ORDER_STATUS:
        changes = _status_changes(stored.drop(*generated_columns), source)
    else:
        changes = _version_changes(table, stored, source)
        generated_columns = {
            name: coalesce(name, value) for name, value in generated_columns.items()
        }
    return unpack_keys(changes, *hub_keys).withColumns(generated_columns)


def _find_new_rows(
    table: VaultTable, stored: DataFrame, source: DataFrame
) -> DataFrame:
    # With string columns only in the key, selecting the first row per key uses a hash aggregation and avoids a sort.
    key = table.natural_key
    timestamp_columns = [
        name for name, data_type in table.columns.items() if data_type == TIME
    ]
    return get_new_records(
        stored, source.select(*key, *timestamp_columns), key, first_by="load_dt"
    )


def _version_changes(
    table: Satellite, stored: DataFrame, source: DataFrame
) -> DataFrame:
    # If a key has several values in one batch, use the latest message and break ties by the last item position.
    sort_columns = [name for name in ("arrival", "item_no") if name in source.columns]
    versions = source.selectExpr(
        table.hub.pk, *table.attributes, "load_dt AS start_dt", *sort_columns
    )
    # Each order is already deduplicated to one message per batch.
    incoming = (
        versions
        if table.hub is H_ORDER
        else get_latest_records(versions, table.natural_key, *sort_columns)
    )
    incoming = incoming.withColumns(
        dict.fromkeys((table.pk, "load_src"), lit(None).cast("string"))
    )
    return get_scd2_changes(stored, incoming, [table.hub.pk], table.attributes)


def _status_changes(stored: DataFrame, orders: DataFrame) -> DataFrame:
    intervals = build_status_intervals(
        orders.select(H_ORDER.pk, "load_dt", "statuses"), "statuses"
    )
    # A status dated one second after the open-end sentinel would have the same key as its predecessor.
    incoming = intervals.where(isnull("next_dt") | ~is_open())
    return get_changes_across_loads(
        stored,
        incoming,
        S_ORDER_STATUS.key,
        tracked=["status", "start_dt"],
        loaded_at="load_dt",
    )
