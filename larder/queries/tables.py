"""Queries that merge into, read, validate and maintain existing tables."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from larder.functions.times import instant
from larder.operators import constraints, intervals, merge
from larder.operators.joins import union_all
from larder.plans import batches, certification, inherited, marts, vault
from larder.plans.daily_orders import ORDERS_BY_DAY, merge_orders
from larder.plans.decoding import is_order
from larder.plans.documents import parse_document_writes
from larder.plans.model import (
    H_PRODUCT,
    H_USER,
    S_PRODUCT_NAMES,
    S_USER_NAMES,
    UNADOPTED_ROWS,
    USER_CATEGORY_COUNTERS,
    USER_PRODUCT_COUNTERS,
    VAULT_TABLES,
    Link,
    VaultTable,
)
from larder.plans.warehouse import Warehouse, last_batch_time
from larder.queries.workspace import new_layer, new_warehouse, with_validity_as_text
from larder.reports import audits, history
from larder.reports.orders import order_messages
from larder.schemas import MONEY_TOTAL
from larder.sources import inputs
from larder.sources.files import stored

_log = logging.getLogger(__name__)

SNAPSHOT_TIME = datetime(2024, 2, 26)
MONTH_STARTS = tuple(
    date(2023 + month // 12, month % 12 + 1, 1) for month in range(1, 13)
)
PROFILED_COLUMNS = (
    "object_id",
    "object_type",
    "sent_dttm",
    "payload.user.id",
    "payload.user.name",
    "payload.restaurant.id",
    "payload.date",
    "payload.cost",
    "payload.final_status",
)


def merge_upsert_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the write log into the user snapshot and return each row with its merge action."""
    writes = parse_document_writes(
        inputs.read(spark, data_dir, "document_writes"), "user"
    )
    latest_writes = merge.get_latest_records(writes, ["_id"], "write_seq")
    merged = merge.upsert_changed(
        inputs.read(spark, data_dir, "user_docs"),
        latest_writes,
        ["_id"],
        ["name", "login"],
    )
    return stored(merged, "user_docs").withColumnRenamed("_id", "user_id")


def merge_insert_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert ordered products missing from the legacy product hub, preserving existing keys."""
    messages = order_messages(inputs.read(spark, data_dir, "enriched_orders"))
    ordered_products = messages.selectExpr(
        "explode(product_ids) AS product_id", "batch_ts AS load_dt"
    )
    return stored(
        inherited.extend_hub(
            H_PRODUCT,
            _read_inherited_table(spark, data_dir, H_PRODUCT),
            ordered_products,
        ),
        H_PRODUCT.name,
    )


def merge_scd2(
    spark: SparkSession, data_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Merge the user snapshot into the legacy SCD2 name history and return each version with its merge action."""
    user_snapshot = inputs.read(spark, data_dir, "user_docs").toDF(
        "user_id", *S_USER_NAMES.attributes
    )
    name_history = _read_inherited_table(spark, data_dir, S_USER_NAMES)
    hub = _read_inherited_table(spark, data_dir, H_USER)
    merged = stored(
        inherited.extend_satellite(
            S_USER_NAMES, name_history, hub, user_snapshot, load_time
        ),
        S_USER_NAMES.name,
    )
    _log.info(
        "%s: closed %d versions", S_USER_NAMES.name, merge.count_closed_versions(merged)
    )
    return with_validity_as_text(merged).drop(S_USER_NAMES.pk)


def enforce_vault_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy tables, enforcing unique and foreign key constraints, and return the rejected rows."""
    return (
        _build_migrated_warehouse(spark, data_dir)
        .vault.read(UNADOPTED_ROWS)
        .drop("content")
    )


def adopt_inherited_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy tables, load the enriched topic, and return the full user name history."""
    name_history = vault.with_business_keys(
        _migrate_and_load_warehouse(spark, data_dir).vault.snapshot(), S_USER_NAMES
    )
    return with_validity_as_text(name_history).select(
        "user_id", "username", "userlogin", "load_src", "start_dt", "end_dt"
    )


def recount_inherited_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate and load the vault, rebuild both marts for all users as of the last batch, and return their union."""
    warehouse = _migrate_and_load_warehouse(spark, data_dir)
    vault_snapshot = warehouse.vault.snapshot()
    as_of = last_batch_time(inputs.read(spark, data_dir, "enriched_orders"))
    with warehouse.marts.begin() as txn:
        marts.rebuild(
            txn,
            vault_snapshot,
            as_of,
            known_at=as_of and max(as_of, vault.loaded_until(vault_snapshot) or as_of),
        )
        txn.commit()
    item_columns_by_mart = {
        USER_PRODUCT_COUNTERS: ("product_id", "product_name"),
        USER_CATEGORY_COUNTERS: ("category_name",) * 2,
    }
    return union_all(
        warehouse.counters(mart)
        .select(lit(mart.name), "user_id", *item_columns, "order_cnt")
        .toDF("mart", "user_id", "item_id", "item_name", "order_cnt")
        for mart, item_columns in item_columns_by_mart.items()
    )


def window_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each user's events to status intervals, keeping the highest event ID when timestamps tie."""
    events = inputs.read(spark, data_dir, "events").dropna(
        subset=["user_id", "ts", "event_type"]
    )
    statuses = merge.get_latest_records(
        events, ["user_id", "ts"], "event_id", "event_type"
    )
    statuses = statuses.selectExpr("user_id", "event_type AS status", "ts")
    return with_validity_as_text(
        intervals.events_to_intervals(statuses, ["user_id"], "ts")
    )


def resolve_hub_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the legacy hub keys for each distinct (order, user, product), dropping unmatched rows."""
    messages = order_messages(inputs.read(spark, data_dir, "enriched_orders"))
    business_keys = messages.selectExpr(
        "order_id", "user_id", "explode(product_ids) AS product_id"
    ).distinct()
    return inherited.resolve_keys(
        business_keys,
        {
            hub: _read_inherited_table(spark, data_dir, hub)
            for hub in (H_USER, H_PRODUCT)
        },
    )


def point_in_time_join(
    spark: SparkSession, data_dir: str, as_of_dates: tuple[date, ...] = MONTH_STARTS
) -> DataFrame:
    """Return the name of every legacy product as of each reporting date."""
    hub = _read_inherited_table(spark, data_dir, H_PRODUCT)
    name_history = _read_inherited_table(spark, data_dir, S_PRODUCT_NAMES)
    return history.get_product_names_as_of(hub, name_history, as_of_dates)


def current_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dimension row per legacy user from the hub and its current satellite version."""
    return history.build_user_dimension(
        _read_inherited_table(spark, data_dir, H_USER),
        _read_inherited_table(spark, data_dir, S_USER_NAMES),
    )


def satellite_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps, inverted intervals and missing open versions in both legacy name histories."""
    versions = union_all(
        _read_inherited_table(spark, data_dir, table).selectExpr(
            f"'{table.name}' AS satellite",
            f"{table.pk} AS version_pk",
            f"{table.hub.pk} AS hub_pk",
            "start_dt",
            "end_dt",
        )
        for table in (S_USER_NAMES, S_PRODUCT_NAMES)
    )
    return intervals.find_interval_issues(versions, ["satellite", "hub_pk"]).drop(
        "start_dt", "end_dt"
    )


def compact_satellite_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the legacy product name history by merging adjacent versions with identical attributes."""
    table = S_PRODUCT_NAMES
    compacted = intervals.merge_adjacent_versions(
        _read_inherited_table(spark, data_dir, table), [table.hub.pk], table.attributes
    )
    return with_validity_as_text(stored(compacted, table.name)).drop(
        table.pk, "load_src"
    )


def check_constraints(
    spark: SparkSession, data_dir: str, refuse: bool = False
) -> DataFrame:
    """Count violations of each constraint in the pending orders and the legacy name histories.

    If `refuse` is true, any violation raises `ConstraintViolation` instead.
    """
    orders = merge.get_latest_records(
        inputs.read(spark, data_dir, "enriched_orders").where(is_order()),
        ["object_id"],
        "arrival",
    )
    checks = list(audits.build_order_validation_rules(orders))
    for table in (S_USER_NAMES, S_PRODUCT_NAMES):
        foreign_key = constraints.ForeignKey(
            f"{table.hub.entity}_hub_key",
            table.hub.key,
            _read_inherited_table(spark, data_dir, table.hub),
        )
        checks.append((_read_inherited_table(spark, data_dir, table), [foreign_key]))
    if refuse:
        constraints.enforce_constraints(checks)
    return constraints.count_violations(checks)


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return row, null and distinct counts and string lengths for the enriched topic's main columns."""
    layer = new_layer(spark, [certification.COLUMN_STATISTICS])
    certification.analyze(
        layer,
        "enriched_orders",
        inputs.read(spark, data_dir, "enriched_orders"),
        PROFILED_COLUMNS,
    )
    return certification.table_statistics(layer.snapshot()).drop("table_name")


def sink_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write earlier batches partitioned by order day, merge in the latest batch, and return daily totals."""
    messages = inputs.read(spark, data_dir, "enriched_orders")
    is_latest_batch = col("batch_ts") == instant(last_batch_time(messages))
    layer = new_layer(spark, [ORDERS_BY_DAY])
    for batch in (messages.where(~is_latest_batch), messages.where(is_latest_batch)):
        with layer.begin() as txn:
            merge_orders(txn, batch)
            txn.commit()
    return (
        layer.read(ORDERS_BY_DAY)
        .groupBy("order_day")
        .agg(
            expr("count(*) AS order_cnt"),
            expr("sum(zeroifnull(array_size(payload.order_items))) AS item_cnt"),
            expr(f"sum(CAST(zeroifnull(payload.cost) AS {MONEY_TOTAL})) AS cost_sum"),
        )
    )


def _read_inherited_table(
    spark: SparkSession, data_dir: str, table: VaultTable
) -> DataFrame:
    if not isinstance(table, Link):
        return inputs.read(spark, data_dir, f"stored_{table.name}")
    links = inputs.read(spark, data_dir, "stored_links")
    return (
        links.where(col("link_name") == table.name)
        .drop("link_name")
        .toDF(*table.columns)
    )


def _build_migrated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = new_warehouse(spark)
    with warehouse.vault.begin() as txn:
        inherited.migrate_tables(
            txn,
            {
                table: _read_inherited_table(spark, data_dir, table)
                for table in VAULT_TABLES
            },
        )
        txn.commit()
    return warehouse


def _migrate_and_load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _build_migrated_warehouse(spark, data_dir)
    with warehouse.vault.begin() as txn:
        vault.quarantine(
            txn, batches.receive(txn, inputs.read(spark, data_dir, "enriched_orders"))
        )
        batches.load_received(txn)
        txn.commit()
    return warehouse
