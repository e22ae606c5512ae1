"""A table of current orders, partitioned by order date for queries that filter by date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.operators.joins import KeySet
from larder.operators.merge import get_latest_records
from larder.plans.decoding import is_order
from larder.schemas import ORDER_PAYLOAD_SCHEMA, TIME
from larder.sources.layer import Load, Table

ORDERS_BY_DAY = Table(
    "orders_by_day",
    {
        "object_id": "bigint",
        "arrival": "bigint",
        "sent_dttm": TIME,
        "payload": ORDER_PAYLOAD_SCHEMA,
        "order_day": "date",
    },
    key=("object_id",),
    partitioned_by="order_day",
)


def merge_orders(load: Load, messages_df: DataFrame) -> None:
    """Upsert decoded messages into `orders_by_day`, keeping the record with the highest `arrival` per order.

    Only partitions in which an order is added, removed or updated are rewritten. An order whose date
    changes moves to the new date's partition.
    """
    table = ORDERS_BY_DAY
    orders_df = messages_df.where(is_order()).withColumn(
        "order_day", col("payload.date").cast("date")
    )
    source_df = get_latest_records(
        orders_df.select(*table.columns), table.key, "arrival"
    )
    if not load.before.folders_of(table):
        load.append(table, source_df)
        return

    source_df = load.keep(source_df)
    existing_df = load.before.read(table, KeySet(source_df, "object_id"))
    upserts_df = source_df.join(
        existing_df.selectExpr(
            "object_id", "arrival AS old_arrival", "order_day AS old_day"
        ),
        "object_id",
        "left",
    ).where("old_arrival IS NULL OR arrival > old_arrival")
    # Only one value per affected day is collected to the driver, to identify the partitions to rewrite.
    affected_days_df = upserts_df.selectExpr(
        "explode(array(order_day, if(old_arrival IS NULL, order_day, old_day)))"
    ).distinct()
    folders = load.before.partition_folders(
        table, [day for (day,) in affected_days_df.collect()]
    )
    unchanged_df = load.before.scan(table, folders=folders).join(
        upserts_df, "object_id", "left_anti"
    )
    load.replace(
        table,
        unchanged_df.select(*table.columns).unionByName(
            upserts_df.select(*table.columns)
        ),
        folders,
    )
