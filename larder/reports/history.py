"""Point-in-time and history reports over the Data Vault's hubs, links and satellites."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lit,
    struct,
    when,
)

from larder.functions.times import instant
from larder.operators.intervals import contains, is_open, valid_at
from larder.operators.joins import lookup, union_all
from larder.operators.merge import get_latest_records
from larder.plans.model import (
    H_ORDER,
    H_PRODUCT,
    H_USER,
    L_ORDER_PRODUCT,
    S_ORDER_COST,
    S_ORDER_STATUS,
    VAULT_TABLES,
)
from larder.schemas import MONEY_TOTAL
from larder.sources.layer import IS_NEW, Snapshot


def get_orders_as_of(vault: Snapshot, as_of: datetime) -> DataFrame:
    """Return each order loaded by `as_of`, with its amounts, product count and status at that time.

    Amounts and products use load time. The status uses event time, so it includes late-arriving corrections.
    """
    order_key, as_of_ts = [H_ORDER.pk], instant(as_of)
    orders = vault.read(H_ORDER).where(col("load_dt") <= as_of_ts)
    costs = get_latest_records(
        vault.read(S_ORDER_COST).where(col("start_dt") <= as_of_ts),
        order_key,
        "start_dt",
    )
    product_counts = (
        vault.read(L_ORDER_PRODUCT)
        .where(col("load_dt") <= as_of_ts)
        .groupBy(*order_key)
        .count()
    )
    statuses = get_latest_records(
        vault.read(S_ORDER_STATUS).where(contains(as_of_ts)),
        order_key,
        "start_dt",
        "end_dt",
    )
    return (
        orders.join(costs, order_key)
        .join(product_counts, order_key, "left")
        .join(statuses, order_key, "left")
        .selectExpr(
            "order_id",
            "order_dt",
            "cost",
            "payment",
            "zeroifnull(count) AS product_cnt",
            "status",
        )
    )


def count_table_rows_as_of(vault: Snapshot, timestamps: DataFrame) -> DataFrame:
    """Return `load_dt, table_name, row_cnt` for every vault table as of each time in the single-column `timestamps`."""
    inserts = union_all(
        (
            vault.scan(table).where(IS_NEW) if table.revised_at else vault.read(table)
        ).selectExpr(
            f"{'load_dt' if 'load_dt' in table.columns else 'start_dt'} AS load_dt",
            f"'{table.name}' AS table_name",
            "false AS is_asked",
        )
        for table in VAULT_TABLES
    )
    table_names = explode(lit([table.name for table in VAULT_TABLES]))
    requested = (
        timestamps.toDF("load_dt")
        .distinct()
        .withColumns({"table_name": table_names, "is_asked": lit(True)})
    )
    return (
        inserts.unionByName(requested)
        .groupBy("load_dt", "table_name")
        .agg(
            expr("count_if(NOT is_asked) AS added_cnt"),
            expr("bool_or(is_asked) AS is_asked"),
        )
        .withColumn(
            "row_cnt",
            F.sum("added_cnt").over(
                Window.partitionBy("table_name").orderBy("load_dt")
            ),
        )
        .where("is_asked")
        .select("load_dt", "table_name", "row_cnt")
    )


def compute_restatements(vault: Snapshot) -> DataFrame:
    """Sum the cost and payment changes to previously loaded orders, per load and order day."""
    version_window = Window.partitionBy(H_ORDER.pk).orderBy("start_dt")
    deltas = {
        f"{name}_delta": col(name) - lag(name).over(version_window)
        for name in ("cost", "payment")
    }
    return (
        vault.read(S_ORDER_COST)
        .withColumns(deltas)
        .where("cost_delta IS NOT NULL")
        .join(vault.read(H_ORDER), H_ORDER.pk)
        .groupBy(
            col("start_dt").alias("batch_ts"),
            col("order_dt").cast("date").alias("order_day"),
        )
        .agg(
            count("*").alias("order_cnt"),
            *(F.sum(col(name).cast(MONEY_TOTAL)).alias(name) for name in deltas),
        )
    )


def get_product_names_as_of(
    hub: DataFrame, satellite: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return the name versions of the hub's products that were valid at each of `as_of_dates`."""
    valid_names = lookup(
        valid_at(satellite, as_of_dates),
        hub.select(H_PRODUCT.pk, "product_id"),
        [H_PRODUCT.pk],
    )
    return valid_names.select(
        "as_of", "product_id", "hk_product_names_pk", "productname"
    )


def build_user_dimension(hub: DataFrame, satellite: DataFrame) -> DataFrame:
    """Build one row per user with the current name version and counts of versions and distinct logins."""
    current_version = F.max(
        when(is_open(), struct("start_dt", "username", "userlogin"))
    )
    history_summary = satellite.groupBy(H_USER.pk).agg(
        current_version.alias("current"),
        count("*").alias("versions"),
        count_distinct("userlogin").alias("logins"),
    )
    return hub.join(history_summary, H_USER.pk, "left").selectExpr(
        "user_id",
        H_USER.pk,
        "current.username",
        "current.userlogin",
        "current.start_dt AS valid_from",
        "zeroifnull(versions) AS version_cnt",
        "zeroifnull(logins) AS login_cnt",
    )
