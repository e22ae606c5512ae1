"""Denormalized copies of order links and statuses, sorted by user.

Vault tables are sorted by order, so each user's orders are scattered across them. These copies let a
recount read only the pages for the requested users. Their rows are built with packed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.functions.keys import pack_keys
from larder.operators.joins import KeySet
from larder.plans.model import (
    H_ORDER,
    H_PRODUCT,
    H_USER,
    L_ORDER_PRODUCT,
    L_ORDER_USER,
    S_ORDER_STATUS,
    USER_CLOSINGS,
    USER_PURCHASES,
)
from larder.schemas import CLOSED
from larder.sources.layer import IS_NEW, LOAD_NO, Load, Snapshot


def build_user_purchases(
    vault: Snapshot, order_keys: KeySet | None = None, since_load: int = 0
) -> DataFrame:
    """Build `user_purchases`: one row per user, order and product, effective once both links were loaded."""
    products_df = _join_order_users(
        vault,
        pack_keys(vault.scan(L_ORDER_PRODUCT, order_keys), H_PRODUCT.pk),
        order_keys,
        since_load,
    )
    return products_df.selectExpr(
        H_USER.pk, H_ORDER.pk, H_PRODUCT.pk, "greatest(load_dt, linked_dt) AS load_dt"
    )


def build_user_closings(
    vault: Snapshot, order_keys: KeySet | None = None, since_load: int = 0
) -> DataFrame:
    """Build `user_closings`: each user's closed-status intervals, plus the revisions that may end them."""
    statuses_df = vault.scan(S_ORDER_STATUS, order_keys).selectExpr(
        "*", f"status = '{CLOSED}' AS is_closed"
    )
    closed_or_revised_df = statuses_df.where(f"is_closed OR NOT {IS_NEW}")
    return _join_order_users(
        vault, closed_or_revised_df, order_keys, since_load
    ).select(*USER_CLOSINGS.columns)


def extend(load: Load) -> None:
    """Append rows derived from this load's links and statuses to the per-user tables, if the layer has them."""
    if USER_PURCHASES in load.layer.tables:
        build_args = (load.after, load.keys_for(L_ORDER_USER), load.load_no)
        load.append_all(
            {
                USER_PURCHASES: build_user_purchases(*build_args),
                USER_CLOSINGS: build_user_closings(*build_args),
            }
        )


def _join_order_users(
    vault: Snapshot, df: DataFrame, order_keys: KeySet | None, since_load: int
) -> DataFrame:
    order_users_df = pack_keys(
        vault.scan(L_ORDER_USER, order_keys), *L_ORDER_USER.key
    ).selectExpr(
        H_ORDER.pk, H_USER.pk, "load_dt AS linked_dt", f"{LOAD_NO} AS linked_in"
    )
    joined_df = pack_keys(df, H_ORDER.pk).join(order_users_df, H_ORDER.pk)
    return joined_df.where(f"greatest({LOAD_NO}, linked_in) >= {since_load}")
