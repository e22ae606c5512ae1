"""Enrich orders with user, restaurant and menu category lookups, and validate messages against the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from larder.operators.joins import lookup
from larder.plans.decoding import has_bad_field, is_order
from larder.plans.documents import Documents

ACCEPTED = "accepted"
SKIPPED = "skipped"
MALFORMED = "malformed"
BAD_FIELD = "bad_field"
UNKNOWN_USER = "unknown_user"
UNKNOWN_RESTAURANT = "unknown_restaurant"
UNKNOWN_PRODUCT = "unknown_product"
LOOKUP_MISSES = (UNKNOWN_USER, UNKNOWN_RESTAURANT, UNKNOWN_PRODUCT)

_USER_COLUMNS = ("user_name", "user_login", "user_found")
_RESTAURANT_COLUMNS = ("restaurant_name", "restaurant_found")


def is_accepted() -> Column:
    return col("verdict") == ACCEPTED


def is_rejected() -> Column:
    return ~col("verdict").isin(ACCEPTED, SKIPPED)


def look_up_items(orders: DataFrame, documents: Documents) -> DataFrame:
    """Return one row per order item with its lookup results. An order without items still produces one row.

    `orders` comes from `decode` or `decode_ids`. Menus are exploded before the join to avoid
    copying a large menu onto each of its orders.
    """
    items = _join_menu_entries(
        _join_users(_ids(orders, documents), documents), documents
    )
    return items.drop("user_id", *documents.scope).fillna(
        False, ["user_found", "restaurant_found", "on_menu"]
    )


def look_up_orders(orders: DataFrame, documents: Documents) -> DataFrame:
    """Return the `look_up_items` results as one row per `arrival`, with `categories` in the original item order.

    Users and items are joined separately, so neither is carried through the other's shuffles.
    """
    orders = _ids(orders, documents)
    users = _join_users(orders, documents).select("arrival", *_USER_COLUMNS)
    items = _join_menu_entries(orders, documents).select(
        "arrival", *_RESTAURANT_COLUMNS, "item_no", "category", "on_menu"
    )
    # Each group collects the items of a single message, so the array is no larger than its input row.
    categories_sql = "sort_array(collect_set(struct(item_no, category)) FILTER (WHERE item_no IS NOT NULL)).category"
    return (
        users.unionByName(items, allowMissingColumns=True)
        .groupBy("arrival")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*_USER_COLUMNS, *_RESTAURANT_COLUMNS)
            ),
            expr(f"{categories_sql} AS categories"),
            expr(
                "count_if(item_no IS NOT NULL AND on_menu IS NULL) AS unknown_item_cnt"
            ),
        )
        .fillna(False, ["user_found", "restaurant_found"])
    )


def validate_and_enrich(decoded: DataFrame, documents: Documents) -> DataFrame:
    """Add a validation result (`verdict`) to each decoded message and enrich its payload.

    `decoded` should be materialized because it is read twice: once for the lookup ids and once for the
    full messages. This way the full messages are shuffled at most once, on a key with no skew.
    """
    verdict = (
        when(~col("is_object"), MALFORMED)
        .when(~is_order().eqNullSafe(True), SKIPPED)
        .when(col("_bad_field"), BAD_FIELD)
        .when(~col("user_found"), UNKNOWN_USER)
        .when(~col("restaurant_found"), UNKNOWN_RESTAURANT)
        .when(col("unknown_item_cnt") > 0, UNKNOWN_PRODUCT)
        .otherwise(ACCEPTED)
    )
    items_sql = """transform(categories, (category, i) ->
        struct(get(payload.order_items, i).id AS id, get(payload.order_items, i).name AS name, category AS category))"""
    payload = (
        col("payload")
        .withField(
            "user",
            expr(
                "struct(payload.user.id AS id, user_name AS name, user_login AS login)"
            ),
        )
        .withField(
            "restaurant",
            expr("struct(payload.restaurant.id AS id, restaurant_name AS name)"),
        )
        .withField("order_items", expr(items_sql))
    )
    return (
        decoded.withColumn("_bad_field", has_bad_field())
        .join(look_up_orders(decoded.where(is_order()), documents), "arrival", "left")
        .withColumns({"verdict": verdict, "payload": payload})
        .select(*decoded.columns, "verdict")
    )


def _ids(orders: DataFrame, documents: Documents) -> DataFrame:
    id_exprs = ("payload.user.id AS user_id", "payload.restaurant.id AS restaurant_id")
    return orders.selectExpr(
        "arrival", *documents.scope, *id_exprs, "payload.order_items"
    )


def _join_users(orders: DataFrame, documents: Documents) -> DataFrame:
    users = documents.users.selectExpr(
        "_id AS user_id",
        *documents.scope,
        "name AS user_name",
        "login AS user_login",
        "true AS user_found",
    )
    return lookup(orders, users, ["user_id", *documents.scope], "left")


def _join_menu_entries(orders: DataFrame, documents: Documents) -> DataFrame:
    """Explode orders into items, each left-joined to its restaurant and the matching menu entry."""
    scope = documents.scope
    menu_scope = documents.menu_scope
    restaurants = documents.restaurants.selectExpr(
        "_id AS restaurant_id",
        *scope,
        *menu_scope,
        "name AS restaurant_name",
        "true AS restaurant_found",
    )
    menu_join_keys = ["restaurant_id", "product_id", *menu_scope]
    menus = documents.menu_categories().selectExpr(
        *menu_join_keys, "category", "true AS on_menu"
    )

    orders = lookup(orders, restaurants, ["restaurant_id", *scope], "left")
    items = orders.selectExpr(
        "*", "posexplode_outer(order_items) AS (item_no, item)"
    ).selectExpr(
        "* EXCEPT (order_items, item)",
        "item.id AS product_id",
        "item.name AS product_name",
    )
    return lookup(items, menus, menu_join_keys, "left")
