"""Affinity reports: market basket analysis, user similarity, and restaurant grouping by shared menu products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, zeroifnull

from larder.operators.graph import connected_components, page_rank
from larder.operators.itemsets import find_frequent_itemsets
from larder.operators.joins import lookup
from larder.operators.similarity import similar_pairs
from larder.session import materialize


def purchases(closed_orders: DataFrame) -> DataFrame:
    """Return one `user_id, product_id` row per order and product, excluding orders with a null user."""
    return closed_orders.where("user_id IS NOT NULL").selectExpr(
        "user_id", "explode(product_ids) AS product_id"
    )


def product_pairs(closed_orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` orders, with confidence and lift."""
    baskets = _baskets(closed_orders)
    itemsets = find_frequent_itemsets(baskets, min_baskets, max_size=2)
    product_counts = (
        baskets.selectExpr("explode(product_ids) AS product_id")
        .groupBy("product_id")
        .count()
    )
    pairs = itemsets.selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "basket_cnt AS pair_cnt"
    )
    pairs = lookup(pairs, product_counts.toDF("product_a", "a_cnt"), ["product_a"])
    pairs = lookup(pairs, product_counts.toDF("product_b", "b_cnt"), ["product_b"])
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "pair_cnt",
        "a_cnt",
        "b_cnt",
        "pair_cnt / a_cnt AS confidence_ab",
        "pair_cnt / b_cnt AS confidence_ba",
        f"double(pair_cnt) * {baskets.count()} / (double(a_cnt) * b_cnt) AS lift",
    )


def product_sets(
    closed_orders: DataFrame,
    min_baskets: int = 5,
    support_divisor: int = 10_000,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` products.

    An itemset must occur in at least `min_baskets` orders and have support of at least `1 / support_divisor`.
    """
    baskets = _baskets(closed_orders)
    total_baskets = baskets.count()
    itemsets = find_frequent_itemsets(
        baskets, max(min_baskets, -(-total_baskets // support_divisor)), max_size
    )
    return itemsets.selectExpr(
        *(f"coalesce(get(items, {i}), '') AS product_{i + 1}" for i in range(max_size)),
        "size(items) AS set_size",
        "basket_cnt",
        f"basket_cnt / {total_baskets} AS support",
    )


def find_similar_users(
    closed_orders: DataFrame, threshold: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Find all user pairs whose sets of purchased products have a Jaccard similarity of at least `threshold`."""
    return similar_pairs(purchases(closed_orders), threshold, min_products).toDF(
        "user_a", "user_b", "shared_cnt", "similarity"
    )


def product_centrality(closed_orders: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each product's PageRank in the bipartite user-product graph, weighted by order count."""
    # Prefix node ids to avoid collisions between user ids and product ids.
    edges = (
        purchases(closed_orders)
        .groupBy(expr("'u' || user_id"), expr("'p' || product_id"))
        .count()
    )
    return (
        page_rank(edges, iterations)
        .where("startswith(node, 'p')")
        .selectExpr("substring(node, 2) AS product_id", "score", "degree AS buyer_cnt")
    )


def group_restaurants_by_menu(restaurants: DataFrame) -> DataFrame:
    """Group restaurant documents into connected components based on shared menu products."""
    menu_items = restaurants.selectExpr(
        "_id", "explode(array_distinct(array_compact(menu._id))) AS product_id"
    )
    # Linking to each product's lowest restaurant id connects all its restaurants with only one edge each.
    anchors = menu_items.groupBy("product_id").agg(F.min("_id").alias("anchor"))
    components = connected_components(
        lookup(menu_items, anchors, ["product_id"]).select("_id", "anchor")
    )
    members = (
        restaurants.selectExpr("_id AS restaurant_id")
        .join(components.toDF("restaurant_id", "component"), "restaurant_id", "left")
        .join(
            anchors.groupBy("anchor").count().toDF("restaurant_id", "anchored"),
            "restaurant_id",
            "left",
        )
        .withColumn("group_id", coalesce("component", "restaurant_id"))
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        F.sum(zeroifnull("anchored")).alias("group_product_cnt"),
    )
    return lookup(members, groups, ["group_id"]).select(
        "restaurant_id", "group_id", "group_size", "group_product_cnt"
    )


def _baskets(closed_orders: DataFrame) -> DataFrame:
    return materialize(
        closed_orders.where("array_size(product_ids) > 0").select(
            "order_id", "product_ids"
        )
    )
