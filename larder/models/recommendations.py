"""Recommend products that a user has not bought yet.

Users tend to reorder from a few restaurants and try what is popular there. Products are ranked by their
`share` of distinct user-product pairs, both per restaurant and globally; `shelf` identifies the ranking.
A user's affinity for a ranking (`leaning`) is the smoothed fraction of their orders placed at that
restaurant. A product's score is the maximum of affinity times share across the user's rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from larder.operators.joins import lookup
from larder.operators.ordering import OrderedRows, top_per_group
from larder.session import materialize

# Order pseudo-count that sets each user's affinity for the global ranking.
EXPLORATION_WEIGHT = 3.0
PLACES_PER_PAGE = 1000
# SQL literal for the global ranking's key. Restaurant keys are prefixed with "r", so they cannot collide with it.
_ALL_PRODUCTS = "'*'"


def recommend(closed_orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return `user_id, rank, product_id, score` for each buyer's top `limit` unpurchased products."""
    orders = materialize(
        closed_orders.where(
            "user_id IS NOT NULL AND array_size(product_ids) > 0"
        ).selectExpr(
            "user_id",
            "product_ids",
            f"explode(array_compact(array({_ALL_PRODUCTS}, 'r' || restaurant_id))) AS shelf",
        )
    )
    purchases = materialize(
        orders.selectExpr(
            "user_id", "shelf", "explode(product_ids) AS product_id"
        ).distinct()
    )
    user_products = purchases.where(f"shelf = {_ALL_PRODUCTS}").drop("shelf")
    rankings = _build_popularity_rankings(purchases)
    scores = (
        lookup(
            _generate_candidate_ranks(orders, user_products, rankings, limit),
            rankings,
            ["shelf", "place"],
        )
        .groupBy("user_id", "product_id")
        .agg(F.max(col("leaning") * col("share")).alias("score"))
        .join(user_products, ["user_id", "product_id"], "left_anti")
    )
    top_products = top_per_group(
        scores, ["user_id"], [desc("score"), "product_id"], limit
    )
    return top_products.select("user_id", "rank", "product_id", "score")


def _build_popularity_rankings(purchases: DataFrame) -> DataFrame:
    """Return `shelf, place, product_id, share, length`, where `place` 1 is the product with the most buyers."""
    ranked = OrderedRows.by(
        purchases.groupBy("shelf", "product_id").count(),
        [desc("count"), "product_id"],
        within=["shelf"],
    )
    totals = ranked.rows.groupBy("shelf").agg(
        F.sum("count").alias("total"), count("*").alias("length")
    )
    return lookup(ranked.row_number("place").rows, totals, ["shelf"]).selectExpr(
        "shelf", "place", "product_id", "count / total AS share", "length"
    )


def _generate_candidate_ranks(
    orders: DataFrame, user_products: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Return `user_id, shelf, leaning, place` for every rank that could hold one of the user's top products.

    Searching a ranking to a depth of `limit` plus the user's purchased product count yields `limit` new
    products, and no lower-ranked product can outscore them in that ranking. The pruning is therefore exact.
    """
    order_counts = orders.groupBy("user_id", "shelf").agg(count("*").alias("visits"))
    user_stats = order_counts.where(f"shelf = {_ALL_PRODUCTS}").selectExpr(
        "user_id", "visits AS order_cnt"
    )
    user_stats = user_stats.join(
        user_products.groupBy("user_id").agg(count("*").alias("owned_cnt")), "user_id"
    )
    ranking_lengths = rankings.select("shelf", "length").distinct()
    return (
        lookup(
            lookup(order_counts, user_stats, ["user_id"]), ranking_lengths, ["shelf"]
        )
        .selectExpr(
            "user_id",
            "shelf",
            f"if(shelf = {_ALL_PRODUCTS}, {EXPLORATION_WEIGHT}D, visits) / (order_cnt + {EXPLORATION_WEIGHT}D) AS leaning",
            f"least(owned_cnt + {limit}, length) AS depth",
        )
        # Explode in two steps to keep the rank array small for users with very many purchased products.
        .withColumn("page", expr(f"explode(sequence(1L, depth, {PLACES_PER_PAGE}))"))
        .withColumn(
            "place",
            expr(
                f"explode(sequence(page, least(page + {PLACES_PER_PAGE - 1}, depth)))"
            ),
        )
    )
