"""Approximate aggregations using fixed-size sketches, built per task and then merged by Spark."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from larder.functions.times import week_start
from larder.reports.orders import seconds_to_close

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
BUYER_SKETCH_BITS = 14
# A quantile's rank error is at most 1/1000 of the group size.
QUANTILE_ACCURACY = 1000


def build_weekly_buyer_sketches(closed_orders: DataFrame) -> DataFrame:
    """Build order counts and HyperLogLog buyer sketches per category and week, to be stored and merged later."""
    return (
        closed_orders.where("user_id IS NOT NULL AND order_dt IS NOT NULL")
        .withColumn("category_name", explode("categories"))
        .groupBy("category_name", week_start(col("order_dt")).alias("week"))
        # Hash first so that empty-string IDs are counted; the sketch would otherwise ignore them.
        .agg(
            count("*").alias("order_cnt"),
            hll_sketch_agg(xxhash64("user_id"), BUYER_SKETCH_BITS).alias("buyers"),
        )
    )


def estimate_buyers_between(
    sketches: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Count orders and estimate distinct buyers per category over an inclusive range of weeks (all by default)."""
    if start:
        sketches = sketches.where(col("week") >= start)
    if end:
        sketches = sketches.where(col("week") <= end)
    return sketches.groupBy("category_name").agg(
        F.sum("order_cnt").alias("order_cnt"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_cnt"),
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Count orders and estimate distinct buyers per category, for each stored week and an `all` rollup."""
    weekly_estimates = sketches.selectExpr(
        "category_name",
        "string(week) AS period",
        "order_cnt",
        "hll_sketch_estimate(buyers) AS buyer_cnt",
    )
    return weekly_estimates.unionByName(
        estimate_buyers_between(sketches).withColumn("period", lit("all"))
    )


def estimate_close_time_quantiles(closed_orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 time to close an order, in seconds, per restaurant."""
    return (
        closed_orders.select("restaurant_id", seconds_to_close().alias("seconds"))
        .dropna()
        .groupBy("restaurant_id")
        .agg(
            count("*").alias("order_cnt"),
            percentile_approx("seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "p"
            ),
        )
        .selectExpr(
            "restaurant_id",
            "order_cnt",
            "p[0] AS p50_seconds",
            "p[1] AS p90_seconds",
            "p[2] AS p99_seconds",
        )
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the user, restaurant and product keys with at least `min_share` of their key type's occurrences.

    Every such key is reported, and no key below half of `min_share` is. A frequent-items sketch with
    20 / min_share counters has an error below a fifth of `min_share`, so a threshold of 0.75 * min_share
    satisfies both guarantees.
    """
    ids_by_type_expr = "map('user', array(user_id), 'restaurant', array(restaurant_id), 'product', items.id)"
    occurrences = (
        messages.selectExpr(f"explode({ids_by_type_expr}) AS (key_type, ids)")
        .selectExpr("key_type", "explode(ids) AS key_id")
        .where("key_id IS NOT NULL")
    )
    return (
        occurrences.groupBy("key_type")
        .agg(
            expr(
                f"approx_top_k(key_id, {int(2 / min_share)}, {int(20 / min_share)}) AS top"
            ),
            expr("count(*) AS total_cnt"),
        )
        .selectExpr("key_type", "inline(top) AS (key_id, estimated_cnt)", "total_cnt")
        .where(col("estimated_cnt") >= 0.75 * min_share * col("total_cnt"))
    )
