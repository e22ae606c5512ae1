"""Sales, fulfilment and affinity reports over the current state of the enriched orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.queries.workspace import stored
from larder.reports import affinity, fulfilment, sales, sketches
from larder.reports.orders import get_closed_orders, get_current_orders, order_messages
from larder.sources import inputs


def sort_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (user, category) pairs by closed order count, descending."""
    return sales.build_leaderboard(
        get_closed_orders(_read_enriched_orders(spark, data_dir))
    )


def user_favourite_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three categories by closed order count."""
    return sales.get_favourite_categories(
        get_closed_orders(_read_enriched_orders(spark, data_dir))
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each category by closed order count."""
    return sales.get_top_products(
        get_closed_orders(_read_enriched_orders(spark, data_dir))
    )


def restaurant_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, cancellations and revenue per restaurant and day, with rolling seven-day revenue."""
    return sales.compute_daily_revenue(
        get_current_orders(_read_enriched_orders(spark, data_dir))
    )


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for buyer cohorts defined by week of first purchase."""
    return sales.compute_cohort_retention(
        get_closed_orders(_read_enriched_orders(spark, data_dir))
    )


def user_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and spend (RFM), spend quintile and favourite restaurant."""
    return sales.build_spend_summary(
        get_closed_orders(_read_enriched_orders(spark, data_dir))
    )


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order status transition counts and durations per restaurant."""
    return fulfilment.compute_transition_times(
        get_current_orders(_read_enriched_orders(spark, data_dir))
    )


def orders_in_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status as of each hour boundary in the topic's time range."""
    messages = _read_enriched_orders(spark, data_dir)
    start_time, end_time = messages.agg(
        F.min("received_at"), F.max("received_at")
    ).first()
    return fulfilment.compute_hourly_status_counts(
        get_current_orders(messages), start_time, end_time
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category, by week and overall, from materialized weekly sketches."""
    weekly_sketches = stored(
        sketches.build_weekly_buyer_sketches(
            get_closed_orders(_read_enriched_orders(spark, data_dir))
        ),
        "weekly_buyers",
    )
    return sketches.estimate_buyers_by_period(weekly_sketches)


def approx_close_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of time to close for each restaurant's orders."""
    return sketches.estimate_close_time_quantiles(
        get_closed_orders(_read_enriched_orders(spark, data_dir))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent user, restaurant and product keys in the topic, with estimated counts."""
    return sketches.find_hot_keys(
        order_messages(_read_enriched_orders(spark, data_dir))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three closed orders, with confidence and lift."""
    return affinity.product_pairs(
        get_closed_orders(_read_enriched_orders(spark, data_dir))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products in closed orders."""
    return affinity.product_sets(
        get_closed_orders(_read_enriched_orders(spark, data_dir))
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose purchased product sets have a Jaccard similarity of at least 0.5."""
    return affinity.find_similar_users(
        get_closed_orders(_read_enriched_orders(spark, data_dir))
    )


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank on the bipartite user-product purchase graph."""
    return affinity.product_centrality(
        get_closed_orders(_read_enriched_orders(spark, data_dir))
    )


def restaurant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group restaurants into connected components linked by shared menu products."""
    return affinity.group_restaurants_by_menu(
        inputs.read(spark, data_dir, "restaurant_docs")
    )


def _read_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "enriched_orders")
