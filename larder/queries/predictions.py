"""ML queries. Predictive models train on earlier orders, holding out later ones for evaluation."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.times import instant
from larder.models import demand, outcomes, recommendations, segments
from larder.reports.orders import get_closed_orders, get_current_orders
from larder.reports.sales import count_orders_by_user_category
from larder.sources import inputs

TRAINING_CUTOFF = datetime(2024, 2, 12)
FORECAST_START = date(2024, 2, 19)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten products per buyer, excluding those they bought before `cutoff`."""
    closed_orders = get_closed_orders(inputs.read(spark, data_dir, "enriched_orders"))
    return recommendations.recommend(
        closed_orders.where(col("order_dt") < instant(cutoff))
    )


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by the categories of their closed orders."""
    return segments.segment_users_by_taste(
        count_orders_by_user_category(
            get_closed_orders(inputs.read(spark, data_dir, "enriched_orders"))
        )
    )


def predict_order_cancellation(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict an order's cancellation probability from features available at order time."""
    return outcomes.predict_cancellation_risk(
        get_current_orders(inputs.read(spark, data_dir, "enriched_orders")), cutoff
    )


def predict_close_minutes(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict an order's time to close, in minutes, from features available at order time."""
    return outcomes.predict_minutes_to_close(
        get_closed_orders(inputs.read(spark, data_dir, "enriched_orders")), cutoff
    )


def predict_user_return(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a user reorders within the next two weeks."""
    return outcomes.predict_reorder_probability(
        get_current_orders(inputs.read(spark, data_dir, "enriched_orders")), cutoff
    )


def forecast_restaurant_orders(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Forecast each restaurant's daily order count for the week beginning on `start_date`."""
    return demand.forecast_orders(
        get_current_orders(inputs.read(spark, data_dir, "enriched_orders")), start_date
    )
