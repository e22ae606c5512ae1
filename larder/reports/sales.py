"""Sales reports by product, restaurant and user. All reports take current orders from `larder.reports.orders`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    expr,
    min_by,
    struct,
    unix_date,
    when,
)

from larder.functions.times import week_start
from larder.operators.ordering import OrderedRows, top_per_group
from larder.operators.quantiles import with_quantile_band
from larder.schemas import CANCELLED, CLOSED, MONEY_TOTAL


def count_orders_by_user_category(closed_orders: DataFrame) -> DataFrame:
    """Count each user's orders containing each category, returning `user_id, category_name, order_cnt`."""
    return (
        closed_orders.where("user_id IS NOT NULL")
        .selectExpr("user_id", "explode(categories) AS category_name")
        .groupBy("user_id", "category_name")
        .agg(count("*").alias("order_cnt"))
    )


def build_leaderboard(closed_orders: DataFrame) -> DataFrame:
    """Number all rows of `count_orders_by_user_category` by descending order count."""
    ordered = OrderedRows.by(
        count_orders_by_user_category(closed_orders),
        [desc("order_cnt"), "user_id", "category_name"],
    )
    return ordered.row_number("row_no").rows.select(
        "row_no", "user_id", "category_name", "order_cnt"
    )


def get_favourite_categories(closed_orders: DataFrame, limit: int = 3) -> DataFrame:
    """Return each user's most ordered categories, with their `share` of the user's orders."""
    # Every order also counts once under a null category, which gives the user's total in the same pass.
    counts = (
        closed_orders.where("user_id IS NOT NULL")
        .selectExpr(
            "user_id",
            "explode(array_append(coalesce(categories, array()), string(NULL))) AS category_name",
        )
        .groupBy("user_id", "category_name")
        .agg(count("*").alias("order_cnt"))
    )
    total_first_ordering = [desc("order_cnt"), asc_nulls_first("category_name")]
    return (
        top_per_group(counts, ["user_id"], total_first_ordering, limit + 1)
        .withColumn("total", F.max("order_cnt").over(Window.partitionBy("user_id")))
        .where("rank > 1")
        .selectExpr(
            "user_id",
            "rank - 1 AS rank",
            "category_name",
            "order_cnt",
            "order_cnt / total AS share",
        )
    )


def get_top_products(closed_orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return each category's top products by order count, with buyer and repeat buyer counts."""
    counts = (
        closed_orders.selectExpr("order_id", "user_id", "inline(items)")
        .selectExpr(
            "order_id", "user_id", "category AS category_name", "id AS product_id"
        )
        .where("category_name IS NOT NULL AND product_id IS NOT NULL")
        .distinct()
        .groupBy("category_name", "product_id", "user_id")
        .count()
        .groupBy("category_name", "product_id")
        .agg(
            expr("sum(count) AS order_cnt"),
            expr("count(user_id) AS buyer_cnt"),
            expr("count_if(user_id IS NOT NULL AND count > 1) AS repeat_buyer_cnt"),
        )
    )
    return top_per_group(
        counts, ["category_name"], [desc("order_cnt"), "product_id"], limit
    ).select(
        "category_name",
        "rank",
        "product_id",
        "order_cnt",
        "buyer_cnt",
        "repeat_buyer_cnt",
    )


def compute_daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, cancellations and closed order amounts per restaurant and day, with rolling 7-day revenue."""
    rolling_window = (
        Window.partitionBy("restaurant_id")
        .orderBy(unix_date("order_day"))
        .rangeBetween(-6, 0)
    )
    return (
        orders.where("restaurant_id IS NOT NULL AND order_dt IS NOT NULL")
        .groupBy("restaurant_id", col("order_dt").cast("date").alias("order_day"))
        .agg(
            expr("count(*) AS order_cnt"),
            expr(f"count_if(final_status = '{CLOSED}') AS closed_cnt"),
            expr(f"count_if(final_status = '{CANCELLED}') AS cancelled_cnt"),
            _sum_money(f"if(final_status = '{CLOSED}', cost, NULL)").alias("cost_sum"),
            _sum_money(f"if(final_status = '{CLOSED}', payment, NULL)").alias(
                "revenue"
            ),
        )
        .withColumn("revenue_7d", F.sum("revenue").over(rolling_window))
    )


def compute_cohort_retention(closed_orders: DataFrame) -> DataFrame:
    """Compute weekly retention for buyer cohorts, defined by the week of each buyer's first order."""
    return (
        closed_orders.where("user_id IS NOT NULL AND order_dt IS NOT NULL")
        .groupBy("user_id", week_start(col("order_dt")).alias("week"))
        .count()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS week_no")
        )
        .agg(count("*").alias("user_cnt"), F.sum("count").alias("order_cnt"))
        .withColumn(
            "cohort_size", F.max("user_cnt").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("user_cnt") / col("cohort_size"))
    )


def build_spend_summary(closed_orders: DataFrame) -> DataFrame:
    """Return each buyer's order count, last order time, spend, favourite restaurant and spend quintile."""
    restaurant_sort_key = when(
        col("restaurant_id").isNotNull(), struct(-col("order_cnt"), "restaurant_id")
    )
    buyers = (
        closed_orders.where("user_id IS NOT NULL AND order_dt IS NOT NULL")
        .groupBy("user_id", "restaurant_id")
        .agg(
            count("*").alias("order_cnt"),
            F.max("order_dt").alias("order_dt"),
            _sum_money("payment").alias("spend"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("order_cnt").alias("order_cnt"),
            F.max("order_dt").alias("last_order_dt"),
            F.sum("spend").alias("spend"),
            min_by("restaurant_id", restaurant_sort_key).alias(
                "favourite_restaurant_id"
            ),
        )
    )
    return with_quantile_band(
        buyers, "spend", tiebreak="user_id", bands=5, name="spend_quintile"
    )


def _sum_money(amount_expr: str) -> Column:
    return expr(f"sum(CAST(zeroifnull({amount_expr}) AS {MONEY_TOTAL}))")
