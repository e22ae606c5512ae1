"""Forecast daily order counts per restaurant."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    try_divide,
    zeroifnull,
)

from larder.session import materialize

HALF_LIFE_DAYS = 28


def forecast_orders(
    orders: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Return daily `actual_cnt` and `forecast_cnt` per restaurant for `horizon_days` days from `start_date`.

    The forecast is the restaurant's level times a weekday seasonality factor. Factors are pooled across
    restaurants, since a single one has too few orders to estimate them. The level is an exponentially
    weighted mean over all days since the restaurant's first order, including days with no orders.
    """
    daily_counts = materialize(
        orders.where("restaurant_id IS NOT NULL AND order_dt IS NOT NULL")
        .groupBy(
            "restaurant_id",
            datediff(col("order_dt").cast("date"), lit(start_date)).alias("day"),
        )
        .count()
    )
    history = daily_counts.where("day < 0")
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    factors = _estimate_weekday_factors(history, decay)

    # The weights of a weekday's past occurrences form a geometric series.
    exposure = sum(
        factors[-lag % 7]
        * decay**lag
        * (1 - F.pow(decay**7, floor((col("age") - lag) / 7) + 1))
        / (1 - decay**7)
        for lag in range(1, 8)
    )
    return (
        history.groupBy("restaurant_id")
        .agg(
            F.sum(col("count") * F.pow(decay, -col("day"))).alias("weighted"),
            (-F.min("day")).alias("age"),
        )
        .withColumn("level", col("weighted") / exposure)
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(daily_counts.where("day >= 0"), ["restaurant_id", "day"], "left")
        .select(
            "restaurant_id",
            date_add(lit(start_date), col("day")).alias("order_day"),
            zeroifnull("count").alias("actual_cnt"),
            (col("level") * get(lit(factors), col("day") % 7)).alias("forecast_cnt"),
        )
    )


def _estimate_weekday_factors(history: DataFrame, decay: float) -> list[float]:
    """Estimate seasonality factors for days 0-6 relative to the mean, shrunk towards 1 when data is sparse.

    Uses all days with orders, with exponentially lower weights for older days.
    """
    days = (
        history.groupBy("day")
        .agg(F.sum("count").alias("total"))
        .withColumn("weight", F.pow(decay, -col("day")))
    )
    weighted_mean = try_divide(F.sum(col("total") * col("weight")), F.sum("weight"))
    weekday_means = dict(
        days.groupBy(pmod("day", lit(7))).agg(weighted_mean).dropna().collect()
    )
    global_mean = sum(weekday_means.values()) / max(len(weekday_means), 1)
    return [
        (weekday_means.get(weekday, global_mean) + 1) / (global_mean + 1)
        for weekday in range(7)
    ]
