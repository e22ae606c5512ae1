"""Order fulfilment reports: status transition times and hourly status counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, greatest, lead, least

from larder.functions.times import EPOCH, HOUR, instant, seconds, seconds_between
from larder.operators.intervals import build_status_intervals
from larder.operators.quantiles import compute_medians
from larder.session import materialize


def compute_transition_times(orders: DataFrame) -> DataFrame:
    """Compute counts and duration statistics per restaurant and status transition."""
    group_keys = ["restaurant_id", "from_status", "to_status"]
    transitions = materialize(
        build_status_intervals(
            orders.where("restaurant_id IS NOT NULL").select(
                "order_id", "restaurant_id", "statuses"
            ),
            "statuses",
        )
        .withColumn(
            "next_status",
            lead("status").over(Window.partitionBy("order_id").orderBy("start_dt")),
        )
        .where("next_dt IS NOT NULL")
        .withColumn("seconds", seconds_between(col("start_dt"), col("next_dt")))
        .selectExpr(
            "order_id",
            "restaurant_id",
            "status AS from_status",
            "next_status AS to_status",
            "seconds",
        )
    )
    stats = transitions.groupBy(*group_keys).agg(
        expr("count(*) AS move_cnt"),
        expr("count(DISTINCT order_id) AS order_cnt"),
        expr("double(sum(seconds)) / count(*) AS mean_seconds"),
        expr("double(max(seconds)) AS max_seconds"),
    )
    return stats.join(
        compute_medians(transitions, group_keys, "seconds"), group_keys
    ).selectExpr(
        *group_keys,
        "move_cnt",
        "order_cnt",
        "mean_seconds",
        "double(median) AS median_seconds",
        "max_seconds",
    )


def compute_hourly_status_counts(
    orders: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Count the orders in each status at every hour boundary from `start` to `end`, inclusive.

    To avoid exploding orders by hour, each interval emits +1 at its first hour and -1 after its
    last. Only the running totals are exploded into hourly rows.
    """
    deltas = (
        build_status_intervals(orders.select("statuses"), "statuses")
        .select(
            "status",
            ceil(_hours_since_epoch(greatest("start_dt", instant(start))))
            .cast("bigint")
            .alias("first_hour"),
            floor(_hours_since_epoch(least("end_dt", instant(end))))
            .cast("bigint")
            .alias("last_hour"),
        )
        .where("first_hour <= last_hour")
        .selectExpr(
            "status", "stack(2, first_hour, 1, last_hour + 1, -1) AS (hour, change)"
        )
        .groupBy("status", "hour")
        .agg(F.sum("change").alias("change"))
    )
    window = Window.partitionBy("status").orderBy("hour")
    return (
        deltas.withColumns(
            {
                "order_cnt": F.sum("change").over(window),
                "next_hour": lead("hour").over(window),
            }
        )
        .where("order_cnt > 0")
        .selectExpr(
            "explode(sequence(hour, next_hour - 1)) AS hour", "status", "order_cnt"
        )
        .select(
            (instant(EPOCH) + col("hour") * seconds(HOUR)).alias("as_of"),
            "status",
            "order_cnt",
        )
    )


def _hours_since_epoch(timestamp: Column) -> Column:
    return seconds_between(instant(EPOCH), timestamp) / HOUR
