"""Predict order outcomes and user reorder probability.

Each model is trained only on orders dated before a cutoff. Predictions are returned alongside the
actual outcomes, so accuracy can be evaluated directly from the result.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    when,
)

from larder.functions.times import DAY, MINUTE, instant, seconds_between
from larder.models.features import (
    assign_fold,
    order_features,
    fit_predict_glm,
    with_target_encoding,
)
from larder.reports.orders import seconds_to_close
from larder.schemas import CANCELLED, CLOSED
from larder.session import materialize

_ORDER_PLACEMENT_COLUMNS = (
    "order_id",
    "user_id",
    "restaurant_id",
    "order_dt",
    "cost",
    "array_size(items) AS item_cnt",
)


def predict_cancellation_risk(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the cancellation `probability` of each finished order placed at or after the cutoff."""
    finished = orders.where(
        col("final_status").isin(CLOSED, CANCELLED) & col("order_dt").isNotNull()
    )
    examples = _split(
        finished.selectExpr(
            *_ORDER_PLACEMENT_COLUMNS, f"final_status = '{CANCELLED}' AS cancelled"
        ),
        cutoff,
    )
    labelled = examples.withColumn("label", col("cancelled").cast("double"))
    predictions = _predict(
        labelled, "binomial", default=0.5, user_prior=12, restaurant_prior=40
    )
    return predictions.selectExpr("order_id", "cancelled", "prediction AS probability")


def predict_minutes_to_close(closed_orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual and predicted minutes to close for each closed order placed at or after the cutoff.

    The model is fitted to log minutes clipped to Tukey's fences, so that outliers closed weeks late
    do not skew the fit.
    """
    durations = closed_orders.withColumn(
        "actual_minutes", seconds_to_close() / MINUTE
    ).where("actual_minutes IS NOT NULL")
    examples = _split(
        durations.selectExpr(*_ORDER_PLACEMENT_COLUMNS, "actual_minutes"), cutoff
    )
    examples = examples.withColumn("label", expr("log1p(greatest(actual_minutes, 0))"))
    lower, upper = _compute_tukey_fences(examples.where("is_training"))
    clipped = examples.withColumn(
        "label", least(greatest("label", lit(lower)), lit(upper))
    )
    predictions = _predict(
        clipped, "gaussian", default=0.0, user_prior=3, restaurant_prior=5
    )
    minutes = expm1(least(greatest("prediction", lit(max(lower, 0.0))), lit(upper)))
    return predictions.select(
        "order_id", "actual_minutes", minutes.alias("predicted_minutes")
    )


def predict_reorder_probability(
    orders: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=14)
) -> DataFrame:
    """Predict the `probability` of a reorder within the horizon for each user who ordered before the cutoff.

    Training features and labels are computed the same way, as of one horizon before the cutoff.
    """
    as_of = when(col("is_training"), instant(cutoff - horizon)).otherwise(
        instant(cutoff)
    )
    horizon_days = horizon / timedelta(days=1)
    users = (
        orders.where("user_id IS NOT NULL AND order_dt IS NOT NULL")
        .selectExpr("user_id", "order_dt", "explode(array(true, false)) AS is_training")
        .withColumn("age", seconds_between(col("order_dt"), as_of).cast("double") / DAY)
        .groupBy("user_id", "is_training")
        .agg(
            expr("count_if(age > 0) AS order_cnt"),
            expr(
                f"sum(exp(-age / {4 * horizon_days})) FILTER (WHERE age > 0) AS activity"
            ),
            expr("min(age) FILTER (WHERE age > 0) AS days_since_last"),
            expr("max(age) AS days_since_first"),
            expr(f"bool_or(age <= 0 AND age > -{horizon_days}) AS returned"),
        )
        .where("order_cnt > 0")
        .withColumn("label", col("returned").cast("double"))
    )
    features = [
        log1p(name) for name in ("activity", "days_since_last", "days_since_first")
    ]
    predictions = fit_predict_glm(users, features, "binomial", default=0.5)
    return predictions.selectExpr(
        "user_id", "order_cnt", "returned", "prediction AS probability"
    )


def _split(examples: DataFrame, cutoff: datetime) -> DataFrame:
    is_training = col("order_dt") < instant(cutoff)
    return materialize(
        examples.withColumns(
            {"is_training": is_training, "fold": assign_fold(is_training)}
        )
    )


def _predict(
    examples: DataFrame,
    family: str,
    default: float,
    user_prior: float,
    restaurant_prior: float,
) -> DataFrame:
    train_df = examples.where("is_training")
    examples = with_target_encoding(examples, train_df, "user_id", user_prior)
    examples = with_target_encoding(
        examples, train_df, "restaurant_id", restaurant_prior
    )
    features = [*order_features(), col("user_id_effect"), col("restaurant_id_effect")]
    return fit_predict_glm(examples, features, family, default)


def _compute_tukey_fences(train_df: DataFrame) -> tuple[float, float]:
    # Rounded log labels have at most a few thousand distinct values, so exact quartiles are cheap.
    q1, q3 = train_df.agg(percentile(F.round("label", 2), [0.25, 0.75])).first()[0] or (
        0.0,
        0.0,
    )
    margin = 1.5 * (q3 - q1)
    return q1 - margin, q3 + margin
