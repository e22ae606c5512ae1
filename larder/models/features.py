"""Feature engineering and regression helpers shared by the predictive models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, pmod, when

from larder.operators.joins import lookup
from larder.session import materialize

FOLDS = 5


def order_features() -> list[Column]:
    """Return the features available when an order is placed: hour of day, cost and item count."""
    items = "zeroifnull(item_cnt)"
    numeric = [
        "log1p(greatest(double(cost), 0))",
        "double(cost IS NULL)",
        f"log1p({items})",
        f"least({items}, 10)",
    ]
    # Off-peak hours have few orders, so use two-hour buckets. From late morning on, use hourly resolution.
    hour_buckets = [
        f"double(hour(order_dt) DIV 2 = {bucket})" for bucket in range(1, 12)
    ]
    peak_hours = [f"double(hour(order_dt) = {hour})" for hour in range(11, 22, 2)]
    return [expr(feature) for feature in numeric + hour_buckets + peak_hours]


def with_target_encoding(
    orders: DataFrame, train_df: DataFrame, group: str, prior_weight: float
) -> DataFrame:
    """Add `<group>_effect`, the smoothed difference between the group's mean training label and the global mean.

    Smoothing shrinks small groups towards 0 by adding `prior_weight` pseudo-observations at the global
    mean. Training orders are encoded out-of-fold to prevent target leakage. The encodings stay in a
    DataFrame, so there is no limit on the cardinality of `group`.
    """
    global_mean = train_df.select(avg("label")).scalar()
    fold_stats = (
        train_df.where(col(group).isNotNull())
        .withColumn("residual", col("label") - global_mean)
        .groupBy(group)
        .agg(
            array(
                *(
                    expr(f"sum(if(fold = {fold}, 0, residual))")
                    for fold in range(FOLDS + 1)
                )
            ).alias("_sums"),
            array(
                *(expr(f"count_if(fold != {fold})") for fold in range(FOLDS + 1))
            ).alias("_counts"),
        )
    )
    effect = expr(f"zeroifnull(_sums[fold] / (_counts[fold] + {prior_weight}))")
    return (
        lookup(orders, fold_stats, [group], "left")
        .withColumn(f"{group}_effect", effect)
        .drop("_sums", "_counts")
    )


def assign_fold(is_training: Column) -> Column:
    """Assign each training order to a fold by hash. All other orders go to an extra fold with no training labels."""
    return when(is_training, pmod(F.hash("order_id"), lit(FOLDS))).otherwise(FOLDS)


def fit_predict_glm(
    df: DataFrame, features: Sequence[Column], family: str, default: float
) -> DataFrame:
    """Fit a lightly regularised GLM and return the non-training rows with a `prediction` column.

    `df` must have a numeric `label` and a boolean `is_training`. If the training labels are constant,
    fitting is skipped and that constant is predicted. If there are no labels, `default` is predicted.
    """
    df = materialize(df.withColumn("features", array_to_vector(array(*features))))
    train_df = df.where("is_training")
    test_df = df.where("NOT is_training")
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return test_df.withColumn(
            "prediction", lit(float(default if min_label is None else min_label))
        )
    predictions = (
        GeneralizedLinearRegression(family=family, regParam=0.01)
        .fit(train_df)
        .transform(test_df)
    )
    # Round because the last floating-point digits depend on the order in which task results are summed.
    return predictions.withColumn("prediction", F.round("prediction", 8))
