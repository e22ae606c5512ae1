"""Compare sketches with exact results and evaluate models on outcomes after the training cutoff."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from larder.functions.times import instant
from larder.models import demand, outcomes, recommendations, segments
from larder.queries import predictions, reports, reports_sql, tables, tables_sql
from larder.queries.predictions import TRAINING_CUTOFF
from larder.reports import sketches
from larder.reports.orders import get_closed_orders, get_current_orders
from larder.reports.sales import count_orders_by_user_category
from larder.schemas import ENRICHED_ORDER_SCHEMA
from larder.sources import inputs
from tests.builders import timestamp_at, make_df, generate_random_orders, write_inputs
from tests.comparing import assert_rows, run_sql


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def enriched(spark, large_dir):
    return inputs.read(spark, large_dir, "enriched_orders")


@pytest.fixture(params=["sample", "unruly"])
def any_dir(request, spark, large_dir, tmp_path):
    return (
        large_dir
        if request.param == "sample"
        else write_inputs(tmp_path, enriched_orders=generate_random_orders(8, 1500))
    )


def assert_estimates(estimates_df, exact_rows, tolerance):
    """Assert that rows match, allowing the last column a relative error of `tolerance` or an absolute error of 2."""
    expected = {tuple(key): value for *key, value in exact_rows}
    assert {
        tuple(key): value for *key, value in estimates_df.collect()
    } == pytest.approx(expected, rel=tolerance, abs=2)


def area_under_roc(rows, label_col):
    negatives = sorted(row.probability for row in rows if not row[label_col])
    positives = [row.probability for row in rows if row[label_col]]
    return fmean(
        bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives
    ) / (2 * len(negatives))


def test_column_statistics_are_exact_except_distinct_counts(spark, any_dir):
    exact_rows = run_sql(tables_sql.EXACT_COLUMN_STATISTICS, any_dir)[1]
    assert_estimates(tables.table_statistics(spark, any_dir), exact_rows, 0.08)


def test_distinct_buyers_are_within_five_percent(spark, any_dir):
    exact_rows = run_sql(reports_sql.EXACT_DISTINCT_BUYERS, any_dir)[1]
    assert_estimates(reports.approx_distinct_buyers(spark, any_dir), exact_rows, 0.05)


def test_weekly_sketches_merge_over_date_range(spark):
    orders = [
        (user, timestamp_at("12:00") + timedelta(weeks=week), ["Soup"])
        for user, week in [("a", 0), ("", 1), ("", 2), ("b", 3)]
    ]
    sketches_df = sketches.build_weekly_buyer_sketches(
        make_df(
            spark,
            "user_id string, order_dt timestamp_ntz, categories array<string>",
            orders,
        )
    )
    assert_rows(
        sketches.estimate_buyers_between(
            sketches_df, date(2024, 3, 11), date(2024, 3, 18)
        ),
        [("Soup", 2, 1)],
    )


def test_close_time_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    close_times = dict(run_sql(reports_sql.SORTED_CLOSE_TIMES, any_dir)[1])
    rows = reports.approx_close_time_quantiles(spark, any_dir).collect()
    assert {row.restaurant_id: row.order_cnt for row in rows} == {
        key: len(times) for key, times in close_times.items()
    }
    for restaurant, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, time in enumerate(close_times[restaurant], 1)
                if time == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_detects_all_hot_keys(spark, any_dir):
    hot_keys = {
        (kind, key): (count, total)
        for kind, key, count, total in reports.approx_hot_keys(spark, any_dir).collect()
    }
    for kind, key, count, total in run_sql(reports_sql.EXACT_KEY_COUNTS, any_dir)[1]:
        if (kind, key) in hot_keys:
            assert count >= 0.001 * total
            assert hot_keys[kind, key] == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.002 * total


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    user_sql = "CASE WHEN id % 500 = 0 THEN 'hot' WHEN id % 1100 = 1 THEN 'warm' ELSE string(id) END AS user_id"
    messages_df = spark.range(500_000).selectExpr(
        user_sql,
        "string(NULL) AS restaurant_id",
        "array(struct(string(NULL) AS id)) AS items",
    )
    (row,) = sketches.find_hot_keys(messages_df).collect()
    assert tuple(row) == ("user", "hot", pytest.approx(1000, abs=500), 500_000)


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    rows = predictions.predict_order_cancellation(spark, large_dir).collect()
    assert area_under_roc(rows, "cancelled") > 0.65
    assert fmean(row.probability for row in rows) == pytest.approx(
        fmean(row.cancelled for row in rows), abs=0.03
    )


def test_close_time_prediction_beats_median_baseline(spark, large_dir):
    rows = predictions.predict_close_minutes(spark, large_dir).collect()
    median_minutes = median(row.actual_minutes for row in rows)
    error = median(abs(row.predicted_minutes - row.actual_minutes) for row in rows)
    assert error < 0.8 * median(
        abs(median_minutes - row.actual_minutes) for row in rows
    )


def test_reorder_probability_meets_auc_threshold_without_data_leakage(
    spark, large_dir, enriched
):
    rows = predictions.predict_user_return(spark, large_dir).collect()
    assert area_under_roc(rows, "returned") > 0.67
    history_df = get_current_orders(enriched).where(
        col("order_dt") < instant(TRAINING_CUTOFF)
    )
    predictions_df = outcomes.predict_reorder_probability(history_df, TRAINING_CUTOFF)
    assert_rows(
        predictions_df.select("user_id", "probability"),
        [(row.user_id, row.probability) for row in rows],
    )


def test_cancellation_risk_ignores_own_label_and_other_holdout_orders(spark, data_dir):
    orders_df = get_current_orders(inputs.read(spark, data_dir, "enriched_orders"))
    is_holdout = col("order_dt") >= instant(TRAINING_CUTOFF)
    modified_df = orders_df.where(
        ~is_holdout | (col("final_status") == "CLOSED")
    ).withColumn(
        "final_status", when(is_holdout, "CANCELLED").otherwise(col("final_status"))
    )
    expected_df = (
        outcomes.predict_cancellation_risk(orders_df, TRAINING_CUTOFF)
        .where("NOT cancelled")
        .drop("cancelled")
    )
    assert_rows(
        outcomes.predict_cancellation_risk(modified_df, TRAINING_CUTOFF).drop(
            "cancelled"
        ),
        expected_df.collect(),
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir, enriched):
    daily_counts = Counter(
        map(
            tuple,
            get_current_orders(enriched)
            .selectExpr("restaurant_id", "date(order_dt)")
            .collect(),
        )
    )
    rows = predictions.forecast_restaurant_orders(spark, large_dir).collect()
    assert all(
        row.actual_cnt == daily_counts[row.restaurant_id, row.order_day] for row in rows
    )
    baseline_error = sum(
        abs(
            daily_counts[row.restaurant_id, row.order_day - timedelta(7)]
            - row.actual_cnt
        )
        for row in rows
    )
    assert (
        sum(abs(row.forecast_cnt - row.actual_cnt) for row in rows)
        < 0.9 * baseline_error
    )


def test_forecast_preserves_constant_demand_even_with_one_day_of_history(spark):
    days = [("steady", day) for day in range(1, 24)] * 3
    orders_df = make_df(
        spark,
        "restaurant_id string, order_dt timestamp_ntz",
        [(r, timestamp_at("02:30") - timedelta(d)) for r, d in days],
    )
    for history_df in (
        orders_df,
        orders_df.where(
            col("order_dt") >= instant(timestamp_at("00:00") - timedelta(1))
        ),
    ):
        forecast_df = demand.forecast_orders(history_df, timestamp_at("00:00").date())
        assert [row.forecast_cnt for row in forecast_df.collect()] == pytest.approx(
            [3] * 7
        )


def test_recommendations_beat_popularity_baseline(spark, large_dir, enriched):
    purchased = defaultdict(set)
    holdout = defaultdict(set)
    for user, order_dt, products in (
        get_closed_orders(enriched)
        .select("user_id", "order_dt", "product_ids")
        .dropna()
        .collect()
    ):
        if products:
            (purchased if order_dt < TRAINING_CUTOFF else holdout)[user].update(
                products
            )
    recommended = defaultdict(set)
    for row in predictions.recommend_products(spark, large_dir).collect():
        recommended[row.user_id].add(row.product_id)
    assert recommended.keys() == purchased.keys()
    assert all(len(recommended[user] - purchased[user]) == 10 for user in purchased)

    popular = [
        product
        for product, _ in Counter(
            p for products in purchased.values() for p in products
        ).most_common()
    ]
    baseline_hits = sum(
        not holdout[user].isdisjoint(
            [p for p in popular if p not in purchased[user]][:10]
        )
        for user in purchased
    )
    assert (
        sum(not holdout[user].isdisjoint(recommended[user]) for user in purchased)
        > 1.5 * baseline_hits
    )


def test_recommendations_match_brute_force_scoring(spark, many_slices, monkeypatch):
    monkeypatch.setattr(recommendations, "PLACES_PER_PAGE", 4)
    rng = random.Random(9)
    orders = [
        (
            rng.choice(["busy", f"u{rng.randrange(12)}"]),
            rng.choice(["r1", "r1", "r2", "*", None]),
            products,
        )
        for products in (
            [f"p{n}" for n in rng.sample(range(60), rng.randrange(1, 4))]
            for _ in range(70)
        )
    ]
    purchases_by_scope = defaultdict(set)
    order_counts = Counter()
    purchased = defaultdict(set)
    for user, restaurant, products in orders:
        purchased[user].update(products)
        for scope in {restaurant, None}:
            order_counts[user, scope] += 1
            purchases_by_scope[scope].update((user, product) for product in products)

    def score_product(user, product):
        def score_in_scope(scope):
            weight = (
                order_counts[user, scope]
                if scope
                else recommendations.EXPLORATION_WEIGHT
            )
            share = sum(p == product for _, p in purchases_by_scope[scope]) / len(
                purchases_by_scope[scope]
            )
            return (
                weight
                / (order_counts[user, None] + recommendations.EXPLORATION_WEIGHT)
                * share
            )

        return max(map(score_in_scope, purchases_by_scope))

    expected = []
    for user in purchased:
        ranked = sorted(
            (-score_product(user, product), product)
            for product in set().union(*purchased.values()) - purchased[user]
        )
        expected += [
            (user, rank, product, -neg_score)
            for rank, (neg_score, product) in enumerate(ranked[:3], 1)
        ]
    closed_orders_df = make_df(
        spark, "user_id string, restaurant_id string, product_ids array<string>", orders
    )
    assert_rows(recommendations.recommend(closed_orders_df, limit=3), expected)


def test_recommends_all_unpurchased_products_when_catalog_is_small(spark):
    orders = [
        ("all", "r1", ["a", "b", "c"]),
        ("some", None, ["a"]),
        ("none", "r1", []),
        (None, "r1", ["z"]),
    ]
    closed_orders_df = make_df(
        spark, "user_id string, restaurant_id string, product_ids array<string>", orders
    )
    assert_rows(
        recommendations.recommend(closed_orders_df).drop("score"),
        [("some", 1, "b"), ("some", 2, "c")],
    )


def test_segments_are_compact_and_centroid_distances_are_exact(
    spark, large_dir, enriched
):
    segments_pdf = (
        predictions.user_taste_segments(spark, large_dir)
        .toPandas()
        .set_index("user_id")
    )
    counts_pdf = count_orders_by_user_category(get_closed_orders(enriched)).toPandas()
    counts_pdf = counts_pdf.pivot(
        index="user_id", columns="category_name", values="order_cnt"
    ).fillna(0)
    segments_pdf = segments_pdf.loc[counts_pdf.index]
    profiles = counts_pdf.to_numpy() / counts_pdf.to_numpy().sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[segments_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert np.array_equal(segments_pdf.category_cnt, (profiles > 0).sum(axis=1))
    assert np.allclose(
        segments_pdf.distance,
        distances[np.arange(len(segments_pdf)), segments_pdf.segment],
    )
    assert np.mean(distances.argmin(axis=1) == segments_pdf.segment) > 0.98
    assert (segments_pdf.distance**2).sum() < 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_equal_profiles_share_a_segment(spark):
    counts = [("a", "x", 1), ("a", "y", 2), ("b", "x", 2), ("b", "y", 4), ("c", "z", 1)]
    segments_df = segments.segment_users_by_taste(
        make_df(spark, "user_id string, category_name string, order_cnt bigint", counts)
    )
    a, b, c = segments_df.orderBy("user_id").collect()
    assert a.segment == b.segment != c.segment
    assert [a.distance, b.distance, c.distance] == pytest.approx([0, 0, 0], abs=1e-7)


def test_assigns_users_to_nearest_centroid_with_thousands_of_categories(spark):
    rng = np.random.default_rng(1)
    counts = (rng.random((240, 2048)) < 0.05).astype(int)
    counts[np.arange(240), rng.choice(2048, 40)[np.arange(240) % 40]] += 200
    rows = [
        (f"u{user:03}", f"c{category}", int(counts[user, category]))
        for user, category in np.argwhere(counts)
    ]
    segments_df = segments.segment_users_by_taste(
        make_df(spark, "user_id string, category_name string, order_cnt bigint", rows)
    )
    assignments = np.array(
        [row.segment for row in segments_df.orderBy("user_id").collect()]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[assignments == segment].mean(axis=0) for segment in range(6)]
    )
    assert np.array_equal(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1),
        assignments,
    )


def test_weekly_seasonality_is_learned_from_full_history(spark):
    monday = datetime(2024, 3, 11)
    peak_monday_offsets = [-7 * week for week in range(7, 12)] * 30
    orders = [
        ("r1", monday + timedelta(day))
        for day in [*range(-80, 0), *peak_monday_offsets]
    ]
    history_df = make_df(spark, "restaurant_id string, order_dt timestamp_ntz", orders)
    forecast_df = demand.forecast_orders(history_df, monday.date())
    monday_forecast, *other_forecasts = (
        row.forecast_cnt for row in forecast_df.orderBy("order_day").collect()
    )
    assert monday_forecast > 2 * max(other_forecasts)


@pytest.mark.parametrize("cutoff", ["00:00", "00:45", "03:00"])
def test_predictions_stay_finite_with_little_or_no_history(spark, cutoff):
    messages_df = make_df(spark, ENRICHED_ORDER_SCHEMA, generate_random_orders(seed=6))
    risk_rows = outcomes.predict_cancellation_risk(
        get_current_orders(messages_df), timestamp_at(cutoff)
    ).collect()
    close_time_rows = outcomes.predict_minutes_to_close(
        get_closed_orders(messages_df), timestamp_at(cutoff)
    ).collect()
    reorder_rows = outcomes.predict_reorder_probability(
        get_current_orders(messages_df), timestamp_at(cutoff), timedelta(minutes=30)
    ).collect()
    assert risk_rows and all(
        0 <= row.probability <= 1 for row in risk_rows + reorder_rows
    )
    assert close_time_rows and all(
        0 <= row.predicted_minutes < math.inf for row in close_time_rows
    )
