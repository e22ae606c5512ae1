"""Cluster users by the category distribution of their orders."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, to_json
from pyspark.sql.types import StructType

from larder.operators.joins import lookup
from larder.operators.ordering import OrderedRows
from larder.session import materialize

SEED = 7


def segment_users_by_taste(counts: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each user's k-means `segment` and the `distance` from their profile to its centroid.

    `counts` has columns `user_id, category_name, order_cnt`. A profile is a user's counts normalised
    to sum to 1, stored as a sparse vector with one dimension per category.
    """
    totals = counts.groupBy("user_id").agg(F.sum("order_cnt").alias("total"))
    shares = materialize(
        lookup(counts, totals, ["user_id"]).withColumn(
            "share", expr("order_cnt / total")
        )
    )
    assignments = materialize(
        _assign_clusters(_build_profile_vectors(shares), num_segments)
    )
    return _distances(lookup(shares, assignments, ["user_id"]), assignments)


def _build_profile_vectors(shares: DataFrame) -> DataFrame:
    categories = OrderedRows.by(
        shares.select("category_name").distinct(), ["category_name"]
    )
    category_indices = categories.row_number("rank").rows.selectExpr(
        "category_name", "int(rank - 1) AS axis"
    )
    # No SQL function builds a sparse vector, but one can be parsed from JSON without leaving the JVM.
    sparse = f"struct(0 AS type, {categories.rows.count()} AS size, entries.axis AS indices, entries.share AS values)"
    vector = from_json(
        to_json(expr(f"struct({sparse} AS vector)")),
        StructType().add("vector", VectorUDT()),
    )
    return (
        lookup(shares, category_indices, ["category_name"])
        .groupBy("user_id")
        # The collected list has at most one entry per category, so it is no longer than a centroid.
        .agg(expr("sort_array(collect_list(struct(axis, share))) AS entries"))
        .select("user_id", vector["vector"].alias("features"))
    )


def _assign_clusters(vectors: DataFrame, num_segments: int) -> DataFrame:
    vectors = materialize(vectors.sortWithinPartitions("user_id"))
    if vectors.isEmpty():
        return vectors.selectExpr("user_id", "0 AS segment")
    model = KMeans(
        k=num_segments, seed=SEED, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).select("user_id", "segment")


def _distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    share_sums = shares.groupBy("segment", "category_name").agg(
        F.sum("share").alias("share_sum")
    )
    centroids = lookup(share_sums, assignments.groupBy("segment").count(), ["segment"])
    centroids = centroids.selectExpr(
        "segment", "category_name", "share_sum / count AS mean"
    )
    squared_norms = centroids.groupBy("segment").agg(expr("sum(mean * mean) AS norm"))
    # Start from the centroid's squared norm, so only the user's non-zero dimensions need a correction term.
    corrections = (
        lookup(shares, centroids, ["segment", "category_name"])
        .groupBy("user_id", "segment")
        .agg(
            expr("count(*) AS category_cnt"),
            expr("sum(share * (share - 2 * mean)) AS correction"),
        )
    )
    return lookup(corrections, squared_norms, ["segment"]).selectExpr(
        "user_id",
        "category_cnt",
        "segment",
        "sqrt(greatest(norm + correction, 0)) AS distance",
    )
