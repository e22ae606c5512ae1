"""Graph algorithms implemented as joins and aggregations, without collecting adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from larder.operators.joins import lookup
from larder.session import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for every node linked to another, labelling each component by its minimum node.

    `edges` has two columns of the same type. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the
    edge count and collapse a path in a logarithmic number of iterations.
    """
    links = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    roots = links.select("parent").distinct().select("parent", "parent")
    return links.union(roots).toDF("node", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    with_min_parent = lookup(edges, _get_min_parents(edges), ["node"])
    return with_min_parent.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    nodes = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        nodes.groupBy("node")
        .agg(expr("bool_or(has_parent) AND count(*) > 1 AS deep"))
        .where("deep")
        .isEmpty()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return PageRank as `node, score, degree` for an undirected graph with each edge `a, b, weight` listed once."""
    arcs = materialize(
        edges.toDF("a", "b", "weight").selectExpr(
            "stack(2, a, b, b, a) AS (node, target)", "weight"
        )
    )
    nodes = arcs.groupBy("node").agg(
        F.sum("weight").alias("strength"), count("*").alias("degree")
    )
    uniform_score = 1 / max(nodes.count(), 1)

    scores = nodes.withColumn("score", lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        # Edges are symmetric, so weighted degree (`strength`) can be summed from incoming arcs without a join.
        scores = (
            lookup(
                arcs, scores.selectExpr("node", "score / strength AS flow"), ["node"]
            )
            .groupBy(col("target").alias("node"))
            .agg(
                (
                    (1 - damping) * uniform_score
                    + damping * F.sum(col("flow") * col("weight"))
                ).alias("score"),
                F.sum("weight").alias("strength"),
                count("*").alias("degree"),
            )
        )
    return scores.select("node", "score", "degree")
