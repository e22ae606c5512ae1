"""Near-duplicate detection for embeddings, using a self-join with spherical-cap filters as the join key.

Identical vectors are deduplicated first. The distinct vectors are bucketed by filter, and cosine similarity
is verified by matrix multiplication. An oversized bucket is split into stripes, and each pair of stripes
(a tile) is a separate task. Tasks emit per-vector link counts and a spanning forest rather than pairs. A
pair that shares several filters is counted only in the first.

Vectors within half the threshold angle of the same pivot form a clique. Its links are counted without
pairwise comparisons, which keeps the cost linear for very large groups of near duplicates.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from larder.llm.arrays import RaggedArray, run_offsets
from larder.llm.cap_filters import CapFilters, normalize_rows
from larder.llm.tasks import map_column, map_groups
from larder.operators.graph import connected_components
from larder.operators.joins import lookup
from larder.sources.files import stored

_BATCH_BYTES = 512 * 1024
# Pivots are serialized with each task. Groups beyond this limit fall back to pairwise comparison, with the same result.
_MAX_PIVOTS = 1024
_NO_CLIQUE = -1


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 0.001,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    stripe_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose cosine similarity, computed in double precision, is at least `threshold`.

    Returns one row per input row: the id, `n_links` (links to other rows), `component_id` (the minimum id in
    the connected component) and `kept` (whether that is the row's own id). Pairs below the threshold are never
    linked. The false negative rate is about `miss_rate` at the threshold, and much lower for more similar
    pairs. Caps narrow as the table grows, so that the average bucket fills half a stripe.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has a null id.
    Rows with a null id get a null component and are kept. Vectors of different lengths are never linked.
    Duplicate rows are linked like any identical vectors, and rows with the same id share a component. Empty
    input produces empty output. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the miss rate between 0 and 1."
        )
    rows = vectors.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = expr("forall(vector, x -> coalesce(abs(x) < double('inf'), false))")
    is_valid = col("id").isNotNull() & is_finite & expr("exists(vector, x -> x != 0)")
    dimensions, vector_cnt = (
        rows.where(is_valid).agg(F.max(size("vector")), count("*")).first()
    )
    filters = CapFilters.design(
        dimensions or 1, stripe_size / 2 / (vector_cnt or 1), threshold, miss_rate, seed
    )

    # Use a pair of hashes as the join key to avoid shuffling the full vector.
    digest = struct(
        xxhash64("vector").alias("low"), xxhash64(lit(1), "vector").alias("high")
    )
    rows = rows.withColumn("digest", when(is_valid, digest))
    by_digest = rows.where("digest IS NOT NULL").groupBy("digest")
    deduped = by_digest.agg(
        F.min("id").alias("node"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    filter_ids = map_column(
        "vector",
        partial(_get_matching_filters, filters=filters),
        "array<long>",
        _BATCH_BYTES,
    )
    deduped = stored(
        deduped.withColumns({"tag": col("digest.low"), "filters": filter_ids}),
        "distinct-vectors",
    )
    deduped = _with_cliques(deduped, threshold, stripe_size)

    verify = partial(_verify_tile, filters=filters, threshold=threshold)
    tiles = _assign_tiles(deduped, stripe_size)
    links = map_groups(
        tiles,
        ["filter", "length", "low", "high"],
        verify,
        "node long, tag long, links long, root long",
    )
    links = stored(links, "vector-links").unionByName(_build_clique_links(deduped))
    link_cnts = links.groupBy("node", "tag").agg(F.sum("links").alias("links"))
    representatives = deduped.select("digest", "node", "tag", "copies").join(
        link_cnts, ["node", "tag"], "left"
    )
    row_links = lookup(rows.select("id", "digest"), representatives, ["digest"], "left")
    row_links = stored(
        row_links.selectExpr(
            "id", "node", "nvl(copies - 1, 0) + nvl(links, 0) AS n_links"
        ),
        "link-counts",
    )

    components = connected_components(
        links.select("node", "root").union(row_links.select("id", "node"))
    )
    component = coalesce("component", "id")
    return lookup(
        row_links.drop("node"),
        components.withColumnRenamed("node", "id"),
        ["id"],
        "left",
    ).select(
        col("id").alias(id_column),
        "n_links",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _with_cliques(vectors: DataFrame, threshold: float, stripe_size: int) -> DataFrame:
    """Add `clique`, the index of the first pivot in range. Pivots are sampled from the largest filter buckets."""
    by_filter = vectors.selectExpr("explode(filters) AS filter", "tag").groupBy(
        "filter"
    )
    oversized = by_filter.agg(
        count("*").alias("size"), F.min("tag").alias("tag")
    ).where(col("size") > stripe_size)
    top_filters = broadcast(
        oversized.orderBy(desc("size"), "filter").limit(_MAX_PIVOTS)
    )
    pivots = (
        vectors.join(top_filters, "tag", "left_semi")
        .select("tag", "vector")
        .toArrow()
        .sort_by("tag")
    )
    if not len(pivots):
        return vectors.withColumn("clique", lit(_NO_CLIQUE))
    find_pivot = partial(
        _find_first_near_pivot,
        pivots=pivots["vector"].combine_chunks(),
        threshold=threshold,
    )
    return stored(
        vectors.withColumn(
            "clique", map_column("vector", find_pivot, "long", _BATCH_BYTES)
        ),
        "vector-cliques",
    )


def _find_first_near_pivot(
    vectors: pa.Array, pivots: pa.Array, threshold: float
) -> pa.Array:
    width = min(max(array.value_lengths().to_pylist()) for array in (vectors, pivots))
    # The epsilon prevents rounding errors from linking a pair just below the threshold.
    is_near = (
        _to_unit_vectors(vectors)[:, :width] @ _to_unit_vectors(pivots)[:, :width].T
        > math.sqrt((1 + threshold) / 2) + 1e-9
    )
    is_near &= (
        vectors.value_lengths().to_numpy()[:, None] == pivots.value_lengths().to_numpy()
    )
    return pa.array(np.where(is_near.any(axis=1), is_near.argmax(axis=1), _NO_CLIQUE))


def _build_clique_links(vectors: DataFrame) -> DataFrame:
    members = vectors.where(col("clique") != _NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return members.join(broadcast(cliques), "clique").selectExpr(
        "node", "tag", "size - copies AS links", "root"
    )


def _assign_tiles(vectors: DataFrame, stripe_size: int) -> DataFrame:
    """Replicate each vector to every tile `(filter, low, high)` where its `stripe` is `low` or `high`.

    The largest clique in an oversized bucket (its core) gets dedicated stripes, which are never compared with each other.
    """
    postings = vectors.selectExpr(
        "explode(filters) AS filter", "node", "tag", "copies", "clique", "vector"
    )
    largest_clique = expr(
        f"max(struct(count, clique)) FILTER (WHERE clique != {_NO_CLIQUE}) AS core"
    )
    sizes = (
        postings.groupBy("filter", "clique")
        .count()
        .groupBy("filter")
        .agg(F.sum("count").alias("size"), largest_clique)
    )
    oversized = sizes.where(col("size") > stripe_size).selectExpr(
        "filter",
        "core.clique AS core",
        f"ceil(nvl(core.count, 0) / {stripe_size}) AS core_cnt",
        f"ceil((size - nvl(core.count, 0)) / {stripe_size}) AS rest_cnt",
    )
    # Materialize the lookup table so Spark knows its size and can broadcast it if small, instead of shuffling the vectors.
    with_counts = lookup(
        postings, stored(oversized, "crowded-filters"), ["filter"], "left"
    )
    with_counts = with_counts.fillna({"core_cnt": 0, "rest_cnt": 1}).where(
        "rest_cnt > 0"
    )
    replicated = with_counts.selectExpr(
        *postings.columns,
        "if(clique = core, rest_cnt + pmod(tag, core_cnt), pmod(tag, rest_cnt)) AS stripe",
        "explode(sequence(0, if(clique = core, rest_cnt, rest_cnt + core_cnt) - 1)) AS partner",
    )
    tile_keys = {
        "low": least("stripe", "partner"),
        "high": greatest("stripe", "partner"),
    }
    return replicated.withColumns({"length": size("vector"), **tile_keys}).drop(
        "partner"
    )


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Return a matrix of L2-normalized vectors, zero-padding the shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(vectors), lengths.max()))
    padded[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return normalize_rows(padded)


def _get_matching_filters(vectors: pa.Array, filters: CapFilters) -> pa.Array:
    return filters.passed_by(_to_unit_vectors(vectors)).to_lists()


def _verify_tile(tile: pa.Table, filters: CapFilters, threshold: float) -> pa.Table:
    """Return the linked row count and minimum connected node for each vector with links in this tile."""
    tile = tile.sort_by("stripe")
    unit_vectors = _to_unit_vectors(tile["vector"].combine_chunks())
    stripes = tile["stripe"].to_numpy()
    low, high = (
        slice(*stripes.searchsorted(np.add(tile[side][0].as_py(), [0, 1])))
        for side in ("low", "high")
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[low, high] = unit_vectors[low] @ unit_vectors[high].T >= threshold
    np.fill_diagonal(adjacency, False)
    linked_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    tile, adjacency = tile.take(linked_rows), adjacency[linked_rows][:, linked_rows]
    cliques = tile["clique"].to_numpy()
    adjacency = (adjacency | adjacency.T) & (
        (cliques[:, None] != cliques) | (cliques == _NO_CLIQUE)
    )

    filter_ids = filters.passed_by(unit_vectors[linked_rows])
    _drop_pairs_sharing_filters(
        adjacency,
        filter_ids.where(
            filter_ids.values < np.repeat(tile["filter"].to_numpy(), filter_ids.lengths)
        ),
    )
    link_cnts = np.einsum("ij,j->i", adjacency, tile["copies"].to_numpy())
    roots = _find_component_roots(adjacency, tile["node"].to_numpy())
    return pa.table(
        {"node": tile["node"], "tag": tile["tag"], "links": link_cnts, "root": roots}
    ).filter(link_cnts > 0)


def _drop_pairs_sharing_filters(adjacency: np.ndarray, filters: RaggedArray) -> None:
    """Remove links, in place, between rows that share any of the given filters."""
    order = np.argsort(filters.values)
    rows_by_filter = RaggedArray(
        filters.owners()[order], run_offsets(filters.values[order])
    )
    for filter_index in np.flatnonzero(rows_by_filter.lengths > 1):
        is_outside = np.ones(len(adjacency), bool)
        is_outside[rows_by_filter[filter_index]] = False
        adjacency[rows_by_filter[filter_index]] &= is_outside


def _find_component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    is_unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if is_unvisited[start] else []
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return roots
