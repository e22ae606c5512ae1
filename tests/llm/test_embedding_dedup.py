import math
from itertools import product

import numpy as np
import pytest

from larder.llm import queries
from larder.llm.cap_filters import CapFilters, normalize_rows
from larder.llm.embedding_dedup import find_near_duplicate_vectors
from tests.builders import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import find_connected_components, fetch_sql_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (unit_vectors * noise).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def groups(rows):
    """Compute the expected near-duplicate clusters by brute-force pairwise cosine similarity."""
    ids, vectors = zip(*rows, strict=True)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (np.inner(vectors, vectors) / np.outer(norms, norms) >= 0.9) & ~np.eye(
        len(ids), dtype=bool
    )
    components = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1), strict=True)
    ]


def test_list_decoding_matches_brute_force_scoring():
    filters = CapFilters.design(24, 1 / 5000, 0.9, 0.2, seed=1)
    unit_vectors = (
        np.round(
            normalize_rows(np.random.default_rng(1).standard_normal((60, 24))) * 2**20
        )
        / 2**20
    )
    directions = np.array(
        [sum(codewords) for code in filters.words for codewords in product(*code)]
    )
    assert filters.words.shape[1] == 3
    assert np.allclose(np.linalg.norm(directions, axis=1), 1, atol=1e-4)
    passed_filters = filters.passed_by(unit_vectors)
    for i, scores in enumerate(unit_vectors @ directions.T):
        assert (
            passed_filters[i].tolist()
            == np.flatnonzero(scores >= filters.height).tolist()
        )


@pytest.mark.parametrize(
    ("dimensions", "cap_share"), [(3, 0.03), (64, 0.01), (64, 1e-6), (300, 1e-4)]
)
def test_collision_rate_is_high_at_threshold_and_low_for_orthogonal_vectors(
    dimensions, cap_share
):
    rng = np.random.default_rng(2)
    filters = CapFilters.design(dimensions, cap_share, 0.9, 0.001, seed=0)
    unit_vectors = normalize_rows(rng.standard_normal((1500, dimensions)))

    def compute_collision_rate(other_vectors):
        left = filters.passed_by(unit_vectors)
        right = filters.passed_by(other_vectors)
        return np.mean(
            [not set(left[i]).isdisjoint(right[i]) for i in range(len(unit_vectors))]
        )

    assert compute_collision_rate(make_vectors_at_cosine(unit_vectors, 0.9, rng)) > 0.99
    assert (
        compute_collision_rate(make_vectors_at_cosine(unit_vectors, 0, rng))
        <= 30 * cap_share + 0.001
    )


@pytest.mark.parametrize("stripe_size", [1024, 40])
def test_link_counts_and_components_match_brute_force(spark, stripe_size):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.standard_normal((150, 32)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.93, rng))
    dense_cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[1:2], 130, axis=0), 0.97, rng
    )
    near_threshold = [
        make_vectors_at_cosine(base_vectors[10:40], 0.92, rng) * 1e30,
        make_vectors_at_cosine(base_vectors[40:70], 0.8999, rng),
    ]
    vectors = np.concatenate(
        [
            base_vectors,
            *chain,
            dense_cluster,
            *near_threshold,
            np.repeat(dense_cluster[:2], 20, axis=0),
        ]
    )
    rows = list(
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), strict=True)
    )
    assert_rows(
        find_near_duplicate_vectors(
            make_df(spark, VECTORS_SCHEMA, rows), stripe_size=stripe_size
        ),
        groups(rows),
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    # With a stripe size of 20, pairwise comparison would shuffle 200 million vectors.
    cluster_df = spark.range(20_000).selectExpr(
        "id AS vec_id", "array(1D, sin(id) / 50, cos(id) / 50) AS embedding"
    )
    result_df = find_near_duplicate_vectors(
        cluster_df.union(make_df(spark, VECTORS_SCHEMA, [(-1, [0.9, 0.19**0.5, 0.0])])),
        stripe_size=20,
    )
    angles = np.arange(20_000)
    num_matches = int(
        ((0.9 + 0.19**0.5 * np.sin(angles) / 50) / math.hypot(1, 1 / 50) >= 0.9).sum()
    )
    expected = [
        (num_matches, -1, 1),
        (19_999, -1, 20_000 - num_matches),
        (20_000, -1, num_matches),
    ]
    assert_rows(result_df.groupBy("n_links", "component_id").count(), expected)


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(4, [1.0, 0.0, 0.0]), (5, [1.0, 0.0, 0.1]), (6, [2.0]), (7, [3.0])]
    df = make_df(
        spark, VECTORS_SCHEMA, rows + list(enumerate(invalid_vectors, 10))
    ).selectExpr("*", "0 AS id", "0 AS n_links")
    expected = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    expected += [(4, 1, 4, True), (5, 1, 4, False), (6, 1, 6, True), (7, 1, 6, False)]
    assert_rows(
        find_near_duplicate_vectors(df),
        expected + [(vec_id, 0, vec_id, True) for vec_id in range(10, 22)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    rows = fetch_sql_rows(
        "SELECT vec_id, embedding FROM embeddings", data_dir, "embeddings"
    )
    assert_rows(queries.find_embedding_duplicates(spark, data_dir), groups(rows))
