import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import queries, queries_sql
from larder.llm.jaccard_join import cluster_similar_documents
from larder.llm.set_trie import OrderedSet, SetTrie
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    mutate_text,
    generate_text,
    fetch_sql_rows,
    split_words,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(rows, shingle_size, threshold):
    """Compute the expected clusters from the Jaccard similarity of every document pair."""

    def get_shingles(text):
        words = split_words((text or "").translate(LOWER_CASE))
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    non_empty_ids = [doc_id for doc_id in shingles if shingles[doc_id]]
    edges = [
        (a, b)
        for a, b in combinations(non_empty_ids, 2)
        if len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles[doc_id]), component_id, degrees[doc_id])
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    ]


SETS = st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2))


@settings(deadline=None, database=None)
@given(
    st.lists(SETS, max_size=25),
    SETS,
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
)
def test_trie_search_matches_brute_force(indexed_sets, probe, threshold):
    def make_ordered_set(tokens, num_unshared):
        return OrderedSet(len(tokens) + num_unshared, np.array(sorted(tokens)))

    matches = SetTrie(
        [make_ordered_set(*entry) for entry in indexed_sets], threshold
    ).search(make_ordered_set(*probe))
    assert sorted(matches) == [
        index
        for index, (tokens, num_unshared) in enumerate(indexed_sets)
        if len(tokens & probe[0])
        >= threshold * (len(tokens | probe[0]) + num_unshared + probe[1])
    ]


def test_trie_prunes_non_matching_subtree_at_its_root():
    indexed_sets = [
        OrderedSet(51, np.array([0, *range(100, 149), 1000 + n])) for n in range(500)
    ]
    visits = []
    assert not list(
        SetTrie(indexed_sets, Fraction(4, 5)).search(
            OrderedSet(51, np.arange(51)), visits.append
        )
    )
    assert len(visits) == 1


@pytest.mark.parametrize(
    ("length", "threshold", "stripe_size"),
    [(4, "0.85", 512), (5, "0.8", 7), (1, "0.6", 20)],
)
def test_components_match_brute_force(spark, length, threshold, stripe_size):
    rng = random.Random(length)
    base_text = generate_text(rng, 90)
    chain = [generate_text(rng, 120)]
    long_text = generate_text(rng, 15_000)
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 2))
    # These variants share most of the base text but are linked only in pairs.
    variants = [mutate_text(rng, base_text, rng.randrange(6)) for _ in range(50)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *variants,
        *(f"{text} more" for text in variants),
        *[base_text.upper()] * 30,
    ]
    texts += [
        long_text,
        mutate_text(rng, long_text, 100),
        *(generate_text(rng, rng.randrange(12), list("abcdefgh")) for _ in range(40)),
    ]
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts, strict=True))

    size_options = {"stripe_size": stripe_size, "block_bytes": 50_000}
    result_df = cluster_similar_documents(
        documents(spark, rows),
        length,
        float(threshold),
        count_links=True,
        **size_options,
    )
    assert_rows(result_df, brute_force_clusters(rows, length, Fraction(threshold)))


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    def make_text(start, count):
        return " ".join(map(str, range(start, start + count)))

    rows = [
        (1, make_text(0, 20)),
        (2, make_text(0, 17)),
        (3, make_text(100, 20)),
        (4, make_text(100, 16)),
    ]
    rows += [
        (None, make_text(0, 20)),
        (5, "a"),
        (5, "a"),
        (5, "b"),
        (6, "B"),
        (7, "É"),
        (8, "é"),
    ]
    docs = documents(spark, rows, clashing=["id", "block", "component_id", "tokens"])
    expected = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (None, None),
        *[(5, 5)] * 3,
        (6, 5),
        (7, 7),
        (8, 8),
    ]
    assert_rows(cluster_similar_documents(docs, 1, 0.85).drop("n_shingles"), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_rows(
        queries.cluster_near_duplicates(spark, data_dir),
        fetch_sql_rows(queries_sql.NEAR_DUPLICATE_CLASSES, data_dir),
    )
