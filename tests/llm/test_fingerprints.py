import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from larder.llm.fingerprints import (
    damped_frequency,
    fingerprint,
    estimate_similarity,
    term_frequency,
)
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, WORDS, documents, generate_text


def generalised_jaccard(text_a, text_b, weighting):
    bags = [
        {word: weighting(count) for word, count in Counter(text.split()).items()}
        for text in (text_a, text_b)
    ]
    weights = np.array(
        [[bag.get(word, 0) for bag in bags] for word in bags[0] | bags[1]]
    )
    return weights.min(axis=1).sum() / weights.max(axis=1).sum()


@pytest.mark.parametrize("weighting", [term_frequency, damped_frequency])
def test_collision_rate_approximates_generalised_jaccard_similarity(spark, weighting):
    rng, num_samples = random.Random(1), 4000
    pairs = [
        ("a", "a " * 10),
        ("a a a b", "a b b b"),
        ("a b", "c d"),
        ("a " * 1000 + "b", "a " * 900 + "b"),
    ]
    pairs += [
        (generate_text(rng, 200, WORDS[:size]), generate_text(rng, 150, WORDS[:size]))
        for size in (3, 30, 300)
    ]
    fingerprint_cols = [
        fingerprint(col_name, num_samples, weighting).alias(col_name)
        for col_name in ("a", "b")
    ]
    pairs_df = make_df(spark, "a string, b string", pairs).coalesce(1)
    rates_df = pairs_df.select(fingerprint_cols).select(
        estimate_similarity(col("a"), col("b"))
    )
    for pair, (rate,) in zip(pairs, rates_df.collect(), strict=True):
        similarity = generalised_jaccard(*pair, weighting)
        assert abs(rate - similarity) <= 4 * math.sqrt(
            similarity * (1 - similarity) / num_samples
        )


def test_invalid_bytes_are_treated_as_replacement_characters(spark):
    # The input is synthetic and deliberately invalid UTF-8.
    texts_df = spark.sql("SELECT string(X'61FF62') AS broken, 'a\ufffdb' AS mended")
    assert texts_df.select(fingerprint("broken") == fingerprint("mended")).first()[0]


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = generate_text(random.Random(2), 100_000)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, long_text, long_text + " tail" * 50_000, "ONE"])
    )
    docs = documents(spark, [*rows, *rows, (None, "one")], clashing=["fingerprint"])
    input_dfs = (docs, docs.coalesce(1))
    partitioned_rows, coalesced_rows = (
        set(map(tuple, df.select("doc_id", fingerprint("text")).collect()))
        for df in input_dfs
    )
    assert partitioned_rows == coalesced_rows and len(coalesced_rows) == len(rows) + 1
    fingerprints = dict(coalesced_rows)
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] == bytes(256)
    assert (
        fingerprints[3]
        == fingerprints[None]
        == fingerprints[len(rows) - 1]
        != fingerprints[0]
    )
    assert fingerprints[len(rows) - 3] != fingerprints[len(rows) - 2]
    assert documents(spark, []).select(fingerprint("text")).collect() == []
