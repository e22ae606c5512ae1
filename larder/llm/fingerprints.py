"""Weighted MinHash fingerprints of bags of words, using consistent weighted sampling.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). The probability
that two fingerprints match in a given sample equals the generalised Jaccard similarity of the two bags: the
sum of the per-word minimum weights divided by the sum of the per-word maximum weights.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    lit,
    octet_length,
    sequence,
    substring,
    when,
)

from larder.llm.arrays import RaggedArray, mix64
from larder.llm.tasks import to_valid_utf8, map_column
from larder.llm.words import WordBatch

_SAMPLE_BYTES = 4

Weighting = Callable[[np.ndarray], np.ndarray]


def term_frequency(counts: np.ndarray) -> np.ndarray:
    return counts


def damped_frequency(counts: np.ndarray) -> np.ndarray:
    """Apply sublinear term frequency scaling to down-weight very frequent words."""
    return 1 + np.log(counts)


def fingerprint(
    text: Column | str,
    samples: int = 64,
    weighting: Weighting = term_frequency,
    seed: int = 0,
) -> Column:
    """Compute a binary fingerprint, four bytes per sample, over all words of the lowercased text.

    `weighting` maps a word's count in the text to a positive weight. The fingerprint depends only on the
    text, regardless of its length, so duplicate rows get identical fingerprints and other columns are ignored.
    Null, empty and blank texts get the all-zero fingerprint. No shuffle is required.
    """
    if samples < 1:
        raise ValueError("A fingerprint needs at least one sample.")
    return map_column(
        to_valid_utf8(text),
        partial(_compute_signatures, samples=samples, weighting=weighting, seed=seed),
        "binary",
    )


def estimate_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, an unbiased estimate of the similarity."""
    starts = sequence(lit(1), octet_length(first), lit(_SAMPLE_BYTES))
    matches = F.filter(
        starts,
        lambda pos: substring(first, pos, _SAMPLE_BYTES)
        == substring(second, pos, _SAMPLE_BYTES),
    )
    return when(second.isNotNull(), array_size(matches) / array_size(starts))


def _compute_signatures(
    texts: pa.Array, samples: int, weighting: Weighting, seed: int
) -> pa.Array:
    words = WordBatch.of(pc.utf8_lower(texts))
    bags, counts = words.codes.tally()
    # A draw depends only on the word and its weight, so compute it once per distinct (count, word) pair.
    weighted_words = pa.array(counts << 32 | bags.values).dictionary_encode()
    distinct_pairs = weighted_words.dictionary.to_numpy()
    pair_indices = weighted_words.indices.to_numpy().astype(np.intp)
    terms = words.vocabulary[distinct_pairs & 0xFFFFFFFF]
    log_weights = np.log(weighting(distinct_pairs >> 32)).astype(np.float32)

    signatures = np.empty((len(texts), samples), "<u4")
    for sample, salt in enumerate(
        mix64(
            mix64(np.array([seed]).astype(np.uint64))
            + np.arange(samples, dtype=np.uint64)
        )
    ):
        draws = _sample_weighted_terms(terms ^ salt, log_weights)
        signatures[:, sample] = (
            RaggedArray(draws.take(pair_indices), bags.offsets).reduce(np.minimum, 0)
            & 0xFFFFFFFF
        )
    return RaggedArray(
        signatures.ravel(), np.arange(len(texts) + 1) * samples
    ).to_binary()


def _sample_weighted_terms(terms: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Return one draw per term: its rank in the high 32 bits, and a hash of the term and its level in the low 32."""
    first_bits = mix64(terms)
    second_bits = mix64(first_bits)
    # The negative log of the product of two uniform variates follows a Gamma(2, 1) distribution.
    step = -np.log(_bits_to_uniform(first_bits, 0) * _bits_to_uniform(first_bits, 21))
    scale = -np.log(
        _bits_to_uniform(second_bits, 0) * _bits_to_uniform(second_bits, 21)
    )
    shift = _bits_to_uniform(first_bits, 42)
    level = np.floor(log_weights / step + shift)
    rank = scale * np.exp(step * (shift - level - 1))
    # Positive floats sort in the same order as their bit patterns.
    sample_hash = (second_bits >> 32) + level.astype(np.int64).view(np.uint64)
    return rank.view(np.uint32).astype(np.uint64) << 32 | sample_hash & 0xFFFFFFFF


def _bits_to_uniform(bits: np.ndarray, offset: int) -> np.ndarray:
    """Map the 21 bits starting at `offset` to a float in the open interval (0, 1)."""
    bit_field = (bits >> offset).astype(np.int32) & (1 << 21) - 1
    return (bit_field.astype(np.float32) + 0.5) * 2.0**-21
