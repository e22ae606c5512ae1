"""Spherical-cap filters built from random product codes.

Each filter is a direction, and a vector passes it if their cosine similarity is at least the cap height. Similar
vectors tend to pass the same filters. The directions form product codes (Becker, Ducas, Gama and Laarhoven, "New
Directions in Nearest Neighbor Searching with Applications to Lattice Sieving", 2016): the space is split into
orthogonal blocks, and a direction is the sum of one random codeword per block. A vector's filters can therefore be
enumerated from its dot products with a few codewords, without scanning every direction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np

from larder.llm.arrays import RaggedArray, lengths_to_offsets

_MAX_WORDS_PER_BLOCK = 64
_WIDEST_CAP_SHARE = 1 / 32
_MIN_DIMENSIONS = 16
_TRIAL_PAIRS = 10_000
_TRIAL_MISS_RATE = 0.001
_TRIAL_DIMENSIONS = 64
# Dot products of coordinates quantized to this grid are exact, so a vector gets the same filters on every machine.
_GRID = 2.0**20


@dataclass(frozen=True)
class CapFilters:
    words: np.ndarray
    """Codeword coordinates, indexed by code, block and codeword."""
    height: float

    @classmethod
    def design(
        cls,
        dimensions: int,
        cap_fraction: float,
        threshold: float,
        miss_rate: float,
        seed: int,
    ) -> CapFilters:
        """Build filters that each cover about `cap_fraction` of the unit sphere.

        Uses enough independent codes that a pair with cosine similarity `threshold` shares no filter with
        probability `miss_rate`. Codes are randomly rotated, so an estimate from random pairs holds for any data.
        """
        rng = np.random.default_rng(seed)
        padded_dimensions = max(dimensions, _MIN_DIMENSIONS)
        angles = np.linspace(0, math.pi, 20001)
        angle_cdf = np.cumsum(np.sin(angles) ** (padded_dimensions - 2))
        angle_cdf /= angle_cdf[-1]
        # A cap must be wide enough to contain both vectors of a matching pair, with some margin.
        min_radius = min(1.5 * math.acos(threshold), math.pi / 2)
        radius = max(
            angles[np.searchsorted(angle_cdf, min(cap_fraction, _WIDEST_CAP_SHARE))],
            min_radius,
        )
        # Size each code so that a vector passes about one of its filters.
        direction_cnt = 1 / np.interp(radius, angles, angle_cdf)
        block_cnt = max(2, math.ceil(math.log(direction_cnt, _MAX_WORDS_PER_BLOCK)))
        codeword_cnt = math.ceil(direction_cnt ** (1 / block_cnt))

        codes = (
            _generate_product_code(padded_dimensions, block_cnt, codeword_cnt, rng)
            for _ in count()
        )
        trial_codes = list(
            _select_codes_for_recall(
                codes,
                math.cos(radius),
                _sample_pairs_at_cosine(threshold, dimensions, rng),
            )
        )
        # The miss rate decays geometrically with the number of codes.
        code_cnt = math.ceil(len(trial_codes) * math.log(miss_rate, _TRIAL_MISS_RATE))
        selected_codes = [
            *trial_codes,
            *islice(codes, max(code_cnt - len(trial_codes), 0)),
        ][:code_cnt]
        return cls(
            np.array([code[..., :dimensions] for code in selected_codes]),
            math.cos(radius),
        )

    def passed_by(self, unit_vectors: np.ndarray) -> RaggedArray:
        """Return the ids of all filters that each unit vector passes, in ascending order.

        Codewords are selected block by block. A candidate is pruned unless the best codewords of the remaining
        blocks would bring its score up to the cap height, so every remaining candidate yields a filter.
        """
        code_cnt, block_cnt, codeword_cnt, dimensions = self.words.shape
        codewords = self.words.reshape(-1, dimensions)[:, : unit_vectors.shape[1]]
        scores = (_quantize(unit_vectors) @ codewords.T).reshape(
            -1, block_cnt, codeword_cnt
        )
        max_scores = scores.max(axis=2)
        candidates = np.flatnonzero(max_scores.sum(axis=1) >= self.height)
        filter_ids = candidates % code_cnt
        upper_bounds = max_scores.sum(axis=1)[candidates]
        for block in range(block_cnt):
            next_bounds = (upper_bounds - max_scores[candidates, block])[
                :, None
            ] + scores[candidates, block]
            selected, codeword_ids = np.nonzero(next_bounds >= self.height)
            candidates = candidates[selected]
            filter_ids = filter_ids[selected] * codeword_cnt + codeword_ids
            upper_bounds = next_bounds[selected, codeword_ids]
        return RaggedArray(
            filter_ids,
            lengths_to_offsets(
                np.bincount(candidates // code_cnt, minlength=len(unit_vectors))
            ),
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, rescaling first to avoid overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values * _GRID) / _GRID


def _generate_product_code(
    dimensions: int, block_cnt: int, codeword_cnt: int, rng: np.random.Generator
) -> np.ndarray:
    """Generate random codewords in orthogonal blocks, scaled so that summing one per block gives a unit vector."""
    block_dimensions = min(dimensions // block_cnt, codeword_cnt)
    basis = np.linalg.qr(
        rng.standard_normal((dimensions, block_cnt * block_dimensions))
    )[0].T
    blocks = []
    for block_basis in np.split(basis, block_cnt):
        frame = np.linalg.qr(rng.standard_normal((codeword_cnt, block_dimensions)))[
            0
        ] * rng.choice([-1, 1], (codeword_cnt, 1))
        blocks.append(normalize_rows(frame) @ block_basis)
    return _quantize(np.array(blocks) / math.sqrt(block_cnt))


def _select_codes_for_recall(
    codes: Iterator[np.ndarray], height: float, pairs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield codes until the fraction of pairs with no shared filter is at most `_TRIAL_MISS_RATE`."""
    while pairs.shape[1] > _TRIAL_MISS_RATE * _TRIAL_PAIRS:
        code = next(codes)
        filters_by_side = map(CapFilters(code[None], height).passed_by, pairs)
        matched_indices = (
            np.intersect1d(
                *(
                    filter_ids.values * _TRIAL_PAIRS + filter_ids.owners()
                    for filter_ids in filters_by_side
                )
            )
            % _TRIAL_PAIRS
        )
        pairs = np.delete(pairs, matched_indices, axis=1)
        yield code


def _sample_pairs_at_cosine(
    cosine: float, dimensions: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample unit vector pairs with the given cosine similarity.

    In high dimensions, the first `_TRIAL_DIMENSIONS` are representative of the full space.
    """
    shape = _TRIAL_PAIRS, min(max(dimensions, 2), _TRIAL_DIMENSIONS)
    anchors, noise = (normalize_rows(rng.standard_normal(shape)) for _ in range(2))
    orthogonal = normalize_rows(
        noise - (anchors * noise).sum(axis=1, keepdims=True) * anchors
    )
    return np.array([anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal])
