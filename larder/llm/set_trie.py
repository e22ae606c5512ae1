"""A path-compressed trie of ordered sets for Jaccard similarity threshold search."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class OrderedSet(NamedTuple):
    """A set of `size` elements. `tokens` holds the elements that may also occur in other sets, in ascending order."""

    size: int
    tokens: np.ndarray


@dataclass
class _Node:
    members: np.ndarray
    """Indices of all sets in this subtree."""
    path: np.ndarray
    """Tokens on the edge from the parent to this node."""
    least_size: int
    best_reserve: int
    """Maximum of `gain * tokens below this node - cost * size` over all members; a pruning bound in `SetTrie.search`."""
    children: list[_Node] = field(default_factory=list)


class SetTrie:
    """A trie in which sets with a common prefix share a path, so a search counts the prefix overlap only once."""

    def __init__(self, sets: Sequence[OrderedSet], threshold: Fraction):
        # overlap / (a + b - overlap) >= p / q if and only if (p + q) * overlap >= p * (a + b).
        self._gain = threshold.numerator + threshold.denominator
        self._cost = threshold.numerator
        self._roots: list[_Node] = []

        order = sorted(
            range(len(sets)), key=lambda i: sets[i].tokens.astype(">i8").tobytes()
        )
        set_indices = np.array(order)
        tokens = [sets[i].tokens for i in order]
        sizes = [sets[i].size for i in order]
        bounds = [
            self._gain * len(set_tokens) - self._cost * size
            for set_tokens, size in zip(tokens, sizes)
        ]
        prefix_lengths = [
            _common_prefix_length(left, right) for left, right in pairwise(tokens)
        ]

        stack = [(self._roots, 0, len(sets), 0)] if sets else []
        while stack:
            siblings, low, high, start = stack.pop()
            depth = min(prefix_lengths[low : high - 1], default=len(tokens[low]))
            node_bound = max(bounds[low:high]) - self._gain * depth
            siblings.append(
                _Node(
                    set_indices[low:high],
                    tokens[low][start:depth],
                    min(sizes[low:high]),
                    node_bound,
                )
            )
            if high - low > 1:
                split_points = [
                    low,
                    *(
                        i + 1
                        for i in range(low, high - 1)
                        if prefix_lengths[i] == depth
                    ),
                    high,
                ]
                stack += [
                    (siblings[-1].children, *child_range, depth)
                    for child_range in pairwise(split_points)
                ]

    def search(
        self,
        probe: OrderedSet,
        should_skip: Callable[[np.ndarray], bool] | None = None,
        openers: Container[int] | None = None,
    ) -> Iterator[int]:
        """Yield the indices of the stored sets whose Jaccard similarity to `probe` meets the threshold.

        A subtree is pruned when the remaining tokens of the probe, or of the subtree's sets, cannot reach the
        required overlap. It is also pruned when `should_skip` returns true for its members, or when the first
        token it shares with the probe is not in `openers`.
        """
        required_score = self._cost * probe.size
        stack = [(root, 0, probe.tokens) for root in self._roots]
        while stack:
            node, overlap, probe_suffix = stack.pop()
            if should_skip and should_skip(node.members):
                continue
            if len(node.path) and len(probe_suffix):
                positions = probe_suffix.searchsorted(node.path, "right")
                common_tokens = node.path[probe_suffix[positions - 1] == node.path]
                if (
                    openers is not None
                    and not overlap
                    and len(common_tokens)
                    and common_tokens[0] not in openers
                ):
                    continue
                overlap, probe_suffix = (
                    overlap + len(common_tokens),
                    probe_suffix[positions[-1] :],
                )
            probe_bound = self._gain * len(probe_suffix) - self._cost * node.least_size
            if (
                self._gain * overlap + min(probe_bound, node.best_reserve)
                < required_score
            ):
                continue
            if node.children:
                stack += [(child, overlap, probe_suffix) for child in node.children]
            else:
                yield int(node.members[0])


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
