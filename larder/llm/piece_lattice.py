"""Lattices of all SentencePiece segmentations of a batch of texts, with their probabilities.

Pieces never cross word boundaries, so a text's lattice is a chain of small independent sublattices.
Each distinct word's sublattices are built only once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from larder.llm.arrays import RaggedArray, mix64, lengths_to_offsets, run_offsets

END_NODE = 0
"""The terminal node shared by all sublattices."""

# SentencePiece's whitespace marker, and its surface form and log-probability penalty for unknown pieces.
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0
# Byte length of a UTF-8 character, indexed by its leading byte.
_CHARACTER_BYTES = np.digitize(np.arange(256), [0xC0, 0xE0, 0xF0]).astype(np.int32) + 1


@lru_cache(maxsize=1)
def vocabulary_for(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Vocabulary:
    """A SentencePiece vocabulary stored as a byte-level trie.

    A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so their probabilities
    are derived from the ranks using Zipf's law.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._adds_space = processor.normalize("a") == f"{_SPACE_MARK}a"
        self.unknown_id = processor.unk_id()
        self._fallback_ids = np.full(256, self.unknown_id, np.int32)
        surfaces, normal_pieces = [], {}
        for piece_id in range(processor.piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._fallback_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    _UNKNOWN_SURFACE.encode() if piece_id == self.unknown_id else b""
                )
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
                if not processor.is_unused(piece_id):
                    normal_pieces[surfaces[-1]] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self.splits_at_spaces = not any(
            b" " in piece.lstrip(b" ") for piece in normal_pieces
        )

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in normal_pieces.values()]
        )
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_probs = np.full(len(surfaces), scores.min() - _UNKNOWN_PENALTY)
        self.log_probs[list(normal_pieces.values())] = scores

        prefixes = list(
            dict.fromkeys(
                piece[:length]
                for piece in normal_pieces
                for length in range(1, len(piece) + 1)
            )
        )
        states = {b"": 0} | {prefix: state for state, prefix in enumerate(prefixes, 1)}
        self._steps = pd.Index(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.array(
            [-1, *(normal_pieces.get(prefix, -1) for prefix in prefixes)], np.int32
        )

    def normalise(self, texts: pa.Array) -> RaggedArray:
        """Apply the model's normalization and return the bytes, with plain spaces. Nulls are treated as empty."""
        normalized = pa.array(
            [self._processor.normalize(text or "") for text in texts.to_pylist()],
            pa.large_string(),
        )
        return RaggedArray.of_bytes(pc.replace_substring(normalized, _SPACE_MARK, " "))

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each row of ids to text. Invalid UTF-8 bytes become replacement characters."""
        pieces = RaggedArray.of_bytes(self._surfaces.take(ids.values))
        texts = (
            RaggedArray(pieces.values, pieces.offsets[ids.offsets])
            .to_binary()
            .to_pylist()
        )
        return [
            text.removeprefix(b" " if self._adds_space else b"").decode(
                errors="replace"
            )
            for text in texts
        ]

    def matches(
        self, words: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield starts, ends and ids of all pieces in the words, shortest first. Starts are unique within each yield.

        Out-of-vocabulary characters use byte fallback if available, and otherwise map to the unknown piece.
        """
        data = words.values
        word_ends = np.repeat(words.offsets[1:].astype(np.int32), words.lengths)
        character_ends = np.arange(len(data), dtype=np.int32) + _CHARACTER_BYTES[data]
        is_unknown = np.ones(len(data), bool)
        starts = np.arange(len(data), dtype=np.int32)
        ends = starts
        states = np.zeros(len(data), np.int64)
        while len(starts):
            states = self._steps.get_indexer(states << 8 | data[ends]) + 1
            ends = ends + 1
            piece_ids = self._piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            match_starts = starts[matched]
            match_ends = ends[matched]
            is_unknown[match_starts[match_ends == character_ends[match_starts]]] = False
            yield match_starts, match_ends, piece_ids[matched]
            active = np.flatnonzero((states > 0) & (ends < word_ends))
            starts = starts[active]
            ends = ends[active]
            states = states[active]
            word_ends = word_ends[active]
        starts = np.flatnonzero(is_unknown)
        piece_ids = self._fallback_ids[data[starts]]
        yield starts, np.where(
            piece_ids == self.unknown_id, character_ends[starts], starts + 1
        ), piece_ids


class Lattice:
    """Segmentation lattices for a batch of texts.

    A segmentation's probability is proportional to the product of its piece probabilities, raised to `alpha`.
    The outgoing edges of node `n` are `range(first_edge[n], first_edge[n + 1])`. Each edge has a `piece_id`, a
    `target` node and a transition `log_prob`, marginalized over all paths that follow it.
    `stretches` lists the start nodes of each text's sublattices.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float):
        text_bytes = vocabulary.normalise(texts)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        if vocabulary.splits_at_spaces:
            is_boundary[1:-1] = (text_bytes.values[1:] == ord(" ")) & (
                text_bytes.values[:-1] != ord(" ")
            )
        is_boundary[text_bytes.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded_words = (
            RaggedArray(text_bytes.values, word_offsets).to_binary().dictionary_encode()
        )
        words = RaggedArray.of_bytes(encoded_words.dictionary)

        word_sublattices, levels = self._connect(words, list(vocabulary.matches(words)))
        self._weigh(alpha * vocabulary.log_probs[self.piece_id], levels)
        text_words = RaggedArray(
            encoded_words.indices.to_numpy(),
            np.searchsorted(word_offsets, text_bytes.offsets),
        )
        self.stretches = text_words.expand(word_sublattices)

    def edges_beside(self, edge: int) -> range:
        """Return all edges with the same source node as `edge`."""
        return self.edges_from(self.first_edge.searchsorted(edge, "right") - 1)

    def edges_from(self, node: int) -> range:
        return range(self.first_edge[node], self.first_edge[node + 1])

    def draw_paths(self, seeds: np.ndarray) -> RaggedArray:
        """Sample one path through each sublattice of each text, deterministically from the text's seed."""
        rng_states = mix64(
            np.repeat(mix64(seeds), self.stretches.lengths)
            + self.stretches.places().view(np.uint64)
        )
        path_ids = np.arange(len(rng_states))
        nodes = self.stretches.values
        lengths = np.zeros(len(rng_states), np.int64)
        steps = []
        while len(path_ids):
            rng_states = mix64(rng_states)
            edges = self._choose(nodes, (rng_states >> 11).view(np.int64) * 2.0**-53)
            steps.append((path_ids, edges))
            lengths[path_ids] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != END_NODE)
            path_ids = path_ids[active]
            nodes = nodes[active]
            rng_states = rng_states[active]
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int64)
        for step, (path_ids, edges) in enumerate(steps):
            paths[offsets[path_ids] + step] = edges
        return RaggedArray(paths, offsets)

    def _choose(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample an outgoing edge for each node. Longer pieces are more likely, so they are scanned first."""
        edges = self.first_edge[nodes + 1] - 1
        uniforms -= self._shares[edges]
        active = np.flatnonzero(uniforms >= 0)
        while len(active):
            edges[active] -= 1
            uniforms[active] -= self._shares[edges[active]]
            active = active[uniforms[active] >= 0]
        return edges

    def _connect(
        self, words: RaggedArray, matches: list[tuple[np.ndarray, ...]]
    ) -> tuple[RaggedArray, np.ndarray]:
        """Build nodes and edges. Return each word's sublattices, and node ranges grouped by distance to `END_NODE`."""
        size = len(words.values)
        max_ends = np.zeros(size, np.int32)
        degrees = np.zeros(size, np.int32)
        for starts, ends, _ in matches:
            max_ends[starts] = np.maximum(max_ends[starts], ends)
            degrees[starts] += 1
        boundaries = np.append(
            0,
            np.flatnonzero(np.maximum.accumulate(max_ends) == np.arange(1, size + 1))
            + 1,
        )
        distances = np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(size)
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        nodes = np.zeros(size + 1, np.int32)
        nodes[order] = np.arange(1, size + 1)
        target_nodes = nodes.copy()
        target_nodes[boundaries] = END_NODE

        self.first_edge = lengths_to_offsets(np.append(0, degrees[order]))
        self.piece_id, self.target = np.empty((2, self.first_edge[-1]), np.int32)
        next_slots = self.first_edge[nodes]
        for starts, ends, piece_ids in matches:
            slots = next_slots[starts]
            self.piece_id[slots], self.target[slots], next_slots[starts] = (
                piece_ids,
                target_nodes[ends],
                slots + 1,
            )
        return (
            RaggedArray(
                nodes[boundaries[:-1]], np.searchsorted(boundaries, words.offsets)
            ),
            run_offsets(distances[order]) + 1,
        )

    def _weigh(self, scores: np.ndarray, levels: np.ndarray) -> None:
        """Run the backward algorithm from `END_NODE` and convert piece scores to edge probabilities."""
        log_beta = np.zeros(len(self.first_edge) - 1)
        for low, high in zip(levels[:-1], levels[1:]):
            edges = slice(self.first_edge[low], self.first_edge[high])
            scores[edges] += log_beta[self.target[edges]]
            log_beta[low:high] = np.logaddexp.reduceat(
                scores[edges], self.first_edge[low:high] - edges.start
            )
        scores -= np.repeat(log_beta, np.diff(self.first_edge))
        self.log_prob = scores
        self._shares = np.exp(scores)
        # The last edge scanned for each node absorbs any rounding error.
        self._shares[self.first_edge[1:-1]] = 1
