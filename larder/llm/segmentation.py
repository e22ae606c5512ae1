"""Sample distinct SentencePiece segmentations of whole texts, and decode piece ids back to text.

Adding Gumbel noise to the log-probability of every segmentation and keeping the top k samples them without
replacement. An A* search finds the top k without enumerating the rest (Maddison, Tarlow and Minka, "A*
Sampling", 2014; Kool, van Hoof and Welling, "Stochastic Beams and Where to Find Them", 2019). Its priority
queue holds sets of paths, each keyed by its maximum perturbed score. The best path of the top set is an
ordinary random sample from that set. The remaining paths are partitioned by where they diverge from that
path, and each subset gets a Gumbel score truncated at the sampled path's score.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from larder.llm.arrays import RaggedArray, lengths_to_offsets
from larder.llm.piece_lattice import END_NODE, Lattice, vocabulary_for
from larder.llm.tasks import to_valid_utf8, map_column, map_partitions, read_file

_BATCH_BYTES = 2 * 1024 * 1024
_SAMPLES_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trips boolean"


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample up to `samples` distinct segmentations of each whole text, one per row, without a shuffle.

    Output columns: the key; `sample`, the 0-based draw order; the piece `ids`; `log_prob` over all segmentations
    of the text (a smaller `alpha` flattens the distribution); `log_inclusion`, the log inclusion probability,
    so `exp(log_prob - log_inclusion)` is an unbiased importance weight; and `round_trips`, whether the ids
    decode to exactly the input text. This is false when the model's normalisation is lossy.

    Samples depend only on the text, the key and `seed`, so duplicate rows and task retries give identical
    results. Null is treated as a regular key. A text with fewer segmentations returns all of them, each with
    inclusion probability 1; a null or empty text has one segmentation with no ids. Empty input gives empty
    output. Other columns are ignored.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("At least one sample is needed, and alpha cannot be negative.")
    input_df = docs.select(
        col(key_column).alias("key"),
        xxhash64(lit(seed), col(key_column).cast("string")).alias("seed"),
        to_valid_utf8(text_column).alias("text"),
    )
    sampler = partial(
        _sample_batch,
        model=read_file(docs.sparkSession, model_path),
        samples=samples,
        alpha=alpha,
    )
    sampled_df = map_partitions(
        input_df,
        partial(map, sampler),
        f"key {input_df.dtypes[0][1]}, {_SAMPLES_SCHEMA}",
        _BATCH_BYTES,
    )
    return sampled_df.withColumnRenamed("key", key_column)


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode arrays of piece ids to text. Null arrays stay null; null or out-of-range ids map to the unknown piece."""
    model = read_file(SparkSession.active(), model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        vocabulary = vocabulary_for(model)
        values = id_lists.flatten().fill_null(-1).to_numpy()
        values = np.where(
            (values >= 0) & (values < len(vocabulary.log_probs)),
            values,
            vocabulary.unknown_id,
        )
        texts = vocabulary.decode(
            RaggedArray(
                values,
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            )
        )
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    return map_column(ids, decode, "string")


class _Branch(NamedTuple):
    """The set of paths that share the first `depth` edges of `path` and whose next edge is not in `tried`."""

    negated_score: float
    serial: tuple[int, int]
    path: np.ndarray
    depth: int
    tried: tuple[int, ...]


class _AStarSearch:
    """A* search over the segmentations of one text.

    After the lattice span in which a branch diverges from its parent, its best path is an independent random
    walk. `walks` holds one walk per sample, precomputed for the whole batch.
    """

    def __init__(
        self,
        lattice: Lattice,
        span_range: range,
        walks: Sequence[RaggedArray],
        seed: int,
    ):
        self._lattice = lattice
        self._stretches = span_range
        self._walks = walks
        self._random = np.random.default_rng(seed)
        self._agenda: list[_Branch] = []

    @property
    def threshold(self) -> float:
        """The highest perturbed score among the paths not yet sampled."""
        return -self._agenda[0].negated_score if self._agenda else -math.inf

    def paths(self) -> Iterator[tuple[np.ndarray, float]]:
        """Yield the top paths and their log-probabilities, in descending order of perturbed score."""
        branch = _Branch(-self._random.gumbel(), (0, 0), self._walk(0, 0), 0, ())
        yield branch.path, self._split(branch, branch.path, 0)
        for sample_idx in range(1, len(self._walks)):
            if self._agenda:
                branch = heapq.heappop(self._agenda)
                path = self._best_path(branch, sample_idx)
                yield path, self._split(branch, path, sample_idx)

    def _walk(self, sample_idx: int, completed_spans: int) -> np.ndarray:
        walks = self._walks[sample_idx]
        return walks.values[
            walks.offsets[self._stretches.start + completed_spans] : walks.offsets[
                self._stretches.stop
            ]
        ]

    def _best_path(self, branch: _Branch, sample_idx: int) -> np.ndarray:
        lattice = self._lattice
        prefix = branch.path[: branch.depth]
        sampled_edges = []
        candidates = self._untried(branch.tried)
        while candidates:
            sampled_edges.append(
                max(
                    candidates,
                    key=lambda edge: lattice.log_prob[edge] + self._random.gumbel(),
                )
            )
            candidates = lattice.edges_from(lattice.target[sampled_edges[-1]])
        completed_spans = np.count_nonzero(lattice.target[prefix] == END_NODE) + 1
        return np.concatenate(
            [prefix, sampled_edges, self._walk(sample_idx, completed_spans)]
        )

    def _split(self, branch: _Branch, path: np.ndarray, sample_idx: int) -> float:
        """Enqueue the sub-branches of `branch` that exclude `path`, and return the path's log-probability."""
        edge_log_probs = self._lattice.log_prob[path]
        alt_log_probs = np.log(-np.expm1(edge_log_probs[branch.depth :]))
        if branch.tried:
            untried_edges = self._untried((*branch.tried, path[branch.depth]))
            alt_log_probs[0] = np.logaddexp.reduce(
                self._lattice.log_prob[untried_edges]
            )
        scores = (edge_log_probs.cumsum() - edge_log_probs)[
            branch.depth :
        ] + alt_log_probs
        scores -= np.log(self._random.standard_exponential(len(scores)))
        # Enqueue only as many branches as can still be popped, plus the one that sets the threshold.
        for _ in range(min(len(self._walks) - sample_idx, len(scores))):
            best_idx = int(scores.argmax())
            if scores[best_idx] > -math.inf:
                depth = branch.depth + best_idx
                tried_edges = (*(branch.tried if best_idx == 0 else ()), path[depth])
                neg_truncated_score = np.logaddexp(
                    branch.negated_score, -scores[best_idx]
                )
                heapq.heappush(
                    self._agenda,
                    _Branch(
                        neg_truncated_score,
                        (sample_idx, depth),
                        path,
                        depth,
                        tried_edges,
                    ),
                )
                scores[best_idx] = -math.inf
        return edge_log_probs.sum()

    def _untried(self, tried_edges: tuple[int, ...]) -> list[int]:
        return [
            edge
            for edge in self._lattice.edges_beside(tried_edges[0])
            if edge not in tried_edges
        ]


@np.errstate(divide="ignore", over="ignore")
def _sample_batch(
    batch: pa.RecordBatch, model: bytes, samples: int, alpha: float
) -> pa.RecordBatch:
    vocabulary = vocabulary_for(model)
    lattice = Lattice(vocabulary, batch["text"], alpha)
    seeds = batch["seed"].to_numpy().view(np.uint64)
    walks = [
        lattice.draw_paths(seeds + np.uint64(sample_idx))
        for sample_idx in range(samples)
    ]

    records = []
    for row_idx, seed in enumerate(seeds.tolist()):
        search = _AStarSearch(
            lattice,
            range(*lattice.stretches.offsets[row_idx : row_idx + 2]),
            walks,
            seed,
        )
        results = list(search.paths())
        records += [
            (row_idx, sample_idx, *result, search.threshold)
            for sample_idx, result in enumerate(results)
        ]
    row_indices, sample_indices, paths, log_probs, thresholds = zip(*records)

    ids = RaggedArray(
        lattice.piece_id[np.concatenate(paths)],
        lengths_to_offsets([len(path) for path in paths]),
    )
    # Probability that a Gumbel score exceeds the threshold. Far below it, this equals exp(margin) to full precision.
    margins = np.subtract(log_probs, thresholds)
    log_inclusions = np.where(
        margins < -40, margins, np.log(-np.expm1(-np.exp(margins)))
    )
    source_rows = batch.take(np.array(row_indices))
    return pa.record_batch(
        {
            "key": source_rows["key"],
            "sample": pa.array(sample_indices, pa.int32()),
            "ids": ids.to_lists(),
            "log_prob": np.array(log_probs),
            "log_inclusion": log_inclusions,
            "round_trips": pc.equal(
                pa.array(vocabulary.decode(ids), pa.string()),
                source_rows["text"].fill_null(""),
            ),
        }
    )
