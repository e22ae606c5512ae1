"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences include every value modulo the period. For
any two identical passages, there is an offset smaller than the period at which both are on a cover position.
Hashing short anchors at those positions is therefore enough: identical windows always share an anchor at the
same offset.

The corpus is shuffled once, into blocks, and each block is processed in three passes:

1. Count anchors across the corpus.
2. Expand repeated anchors to their surrounding windows, and find the minimum document id for each window.
3. Remove words covered by a window that first occurs in an earlier document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from larder.llm.blocks import HashAggregator, TextBlocks
from larder.llm.tasks import select_id_and_text
from larder.llm.words import WordBatch

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# Shorter anchors repeat by chance, which adds work but never changes the result.
_MIN_ANCHOR_WORDS = 7
_MAX_ID = np.iinfo(np.int64).max
_REMOVAL_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, length: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every word in a span of `window` words that also occurs in a document with a smaller id.

    Returns one row per input row: the id, the remaining text, the `carry` passthrough columns, `n_words` before
    removal, `n_removed`, and `removed`, the removed spans as word positions. Words are matched exactly, ignoring
    the whitespace between them, and are removed with their trailing whitespace. Windows are matched against the
    original input by 64-bit hash, so with 10^13 windows about one in two million is a false positive.

    Null, empty and short texts are returned unchanged, and long texts are processed whole. Duplicates within a
    document, or across rows with the same id, are kept. A null id is treated as the largest id. Empty input gives
    empty output. Other columns are dropped, as are `carry` columns whose names collide with an output column.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    reserved_names = {
        id_column.lower(),
        text_column.lower(),
        "n_words",
        "n_removed",
        "removed",
    }
    passthrough = {
        f"carried_{i}": name
        for i, name in enumerate(carry)
        if name.lower() not in reserved_names
    }
    input_df = select_id_and_text(
        docs,
        id_column,
        text_column,
        *(col(name).alias(alias) for alias, name in passthrough.items()),
    )
    blocks = TextBlocks.of(input_df, block_bytes)
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if window - period + 1 >= min(window, _MIN_ANCHOR_WORDS)
    )
    finder = _RepeatedPassageFinder(
        window, period, blocks.counting("anchors"), blocks.minimising("windows")
    )

    anchor_counts = finder.anchor_census.take(blocks, finder.anchor_entries)
    min_doc_ids = finder.window_census.take(
        blocks, finder.window_entries, anchor_counts
    )
    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in input_df.dtypes), _REMOVAL_SCHEMA]
    )
    deduplicated_df = blocks.apply(finder.cut, schema, anchor_counts, min_doc_ids)
    return deduplicated_df.toDF(
        id_column, text_column, *passthrough.values(), "n_words", "n_removed", "removed"
    )


@dataclass(frozen=True)
class _RepeatedPassageFinder:
    """Implements the three deduplication passes over a block."""

    window: int
    period: int
    anchor_census: HashAggregator
    window_census: HashAggregator

    def anchor_entries(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return self._anchors(WordBatch.of(block["text"]))[1:]

    def window_entries(
        self, block: pa.Table, aggregates: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._windows(block, WordBatch.of(block["text"]), aggregates)[1:]

    def cut(self, block: pa.Table, aggregates: pa.Table) -> pa.Table:
        words = WordBatch.of(block["text"])
        starts, hashes, doc_ids = self._windows(block, words, aggregates)
        duplicate_starts = starts[
            self.window_census.totals(hashes, doc_ids, aggregates) < doc_ids
        ]
        is_removed = _build_coverage_mask(
            duplicate_starts, duplicate_starts + self.window, len(words.codes.values)
        )
        texts, removal_columns = _remove_words(words, is_removed)
        columns = dict(zip(block.column_names, block.columns))
        columns["text"] = pc.if_else(block["text"].is_valid(), texts, None)
        return pa.table(columns | removal_columns).drop_columns("block")

    def _anchors(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, hash and a count of one for each anchor."""
        length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = np.flatnonzero(
            in_cover[words.codes.places() % self.period] & (words.remaining() >= length)
        )
        return starts, words.ngram_hashes(starts, length), np.ones(len(starts), np.int8)

    def _windows(
        self, block: pa.Table, words: WordBatch, aggregates: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start positions, hashes and document ids of all windows that contain a repeated anchor."""
        anchor_starts, *entries = self._anchors(words)
        repeated_starts = anchor_starts[
            self.anchor_census.totals(*entries, aggregates) > 1
        ]
        is_candidate = _build_coverage_mask(
            np.maximum(repeated_starts - self.period + 1, 0),
            repeated_starts + 1,
            len(words.codes.values),
        )
        starts = np.flatnonzero(is_candidate & (words.remaining() >= self.window))
        doc_ids = block["id"].fill_null(_MAX_ID).to_numpy()
        return (
            starts,
            words.ngram_hashes(starts, self.window),
            doc_ids[words.codes.owners()[starts]],
        )


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that marks positions in at least one `[start, end)` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_words(
    words: WordBatch, is_removed: np.ndarray
) -> tuple[pa.Array, dict[str, object]]:
    """Return the texts without the flagged words, and the columns that describe the removed spans."""
    word_offsets = words.codes.offsets
    text = words.text_bytes
    continues_span = np.zeros(len(is_removed) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[word_offsets] = False
    starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    row_indices = np.searchsorted(word_offsets, starts, "right") - 1
    span_offsets = np.searchsorted(starts, word_offsets)

    byte_starts = words.byte_starts[starts]
    byte_ends = np.minimum(
        np.append(words.byte_starts, len(text.values))[ends],
        text.offsets[row_indices + 1],
    )
    remaining_text = RaggedArray(
        np.delete(text.values, concat_ranges(byte_starts, byte_ends - byte_starts)),
        text.offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - word_offsets[row_indices], ends - starts], ["start", "length"]
    )
    return remaining_text.to_binary().view(pa.string()), {
        "n_words": words.codes.lengths,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "removed": pa.ListArray.from_arrays(
            pa.array(span_offsets, pa.int32()), removed_spans
        ),
    }
