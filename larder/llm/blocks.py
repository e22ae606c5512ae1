"""Partition a corpus into blocks of a few megabytes and aggregate values by hash across all blocks.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would move several times the
size of the text. Instead, each block pre-aggregates by hash and sends one row of packed arrays to each hash
bucket. The bucket returns an update only where the global aggregate differs from the block's partial one.
A hash that occurs in every document is therefore shuffled once per block, not once per document.

There are about as many buckets as blocks. With a fixed block size, the rows of a very large corpus would hold
only one hash each. Above roughly 350 GB, blocks therefore grow with the square root of the corpus size,
reaching 70 MB at 100 TB.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from larder.llm.arrays import RaggedArray, concat_ranges, run_offsets
from larder.llm.crowds import with_salt
from larder.llm.tasks import BATCH_BYTES, map_groups, estimate_row_bytes
from larder.operators.joins import union_all

_BLOCKS_PER_BUCKET = 2
_REPORT_OVERHEAD_BYTES = 48


def block_bytes_for(corpus_bytes: int) -> int:
    """Return a block size at which the total overhead of one row per block does not exceed the size of a block."""
    return max(BATCH_BYTES, math.isqrt(corpus_bytes * _REPORT_OVERHEAD_BYTES))


@dataclass(frozen=True)
class TextBlocks:
    """Documents with columns `id` and `text`, partitioned into `count` blocks.

    Every pass over the blocks must see the same rows, so the documents should come from a materialized table.
    Passes within one query reuse a single shuffle of the texts.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int | None = None) -> TextBlocks:
        """Assign blocks by salted hash to avoid skew from duplicate ids, texts or rows. Triggers Spark jobs."""
        corpus_bytes = docs.agg(F.sum(estimate_row_bytes("text"))).first()[0] or 1
        block_bytes = block_bytes or block_bytes_for(corpus_bytes)
        block_cnt = math.ceil(corpus_bytes / block_bytes)
        salted_df = with_salt(
            docs, [col("id"), col("text")], estimate_row_bytes("text"), block_bytes
        )
        block_id = pmod(xxhash64("id", "text", "salt"), lit(block_cnt))
        return cls(salted_df.withColumn("block", block_id).drop("salt"), block_cnt)

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *update_dfs: DataFrame
    ) -> DataFrame:
        """Apply `func(block)` to each block, or `func(block, updates)` if `HashAggregator` updates are given."""
        if not update_dfs:
            return map_groups(self.rows, ["block"], func, schema)
        cogrouped = self.rows.groupBy("block").cogroup(
            union_all(update_dfs).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, updates: func(block, updates), schema
        )

    def counting(self, name: str) -> HashAggregator:
        """Create an aggregator that sums counts. It shuffles 32-bit hashes, so about 1 count in 3,000 is too high."""
        return HashAggregator(
            name,
            math.ceil(self.count / _BLOCKS_PER_BUCKET),
            np.add,
            np.uint32,
            np.float32,
        )

    def minimising(self, name: str) -> HashAggregator:
        """Create an aggregator that takes the minimum of 64-bit values. It shuffles full 64-bit hashes."""
        return HashAggregator(
            name,
            math.ceil(self.count / _BLOCKS_PER_BUCKET),
            np.minimum,
            np.uint64,
            np.int64,
        )


@dataclass(frozen=True)
class HashAggregator:
    """Aggregates values by hash across all blocks."""

    name: str
    bucket_cnt: int
    combine: np.ufunc
    key_type: type
    value_type: type

    def take(
        self,
        blocks: TextBlocks,
        extract_entries: Callable[..., tuple[np.ndarray, np.ndarray]],
        *update_dfs: DataFrame,
    ) -> DataFrame:
        """Aggregate across blocks and return the updates for each block.

        `extract_entries` returns a block's hashes and values, and may use `update_dfs` from earlier aggregations.
        """
        partials_df = blocks.apply(
            lambda block, *updates: self._report(
                block["block"][0], *extract_entries(block, *updates)
            ),
            "bucket long, block long, start long, keys binary, totals binary",
            *update_dfs,
        )
        return map_groups(
            partials_df,
            ["bucket"],
            self._answer,
            "block long, census string, places binary, totals binary",
        )

    def totals(
        self, hashes: np.ndarray, values: np.ndarray, updates: pa.Table
    ) -> np.ndarray:
        """Return the global aggregate for each entry that a block emitted in an earlier pass."""
        _, totals, sort_order, group_offsets = self._combined(
            self._keys(hashes), values
        )
        matching_updates = updates.filter(pc.equal(updates["census"], self.name))
        totals[_unpack_binary(matching_updates["places"], np.uint32).values] = (
            _unpack_binary(matching_updates["totals"], self.value_type).values
        )
        return _scatter_totals(totals, sort_order, group_offsets)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return grouping keys that sort by bucket. The bucket id extends a 32-bit hash at no extra shuffle cost."""
        return (
            hashes
            if self.key_type is np.uint64
            else self._buckets(hashes) << 32 | hashes & 0xFFFFFFFF
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(self.bucket_cnt) >> 32

    def _combined(self, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Aggregate by key, returning the distinct keys, their totals, the sort order and the group offsets in it."""
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        group_offsets = run_offsets(keys)
        return (
            keys[group_offsets[:-1]],
            self.combine.reduceat(
                values.astype(self.value_type)[sort_order], group_offsets[:-1]
            ),
            sort_order,
            group_offsets,
        )

    def _report(
        self, block_id: pa.Scalar, hashes: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        keys, totals, _, _ = self._combined(self._keys(hashes), values)
        buckets = self._buckets(keys) if self.key_type is np.uint64 else keys >> 32
        offsets = run_offsets(buckets)
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]].astype(np.int64),
                "block": pa.repeat(block_id, len(offsets) - 1),
                "start": offsets[:-1],
                "keys": RaggedArray(keys.astype(self.key_type), offsets).to_binary(),
                "totals": RaggedArray(totals, offsets).to_binary(),
            }
        )

    def _answer(self, partials: pa.Table) -> pa.Table:
        keys = _unpack_binary(partials["keys"], self.key_type)
        partial_totals = _unpack_binary(partials["totals"], self.value_type).values
        global_totals = _scatter_totals(
            *self._combined(keys.values, partial_totals)[1:]
        )
        is_changed = global_totals != partial_totals
        positions = concat_ranges(partials["start"].to_numpy(), keys.lengths).astype(
            np.uint32
        )
        positions = RaggedArray(positions, keys.offsets).where(is_changed)
        updates = {
            "block": partials["block"],
            "census": pa.repeat(self.name, len(partials)),
            "places": positions.to_binary(),
            "totals": RaggedArray(
                global_totals[is_changed], positions.offsets
            ).to_binary(),
        }
        return pa.table(updates).filter(positions.lengths > 0)


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> RaggedArray:
    raw = RaggedArray.of_bytes(column)
    return RaggedArray(raw.values.view(dtype), raw.offsets // np.dtype(dtype).itemsize)


def _scatter_totals(
    totals: np.ndarray, sort_order: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    """Map per-key totals back to the entries in their original order."""
    result = np.empty(len(sort_order), totals.dtype)
    result[sort_order] = np.repeat(totals, np.diff(group_offsets))
    return result
