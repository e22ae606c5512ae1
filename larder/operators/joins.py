"""Join helpers for skewed keys and for joining large tables to small batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import takewhile
from os.path import commonprefix
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    xxhash64,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_LISTED_KEYS = 100
# Longer IN lists are pushed down to Parquet only as a min/max range.
_KEYS_PER_LIST = 10
_ROW_OVERHEAD_BYTES = 48


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    dfs = list(dfs)
    if len(dfs) <= 2:
        return reduce(lambda left, right: left.unionByName(right), dfs)
    # Each union analyzes its entire subplan, so a balanced tree is much cheaper than a chain.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df`, which may be skewed on any join key, to `lookup_df`.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. That does not hold when `lookup_df` is an
    aggregate on the same key, or the result is grouped by it. Adding one bit of the key's hash to the
    join keys gives the join its own partitioning, so skew handling always applies. Spark still
    broadcasts `lookup_df` if it is small at runtime.
    """
    df, lookup_df = (
        side.withColumn("_key_hash", xxhash64(*on).bitwiseAND(1))
        for side in (df, lookup_df)
    )
    return df.join(lookup_df, [*on, "_key_hash"], how).drop("_key_hash")


def anti_join(df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `other_df`, broadcasting its keys if they pass a size check."""
    return df.join(
        broadcast_if_small(other_df.select(*key_cols)), list(key_cols), "left_anti"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of a materialized DataFrame and add a broadcast hint if it is within the limit."""
    is_small = (
        df.selectExpr(_total_bytes(df.columns)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES
    return broadcast(df) if is_small else df


class KeySet:
    """The distinct values of a key column in a batch, used to filter large tables to that batch.

    Key statistics are computed once, on first use. `df` is re-read for every filtered table, so it
    should be materialized. When filtering many tables, pass a `keep` callback that materializes the
    distinct keys. Set `exact=False` if a downstream join drops non-matching rows anyway.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        keep: Callable[[DataFrame], DataFrame] | None = None,
        exact: bool = True,
    ):
        self.column = column
        self._rows = df
        self._max_broadcast_bytes = max_broadcast_bytes
        self._keep = keep
        self._exact = exact
        self._restriction: Callable[[DataFrame], DataFrame] | None = None
        self._measuring = Lock()

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows whose key is in the set.

        A small set is pushed down as IN lists, so only the matching pages of a sorted table are read.
        A larger set is pushed down as a range, with a few much older keys listed separately so they do not
        widen it. A broadcast semi-join follows if the set is within the size limit. Otherwise a shuffle join
        is used or, if `exact` is false, only the pushed-down filter is applied.
        """
        with self._measuring:
            self._restriction = self._restriction or self._measure()
        return self._restriction(df)

    def _measure(self) -> Callable[[DataFrame], DataFrame]:
        key = col(self.column)
        keys_df = self._rows.select(key).dropna().distinct()
        lowest_keys = (
            keys_df.orderBy(key)
            .limit(MAX_LISTED_KEYS + 1)
            .agg(sort_array(collect_list(key)))
        )
        stats_df = keys_df.agg(
            F.max(key).cast("string"), expr(_total_bytes([self.column]))
        )
        max_key, size_bytes, lowest_keys = stats_df.select(
            "*", lowest_keys.scalar().cast("array<string>")
        ).first()

        key_type = keys_df.schema[0].dataType.simpleString()
        if len(lowest_keys) <= MAX_LISTED_KEYS:
            in_list = _is_in_list(key, lowest_keys, key_type)
            return lambda df: df.where(in_list)

        prefix = commonprefix([lowest_keys[-1], max_key])
        outliers = list(
            takewhile(lambda value: not value.startswith(prefix), lowest_keys)
        )
        in_range = key.between(
            lit(lowest_keys[len(outliers)]).cast(key_type), lit(max_key).cast(key_type)
        )
        pushdown_filter = _is_in_list(key, outliers, key_type) | in_range
        if size_bytes > self._max_broadcast_bytes and not self._exact:
            return lambda df: df.where(pushdown_filter)
        keys_df = self._keep(keys_df) if self._keep else keys_df
        if size_bytes <= self._max_broadcast_bytes:
            return lambda df: df.where(pushdown_filter).join(
                broadcast(keys_df), self.column, "left_semi"
            )
        return lambda df: lookup(
            df.where(pushdown_filter), keys_df, [self.column], "left_semi"
        )


def _is_in_list(key: Column, values: Sequence[str], key_type: str) -> Column:
    in_list = lit(False)
    for start in range(0, len(values), _KEYS_PER_LIST):
        in_list |= key.isin(
            [
                lit(value).cast(key_type)
                for value in values[start : start + _KEYS_PER_LIST]
            ]
        )
    return in_list


def _total_bytes(columns: Sequence[str]) -> str:
    lengths = "".join(
        f"zeroifnull(octet_length(string(`{name}`))) + " for name in columns
    )
    return f"sum({lengths}{_ROW_OVERHEAD_BYTES}) AS size"
