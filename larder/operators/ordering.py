"""Skew-resistant window functions that distribute large groups across tasks.

A standard window sorts each group in a single task, which fails for a global ordering or a heavily
skewed key. Here rows are range-partitioned on (group, order) into evenly sized partitions
(`_slice`), so a large group spans many partitions. The window runs within each partition, and the
values carried over from other partitions are joined on afterwards. Only a group that crosses a
partition boundary has a carry-over value, so that side of the join has at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from larder.session import materialize

_PARTITION_COLUMNS = ["_group", "_slice"]


class OrderedRows:
    """Rows in a fixed order within their groups. Chain methods to add columns, then read the result from `rows`."""

    def __init__(self, partitioned_df: DataFrame, num_partitions: int):
        self._sliced = partitioned_df
        self._slice_cnt = num_partitions

    @classmethod
    def by(
        cls,
        df: DataFrame,
        order_cols: Sequence[Column | str],
        within: Sequence[str] = (),
    ) -> OrderedRows:
        """Sort `df` within the groups defined by `within`, or globally. Triggers a Spark job."""
        partitioned_df = (
            df.repartitionByRange(*within, *order_cols)
            .sortWithinPartitions(*within, *order_cols)
            .withColumns(
                {
                    "_group": struct(*within) if within else lit(0),
                    "_slice": spark_partition_id(),
                    "_position": monotonically_increasing_id(),
                }
            )
        )
        # Range boundaries are sampled, so materialize the partitions before anything depends on them.
        partitioned_df = materialize(partitioned_df)
        return cls(partitioned_df, max(partitioned_df.rdd.getNumPartitions(), 1))

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(*_PARTITION_COLUMNS, "_position")

    def row_number(self, output_col: str) -> OrderedRows:
        """Add the 1-based row number within each group."""
        return self.running_sum(output_col, lit(1))

    def running_sum(self, output_col: str, value: Column) -> OrderedRows:
        """Add the group's cumulative sum of `value`, including the current row and treating nulls as 0."""
        return self._running(
            output_col,
            F.sum,
            zeroifnull(value),
            lambda local_sum, offset: local_sum + zeroifnull(offset),
        )

    def running_max(self, output_col: str, value: Column) -> OrderedRows:
        """Add the group's cumulative maximum of `value`, including the current row."""
        return self._running(output_col, F.max, value, greatest)

    def previous(self, output_col: str, *columns: str) -> OrderedRows:
        """Add a struct of `columns` from the previous row (lag); null for a group's first row."""
        return self._neighbour(output_col, struct(*columns), lag, max_by)

    def following(self, output_col: str, *columns: str) -> OrderedRows:
        """Add a struct of `columns` from the next row (lead); null for a group's last row."""
        return self._neighbour(output_col, struct(*columns), lead, min_by)

    def _running(
        self, output_col: str, agg_fn: Callable, value: Column, combine_fn: Callable
    ) -> OrderedRows:
        local_value = agg_fn(value).over(
            _within_slice_window().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )
        carryover = agg_fn("_summary").over(
            _cross_slice_window().rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._stitch(
            output_col, local_value, agg_fn(value), carryover, combine_fn
        )

    def _neighbour(
        self, output_col: str, value: Column, offset_fn: Callable, boundary_fn: Callable
    ) -> OrderedRows:
        local_value = offset_fn(value).over(_within_slice_window())
        carryover = offset_fn("_summary").over(_cross_slice_window())
        return self._stitch(
            output_col,
            local_value,
            boundary_fn(value, "_position"),
            carryover,
            coalesce,
        )

    def _stitch(
        self,
        output_col: str,
        local_value: Column,
        summary: Column,
        carryover: Column,
        combine_fn: Callable,
    ) -> OrderedRows:
        carryover_df = (
            self._sliced.groupBy(*_PARTITION_COLUMNS)
            .agg(summary.alias("_summary"))
            .select(*_PARTITION_COLUMNS, carryover.alias("_carried"))
            .where("_carried IS NOT NULL")
        )
        # Assign one range partition per task; hashing the IDs would give some tasks several and others none.
        partitioned_df = self._sliced.repartitionById(self._slice_cnt, "_slice")
        joined_df = partitioned_df.withColumn(output_col, local_value).join(
            broadcast(carryover_df), _PARTITION_COLUMNS, "left"
        )
        result_df = joined_df.withColumn(
            output_col, combine_fn(col(output_col), col("_carried"))
        ).drop("_carried")
        return OrderedRows(result_df, self._slice_cnt)


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy(*_PARTITION_COLUMNS).orderBy("_position")


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `rank` column.

    For limits up to 1,000, Spark applies the group limit before the shuffle, so skewed groups stay cheap.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).where(col("rank") <= limit)
