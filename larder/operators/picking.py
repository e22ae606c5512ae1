"""Filter a materialized table without shuffling it, using row IDs selected from a narrow projection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from larder.operators.joins import MAX_BROADCAST_BYTES

ROW_ID = "_row_no"

_BLOCK = f"shiftright({ROW_ID}, 6)"
_BIT = f"int({ROW_ID} & 63)"
_BYTES_PER_MASK = 64


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique row ID. The IDs are stable only after the DataFrame is materialized."""
    return df.withColumn(ROW_ID, monotonically_increasing_id())


def filter_by_row_ids(
    df: DataFrame,
    row_ids_df: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter `df`, a materialized result of `with_row_id`, to the IDs in `row_ids_df`.

    `materialize_fn` stores the selection as a bitmap with one bit per row, which can be broadcast for
    tens of millions of rows. Rows are shuffled only if the bitmap exceeds the broadcast limit.
    """
    bitmap_df = materialize_fn(
        row_ids_df.groupBy(expr(f"{_BLOCK} AS _block")).agg(
            expr(f"bit_or(shiftleft(1L, {_BIT})) AS _mask")
        )
    )
    is_small = bitmap_df.count() * _BYTES_PER_MASK <= MAX_BROADCAST_BYTES
    is_selected = expr(f"{_BLOCK} = _block AND getbit(_mask, {_BIT}) = 1")
    return df.join(
        broadcast(bitmap_df) if is_small else bitmap_df, is_selected, "left_semi"
    )
