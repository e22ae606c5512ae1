"""Exact order statistics. Spark's `median` and `ntile` would process an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from larder.operators.joins import lookup
from larder.operators.ordering import OrderedRows


def compute_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `median` of a non-null column per group: the middle value, or the mean of the middle two."""
    histogram = OrderedRows.by(
        df.groupBy(*group_cols, value_col).count(), [value_col], within=group_cols
    )
    totals_df = histogram.rows.groupBy(*group_cols).agg(F.sum("count").alias("total"))
    return (
        lookup(
            histogram.running_sum("through", col("count")).rows, totals_df, group_cols
        )
        .where("2 * through >= total AND 2 * (through - count) <= total")
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"))
    )


def with_quantile_band(
    df: DataFrame, value_col: str, tiebreak: str, bands: int, name: str
) -> DataFrame:
    """Add a 1-based quantile band, derived from the fraction of rows with a strictly lower value.

    Equal values share a band. `tiebreak` is a unique column that lets them span several tasks.
    """
    ranked_df = OrderedRows.by(df, [value_col, tiebreak]).row_number("_row_no").rows
    lower_counts_df = ranked_df.groupBy(value_col).agg(
        (F.min("_row_no") - 1).alias("_lower")
    )
    total_count = ranked_df.select(count("*")).scalar()
    bands_df = lower_counts_df.withColumn("_total", total_count).selectExpr(
        value_col, f"int(1 + {bands} * _lower DIV _total) AS {name}"
    )
    return lookup(ranked_df, bands_df, [value_col]).select(*df.columns, name)
