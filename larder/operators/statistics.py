"""Mergeable column statistics, so that an incremental load only has to scan its own rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
)
from pyspark.sql.types import StringType

from larder.operators.joins import union_all

# 2^12 HyperLogLog buckets estimate distinct values with a standard error of 1.6%.
SKETCH_BITS = 12


def profile_values(
    table_name: str, df: DataFrame, columns: Sequence[str], is_new: str = "true"
) -> DataFrame:
    """Unpivot the given columns, which may be nested, into value hashes and lengths for `summarise_columns`.

    Rows for which the SQL condition `is_new` is false are updates to previously counted rows: they
    contribute to lengths and distinct counts, but not to row and null counts.
    """
    profile_exprs = [
        f"struct('{name}' AS column_name, if({name} IS NULL, NULL, xxhash64({name})) AS value_hash, "
        f"bigint({f'length({name})' if isinstance(field.dataType, StringType) else 'NULL'}) AS text_length)"
        for name, field in zip(columns, df.select(*columns).schema, strict=True)
    ]
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        f"{is_new} AS is_new",
        f"inline(array({', '.join(profile_exprs)}))",
    )


def summarise_columns(profile_dfs: Iterable[DataFrame]) -> DataFrame:
    """Aggregate the `profile_values` output of any number of tables into one summary row per table and column."""
    return (
        union_all(profile_dfs)
        .groupBy("table_name", "column_name")
        .agg(
            expr("count_if(is_new) AS row_cnt"),
            expr("count_if(is_new AND value_hash IS NULL) AS null_cnt"),
            expr("max(text_length) AS max_length"),
            hll_sketch_agg("value_hash", SKETCH_BITS).alias("sketch"),
        )
    )


def empty_summaries(
    spark: SparkSession, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Build zero-count summaries for an empty table, for which `summarise_columns` returns no rows."""
    columns_df = spark.range(0, 1, 1, 1).select(
        lit(table_name).alias("table_name"), explode(lit(list(columns)))
    )
    return columns_df.selectExpr(
        "table_name",
        "col AS column_name",
        "0L AS row_cnt",
        "0L AS null_cnt",
        "bigint(NULL) AS max_length",
        "binary(NULL) AS sketch",
    )


def merge_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per table and column."""
    return summaries_df.groupBy("table_name", "column_name").agg(
        expr("sum(row_cnt) AS row_cnt"),
        expr("sum(null_cnt) AS null_cnt"),
        expr("max(max_length) AS max_length"),
        expr("hll_union_agg(sketch) AS sketch"),
    )


def estimate_distinct_counts(summaries_df: DataFrame) -> DataFrame:
    """Replace each summary's HyperLogLog sketch with an estimated `distinct_cnt`."""
    return summaries_df.withColumn("distinct_cnt", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )
