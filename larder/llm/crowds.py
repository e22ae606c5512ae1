"""Deterministic salting for hot keys, whose rows cannot be spread by hash partitioning alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from larder.operators.joins import lookup
from larder.sources.files import stored


def with_salt(
    df: DataFrame, keys: Sequence[Column], weight: Column, skew_threshold: int
) -> DataFrame:
    """Add a `salt` column that is distinct for each row of a hot key and null otherwise. Triggers Spark jobs.

    A key is hot if the total `weight` of its rows, excluding the largest, exceeds `skew_threshold`. Salts depend
    only on row values, so they are stable across task retries. If the first key column has no duplicates, skew
    detection reads no other columns. If there are hot keys, all columns must have types that Spark can group by.
    """
    unsalted_df = df.withColumn("salt", lit(None).cast("long"))
    if not df.groupBy(keys[0].alias("key")).count().where("count > 1").count():
        return unsalted_df
    key_hash = xxhash64(*keys).alias("crowd")
    key_weights_df = df.groupBy(key_hash).agg(
        (F.sum(weight) - F.max(weight)).alias("repeats")
    )
    # Materialize so Spark knows the size and can broadcast a small result instead of shuffling the input.
    hot_keys_df = stored(
        key_weights_df.where(col("repeats") > skew_threshold).select("crowd"), "crowds"
    )
    if hot_keys_df.isEmpty():
        return unsalted_df
    non_skewed_df = lookup(
        unsalted_df.select("*", key_hash), hot_keys_df, ["crowd"], "left_anti"
    ).drop("crowd")
    skewed_df = lookup(
        df.select("*", key_hash), hot_keys_df, ["crowd"], "left_semi"
    ).drop("crowd")
    return non_skewed_df.unionByName(_salt_duplicates(skewed_df))


def _salt_duplicates(df: DataFrame) -> DataFrame:
    """Collapse identical rows to counts before the shuffle, then expand them across partitions with distinct salts."""
    partition_cnt = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_counts_df = df.select(struct("*").alias("row")).groupBy("row").count()
    shard_sql = f"explode(sequence(0, least(count, {partition_cnt}) - 1)) AS share"
    # Keep `row` last: when Spark 4.1 prunes a struct's fields under `explode`, it misindexes the columns after it.
    shards_df = row_counts_df.selectExpr(
        "count", shard_sql, "xxhash64(string(row)) AS digest", "row"
    )
    # Set the partition count explicitly, or AQE would coalesce these few rows into one partition.
    repartitioned_df = shards_df.repartition(partition_cnt, "digest", "share")
    exploded_df = repartitioned_df.selectExpr(
        "row",
        "digest",
        f"explode(sequence(share, count - 1, {partition_cnt})) AS number",
    )
    return exploded_df.select("row.*", xxhash64("digest", "number").alias("salt"))
