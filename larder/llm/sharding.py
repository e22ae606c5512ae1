"""Weighted rendezvous hashing using only built-in Spark SQL functions.

Each (key, shard) pair gets an exponentially distributed score with the shard's weight as its rate, and the key
goes to the lowest-scoring shard (Schindelhauer and Schomaker, "Weighted Distributed Hash Tables", 2005).
A score depends only on the key and the shard, so adding a shard or increasing its weight moves records
only into that shard, and removing a shard moves only the records it held.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    from_json,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from larder.llm.crowds import with_salt

# Slots are numbered per run (a hash bucket within a shard). The broadcast table of offsets has one row per run.
MAX_RUNS = 1 << 20
_RUNS_PER_PARTITION = 16
# Groups of tied rows larger than this are salted across all runs of their shard.
MAX_TIES_IN_RUN = 10_000


def equal_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to `num_shards - 1`."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(
    key: Column, weights: Mapping[int, float], seed: int = 0
) -> Column:
    """Return the shard for a key. Shards receive keys in proportion to their weight; zero-weight shards get none.

    Keys are hashed as strings, so widening the key's type does not change its shard. Null is treated as a regular key.
    """
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and at least one must be positive."
        )
    key_hash = xxhash64(lit(seed), key.cast("string"))
    # Encode all shards in a single literal so the query plan does not grow with the shard count.
    entries = [
        {"shard": shard, "weight": weight}
        for shard, weight in weights.items()
        if weight
    ]
    shards = from_json(
        lit(json.dumps(entries)), "array<struct<shard: int, weight: double>>"
    )

    def score_shard(entry: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, entry["shard"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            (-log(uniform) / entry["weight"]).alias("wait"),
            entry["shard"].alias("shard"),
        )

    return array_min(transform(shards, score_shard))["shard"]


def assign_shards(
    df: DataFrame,
    key_column: str,
    weights: Mapping[int, float],
    tie_breakers: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add `shard` and `slot`, the row's consecutive 0-based index in a deterministic pseudorandom order of its shard.

    To avoid processing a whole shard in one task, each shard is split into hash buckets (runs), which are
    counted and then numbered in parallel. The key and `tie_breakers` columns are therefore scanned more than once.

    Rows with duplicate or null keys share a shard and get distinct slots. To make their order deterministic, pass
    columns that distinguish them as `tie_breakers`. A hot key is salted across all runs, even if its rows are
    identical. Empty input gives empty output. Other columns are kept; existing `shard` or `slot` columns are replaced.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_str = col("row")[key_column].cast("string")
    tie_cols = [col("row")[name] for name in tie_breakers]
    salted_df = with_salt(
        df.select(struct("*").alias("row")),
        [key_str, *tie_cols],
        lit(1),
        MAX_TIES_IN_RUN,
    )
    shard = rendezvous_shard(key_str, weights, seed)
    runs_per_shard = max(
        1, min(num_partitions * _RUNS_PER_PARTITION, MAX_RUNS) // len(weights)
    )
    rank = shiftrightunsigned(
        xxhash64(lit("slot"), lit(seed), key_str, *tie_cols, "salt"), 1
    )
    # Runs are contiguous rank ranges, so the number of runs does not affect the slots.
    run = shiftright(shiftright(rank, 32) * runs_per_shard, 31)
    bucketed_df = salted_df.select(
        "row", shard.alias("shard"), run.alias("run"), rank.alias("rank")
    )

    shard_window = Window.partitionBy("shard").orderBy("run")
    offsets_df = (
        bucketed_df.groupBy("shard", "run")
        .count()
        .select(
            "shard",
            "run",
            (F.sum("count").over(shard_window) - col("count")).alias("first_slot"),
        )
    )
    run_window = Window.partitionBy("shard", "run").orderBy("rank", key_str, *tie_cols)
    numbered_df = bucketed_df.withColumn("place", row_number().over(run_window)).join(
        broadcast(offsets_df), ["shard", "run"]
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.select(
        *passthrough_cols, "shard", (col("first_slot") + col("place") - 1).alias("slot")
    )
