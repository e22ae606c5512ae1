"""Exact Jaccard similarity self-join using prefix, size and positional filtering.

When each set's items are sorted by ascending frequency, two similar sets must share an item in their
prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Very frequent
items sort last, so they generate almost no candidate pairs. Identical sets are deduplicated before
comparison. Sets are represented as one row per item throughout, so they can be of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from larder.operators.joins import lookup
from larder.operators.ordering import OrderedRows
from larder.session import materialize

# Keeps floating-point error from making a filter stricter than the threshold.
_EPSILON = 1e-9
# Block size for pairing sets that share an item or are identical.
SETS_PER_BLOCK = 1000


def similar_pairs(
    memberships_df: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return `a, b, shared_cnt, similarity` for all owners `a < b` whose Jaccard similarity is at least `threshold`.

    `memberships_df` must have two columns: owner and item. Sets smaller than `min_size` are excluded.
    """
    members_df = materialize(memberships_df.toDF("owner", "item").distinct())
    owners_df = materialize(_group_identical_sets(members_df, min_size))
    sets_df = owners_df.where("owner = set").select("set", "size")
    items_df = _rank_items_by_frequency(
        lookup(members_df.withColumnRenamed("owner", "set"), sets_df, ["set"])
    )

    similar_df = _count_shared_items(
        _generate_candidate_pairs(items_df, threshold - _EPSILON), items_df
    ).where(col("similarity") >= threshold)
    identical_df = sets_df.selectExpr(
        "set AS small", "set AS large", "size AS shared_cnt", "1D AS similarity"
    )
    return _expand_to_owner_pairs(similar_df.unionByName(identical_df), owners_df)


def _group_identical_sets(members_df: DataFrame, min_size: int) -> DataFrame:
    """Return `owner, size, set, copies`: among owners with identical items, `set` is the minimum and `copies` the count."""
    fingerprint_cols = ["size", "digest_1", "digest_2"]
    owners_df = (
        members_df.groupBy("owner")
        .agg(
            expr("count(*) AS size"),
            expr("bit_xor(xxhash64(1, item)) AS digest_1"),
            expr("bit_xor(xxhash64(2, item)) AS digest_2"),
        )
        .where(col("size") >= min_size)
    )
    groups_df = owners_df.groupBy(*fingerprint_cols).agg(
        F.min("owner").alias("set"), count("*").alias("copies")
    )
    return lookup(owners_df, groups_df, fingerprint_cols).select(
        "owner", "size", "set", "copies"
    )


def _rank_items_by_frequency(items_df: DataFrame) -> DataFrame:
    """Add each item's `frequency` and `left`, the length of the sorted set's suffix starting at that item."""
    frequencies_df = lookup(
        items_df, items_df.groupBy("item").agg(count("*").alias("frequency")), ["item"]
    )
    ranked_df = (
        OrderedRows.by(frequencies_df, ["frequency", "item"], within=["set"])
        .row_number("position")
        .rows
    )
    return materialize(
        ranked_df.selectExpr(
            "set", "size", "item", "frequency", "size - position + 1 AS left"
        )
    )


def _generate_candidate_pairs(items_df: DataFrame, threshold: float) -> DataFrame:
    """Return set pairs whose suffixes, starting at a shared item, are long enough to reach the required overlap."""
    overlap_ratio = threshold / (1 + threshold)
    num_blocks_sql = f"ceil(frequency / {SETS_PER_BLOCK})"
    smaller_df = items_df.where(
        f"frequency > 1 AND left >= 2 * size * {overlap_ratio}D"
    ).selectExpr(
        "item",
        f"pmod(xxhash64(set), {num_blocks_sql}) AS block",
        "set AS small",
        "size AS small_size",
        "left AS small_left",
    )
    larger_df = items_df.where(
        f"frequency > 1 AND left >= size * {threshold}D"
    ).selectExpr(
        "item",
        f"explode(sequence(0L, {num_blocks_sql} - 1)) AS block",
        "set AS large",
        "size AS large_size",
        "left AS large_left",
    )
    return (
        smaller_df.join(larger_df, ["item", "block"])
        .where("small_size < large_size OR (small_size = large_size AND small < large)")
        .where(
            f"least(small_left, large_left) >= (small_size + large_size) * {overlap_ratio}D"
        )
        .selectExpr("small", "large", "small_size + large_size AS total_size")
        .distinct()
    )


def _count_shared_items(candidates_df: DataFrame, items_df: DataFrame) -> DataFrame:
    probe_df = lookup(
        candidates_df, items_df.selectExpr("set AS small", "item"), ["small"]
    )
    return (
        lookup(
            probe_df,
            items_df.selectExpr("set AS large", "item"),
            ["large", "item"],
            "left_semi",
        )
        .groupBy("small", "large", "total_size")
        .agg(count("*").alias("shared_cnt"))
        .selectExpr(
            "small",
            "large",
            "shared_cnt",
            "shared_cnt / (total_size - shared_cnt) AS similarity",
        )
    )


def _expand_to_owner_pairs(set_pairs_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, salting large groups of identical sets into blocks."""
    salted_df = owners_df.selectExpr(
        "set AS large",
        f"pmod(xxhash64(owner), ceil(copies / {SETS_PER_BLOCK})) AS block",
        "owner AS other",
    )
    pairs_df = lookup(
        set_pairs_df, salted_df.select("large", "block").distinct(), ["large"]
    )
    pairs_df = lookup(
        pairs_df, owners_df.selectExpr("set AS small", "owner"), ["small"]
    )
    return (
        lookup(pairs_df, salted_df, ["large", "block"])
        .where("small != large OR owner < other")
        .selectExpr(
            "least(owner, other) AS a",
            "greatest(owner, other) AS b",
            "shared_cnt",
            "similarity",
        )
    )
