"""Exact frequent itemset mining with a maximum itemset size.

As in Apriori, only frequent itemsets are extended, one item at a time. MLlib's FP-Growth has
no size limit, so a few identical large baskets would make it enumerate all of their subsets.

Wide baskets are not expanded into item combinations unless necessary. An itemset with support of at
least `n` must still occur when any `n - 1` baskets are excluded. Each itemset therefore skips its
widest baskets during candidate generation, then probes them only for the candidates found. Wide
baskets that still need expanding are split into blocks to spread the work across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from larder.operators.joins import lookup, union_all
from larder.operators.ordering import top_per_group
from larder.session import materialize

WIDE_BASKET_THRESHOLD = 32
ITEMS_PER_BLOCK = 128
_MAX_PROBED_BASKETS = 100


def find_frequent_itemsets(
    baskets: DataFrame,
    min_count: int,
    max_size: int,
    width_threshold: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return sorted `items` and `basket_cnt` for itemsets of size 2 to `max_size` in at least `min_count` baskets.

    `baskets` has two columns, a unique id and an array of distinct items, and is scanned twice.
    `width_threshold` affects performance only, not the result.
    """

    def count_frequent(occurrences: DataFrame) -> DataFrame:
        counts = occurrences.groupBy("prefix", "item").agg(
            count("*").alias("basket_cnt")
        )
        return counts.where(col("basket_cnt") >= min_count)

    # Each row records that a basket contains the itemset `prefix + item`.
    occurrences = baskets.toDF("basket", "items").selectExpr(
        "basket",
        "size(items) AS width",
        "slice(items, 1, 0) AS prefix",
        "explode(items) AS item",
    )
    itemsets = count_frequent(occurrences)
    levels = []
    for _ in range(2, max_size + 1):
        occurrences = _extend_itemsets(
            materialize(lookup(occurrences, itemsets, ["prefix", "item"])),
            min_count,
            width_threshold,
        )
        itemsets = materialize(count_frequent(occurrences))
        levels.append(itemsets)
    return union_all(levels).selectExpr(
        "sort_array(array_append(prefix, item)) AS items", "basket_cnt"
    )


def _extend_itemsets(
    frequent_occurrences: DataFrame, min_count: int, width_threshold: int
) -> DataFrame:
    """Return occurrences of candidates formed by joining frequent itemsets on their prefix, lower support first.

    The occurrences are complete for every candidate that reaches `min_count`.
    """
    occurrence_key = ["basket", "prefix", "item"]
    num_blocks = f"ceil(width / {ITEMS_PER_BLOCK})"
    extension_items = frequent_occurrences.selectExpr(
        "basket",
        "prefix",
        f"pmod(xxhash64(item), {num_blocks}) AS block",
        "item AS partner",
        "basket_cnt AS partner_cnt",
    )
    widest_baskets = top_per_group(
        frequent_occurrences.where(col("width") > width_threshold),
        ["prefix", "item"],
        [desc("width"), "basket"],
        min(min_count - 1, _MAX_PROBED_BASKETS),
    )
    to_expand = frequent_occurrences.join(widest_baskets, occurrence_key, "left_anti")

    def generate_candidates(occurrences: DataFrame) -> DataFrame:
        replicated = occurrences.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks} - 1)) AS block"
        )
        return (
            lookup(replicated, extension_items, ["basket", "prefix", "block"])
            .where(
                "basket_cnt < partner_cnt OR (basket_cnt = partner_cnt AND item < partner)"
            )
            .select(*occurrence_key, "width", "partner")
        )

    expanded = generate_candidates(to_expand)
    needs_probe = lookup(
        to_expand, widest_baskets.where("rank = 1"), ["prefix", "item"], "left_semi"
    )
    candidates = (
        generate_candidates(needs_probe).select("prefix", "item", "partner").distinct()
    )
    probed = lookup(candidates, widest_baskets, ["prefix", "item"]).join(
        extension_items, ["basket", "prefix", "partner"], "left_semi"
    )
    return expanded.unionByName(probed.select(*expanded.columns)).selectExpr(
        "basket", "width", "array_append(prefix, item) AS prefix", "partner AS item"
    )
