"""Tests for the generic operators, checked against plain Python reference implementations on small datasets."""

import random
import re
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from larder.functions.keys import hash_key, ordered_key
from larder.operators import constraints, intervals, merge
from larder.operators.constraints import Check, ConstraintViolation, ForeignKey, Unique
from larder.operators.graph import connected_components, page_rank
from larder.operators.itemsets import find_frequent_itemsets
from larder.operators.joins import KeySet, lookup
from larder.operators.ordering import OrderedRows, top_per_group
from larder.operators.quantiles import compute_medians, with_quantile_band
from larder.operators.similarity import similar_pairs
from tests.builders import OPEN_END, SECOND, timestamp_at, make_df
from tests.comparing import assert_rows, measure_rows_scanned

HISTORY_SCHEMA = "id int, name string, start_dt timestamp_ntz, end_dt timestamp_ntz"


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("Initial Plan")[0]


def test_keys_are_deterministic_uuids_and_ordered_key_preserves_sort_order(spark):
    df = make_df(
        spark, "text string, number bigint", [("42", 9), (None, 10), ("", 2**63 - 1)]
    )
    keys = (
        df.orderBy("number")
        .select(hash_key("h_user", "text"), ordered_key("h_order", "number"))
        .collect()
    )
    assert [key for key, _ in keys[:2]] == [
        "1c8ca9c8-d143-a45c-af8a-09a594b005dc",
        None,
    ]
    ordered_keys = [key for _, key in keys]
    assert ordered_keys == sorted(set(ordered_keys))
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", key)
        for key in ordered_keys
    )


def test_upsert_is_null_safe_and_skips_unchanged_rows(spark):
    schema = "a int, b int, name string, note string"
    target_df = make_df(
        spark, schema, [(1, 1, "x", "old"), (1, 2, None, "old"), (1, 3, "x", "old")]
    )
    source_df = make_df(
        spark, schema, [(1, 1, None, "new"), (1, 2, None, "new"), (2, 1, None, "new")]
    )
    merged_df = merge.upsert_changed(target_df, source_df, ["a", "b"], ["name"])
    changes = [(1, 1, None, "new", "updated"), (2, 1, None, "new", "inserted")]
    assert_rows(
        merged_df,
        [*changes, (1, 2, None, "old", "unchanged"), (1, 3, "x", "old", "untouched")],
    )
    assert_rows(
        merge.get_changed_records(target_df, source_df, ["a", "b"], ["name"]), changes
    )
    assert merge.get_changed_records(
        merged_df, source_df, ["a", "b"], ["name"]
    ).isEmpty()


def test_insert_if_absent_adds_first_row_per_new_key(spark):
    target_df = make_df(spark, "id string, seen int", [("a", 9)])
    source_df = make_df(
        spark, "id string, seen int", [("a", 1), ("A", 3), ("A", 2), ("A", 2)]
    )
    merged_df = merge.insert_if_absent(target_df, source_df, ["id"], first_by="seen")
    assert_rows(merged_df, [("a", 9, False), ("A", 2, True)])
    assert merge.get_new_records(merged_df, source_df, ["id"]).isEmpty()


def test_scd2_closes_changed_versions_and_reopens_expired_keys(spark):
    t1, t2, t3, t4 = (timestamp_at(f"0{hour}:00") for hour in range(1, 5))
    target_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [(1, "a", t1, OPEN_END), (2, None, t1, OPEN_END), (3, "a", t1, t1)],
    )
    updates = [(1, "b", t2), (1, "b", t3), (1, "a", t4), (2, None, t2), (3, "a", t2)]
    source_df = make_df(spark, "id int, name string, start_dt timestamp_ntz", updates)
    merged_df = merge.merge_scd2(target_df, source_df, ["id"], ["name"])
    assert_rows(
        merged_df,
        [
            (1, "a", t1, t2 - SECOND, "closed"),
            (1, "b", t2, t4 - SECOND, "opened"),
            (1, "a", t4, OPEN_END, "opened"),
            (2, None, t1, OPEN_END, "kept"),
            (3, "a", t1, t1, "kept"),
            (3, "a", t2, OPEN_END, "opened"),
        ],
    )
    assert merge.count_closed_versions(merged_df) == 1
    latest_df = merge.get_latest_records(source_df, ["id"], "start_dt")
    assert merge.get_scd2_changes(
        merged_df.drop("action"), latest_df, ["id"], ["name"]
    ).isEmpty()


def test_valid_at_finds_no_match_in_gap_between_versions(spark):
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [
            (1, "Ann", timestamp_at("12:00"), timestamp_at("12:59:59")),
            (1, "Anna", timestamp_at("13:00"), OPEN_END),
        ],
    )
    matched_df = intervals.valid_at(
        history_df,
        [
            timestamp_at("11:00"),
            timestamp_at("12:59:59"),
            timestamp_at("12:59:59.5"),
            timestamp_at("13:00"),
        ],
    )
    assert_rows(
        matched_df.select("as_of", "name"),
        [(timestamp_at("12:59:59"), "Ann"), (timestamp_at("13:00"), "Anna")],
    )


@pytest.mark.parametrize("within", [["key"], []])
def test_range_partitioned_windows_match_reference(spark, many_slices, within):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            n,
            rng.choice([None, *range(-5, n)]),
        )
        for n in range(300)
    ]
    groups = defaultdict(list)
    for key, position, value in rows:
        groups[key if within else 0].append((position, value))
    expected = []
    for group in groups.values():
        positions, values = zip(*group, strict=True)
        structs = [(value,) for value in values]
        running_maxes = accumulate(
            values,
            lambda acc, x: max((v for v in (acc, x) if v is not None), default=None),
        )
        running_sums = accumulate(value or 0 for value in values)
        expected += zip(
            positions,
            range(1, len(group) + 1),
            running_sums,
            running_maxes,
            [None, *structs[:-1]],
            [*structs[1:], None],
            strict=True,
        )

    ordered = OrderedRows.by(
        make_df(spark, "key string, position int, value int", rows),
        ["position"],
        within,
    )
    assert (
        ordered.rows.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 80
    )
    ordered = (
        ordered.row_number("n")
        .running_sum("sum", col("value"))
        .running_max("high", col("value"))
    )
    assert_rows(
        ordered.previous("before", "value")
        .following("after", "value")
        .rows.drop("key", "value"),
        expected,
    )


def test_medians_and_quantile_bands_are_exact_with_many_ties(spark, many_slices):
    rng = random.Random(2)
    rows = [
        (n, min(rng.randrange(30), 20), rng.choice([0, 0, rng.randrange(50)]))
        for n in range(200)
    ]
    df = make_df(spark, "id int, key int, value int", rows)
    expected_medians = {
        key: float(statistics.median(v for _, k, v in rows if k == key))
        for _, key, _ in rows
    }
    assert_rows(compute_medians(df, ["key"], "value"), expected_medians.items())
    expected_bands = [
        (*row, 1 + 5 * sum(other[2] < row[2] for other in rows) // len(rows))
        for row in rows
    ]
    assert_rows(with_quantile_band(df, "value", "id", 5, "band"), expected_bands)


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 2
    )
    assert_rows(top_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(top_df, capsys))


def test_lookup_enables_skew_join_optimization_unlike_plain_join(
    spark, eager_skew_handling, capsys
):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "md5(string(id)) AS text"
    )
    counts_df = skewed_df.groupBy("key").count()
    plain_join_df, skew_join_df = (
        joined_df.groupBy("key").agg(F.max("text"), F.sum("count"))
        for joined_df in (
            skewed_df.join(counts_df, "key"),
            lookup(skewed_df, counts_df, ["key"]),
        )
    )
    assert "skew=true" not in get_executed_plan(plain_join_df, capsys)
    assert "skew=true" in get_executed_plan(skew_join_df, capsys)
    assert_rows(skew_join_df, plain_join_df.collect())


@pytest.mark.parametrize(
    ("limit", "join"), [(20_000, "BroadcastHashJoin"), (10_000, "SortMergeJoin")]
)
def test_key_set_is_broadcast_when_distinct_keys_fit_limit(
    spark, tmp_path, eager_skew_handling, capsys, limit, join
):
    spark.range(2000).write.parquet(str(tmp_path / "table"))
    key_rows = [(key,) for key in range(1000, 1600, 2)]
    keys = KeySet(make_df(spark, "id bigint", [*key_rows * 20, (None,)]), "id", limit)
    filtered_df = keys.restrict(spark.read.parquet(str(tmp_path / "table")))
    assert_rows(filtered_df, key_rows)
    assert join in get_executed_plan(filtered_df, capsys)


@pytest.mark.parametrize(
    "wanted",
    [[], [7, 55_555], [7, *range(99_000, 99_900)]],
    ids=["none", "few", "one old"],
)
def test_key_set_skips_files_without_matching_keys(spark, tmp_path, wanted):
    spark.range(0, 100_000, 1, 20).write.parquet(str(tmp_path / "table"))
    keys = KeySet(make_df(spark, "id bigint", [(key,) for key in wanted]), "id")
    filtered_df = keys.restrict(spark.read.parquet(str(tmp_path / "table")))
    assert (
        measure_rows_scanned(
            spark,
            lambda: assert_rows(filtered_df, [(key,) for key in wanted]),
            tmp_path,
        )
        <= 10_000
    )


def test_constraints_report_checked_and_violation_counts(spark):
    batch_df = make_df(
        spark,
        "a string, b string, n int",
        [("x", "y", 1), ("x", "y", -1), ("xy", "", None), (None, "z", 0)],
    )
    full_df = batch_df.union(
        make_df(spark, "a string, b string, n int", [("xy", "", 5)])
    )
    rules = [
        constraints.not_null("filled", "a", "n"),
        constraints.non_negative("positive", "n"),
        Unique("unique here", ("a", "b")),
        Unique("unique overall", ("a", "b"), full_df),
        ForeignKey(
            "known", ("a",), make_df(spark, "a string", [("xy",), ("xy",), ("X",)])
        ),
    ]
    validations = [
        (batch_df, rules),
        (batch_df.limit(0), [Check("nothing to check", "false")]),
    ]
    counts = {
        "filled": (4, 2),
        "positive": (4, 1),
        "unique here": (2, 1),
        "unique overall": (2, 2),
        "known": (3, 2),
    }
    assert_rows(
        constraints.count_violations(validations),
        [("nothing to check", 0, 0), *((rule, *n) for rule, n in counts.items())],
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        constraints.enforce_constraints(validations)
    assert exc_info.value.violations == {
        rule: violations for rule, (_, violations) in counts.items()
    }


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    ring = nodes[390:399]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], node) for node in star)]
    edges += [
        *zip(ring, ring[1:] + ring[:1], strict=True),
        (nodes[399], nodes[399]),
        edges[0],
        edges[0][::-1],
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert_rows(connected_components(make_df(spark, "a int, b int", edges)), expected)


def test_page_rank_uses_edge_weights(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("c", "d", 2), ("x", "y", 1)]
    directed_edges = edges + [(dst, src, weight) for src, dst, weight in edges]
    weighted_degree = {
        node: sum(weight for src, _, weight in directed_edges if src == node)
        for node, _, _ in directed_edges
    }
    scores = dict.fromkeys(weighted_degree, 1 / 6)
    for _ in range(7):
        scores = {
            n: 0.15 / 6
            + 0.85
            * sum(
                scores[src] * w / weighted_degree[src]
                for src, dst, w in directed_edges
                if dst == n
            )
            for n in scores
        }
    assert_rows(
        page_rank(make_df(spark, "a string, b string, weight int", edges), 7).drop(
            "degree"
        ),
        scores.items(),
    )


@pytest.mark.parametrize("wide_basket", [2, 100])
def test_frequent_itemsets_match_brute_force(spark, wide_basket):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(16), rng.choice([0, 1, 2, 3, 3, 4, 9])) for _ in range(40)
    ] + [[1, 2, 3, 4]] * 2
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(sorted(basket), size)
    )
    itemsets_df = find_frequent_itemsets(
        make_df(spark, "id int, items array<int>", enumerate(baskets)),
        3,
        4,
        wide_basket,
    )
    assert_rows(
        itemsets_df,
        [(list(items), count) for items, count in counts.items() if count >= 3],
    )


def test_frequent_itemsets_avoid_pair_explosion_for_wide_baskets(spark):
    # Exploding either wide basket would generate five billion pairs.
    wide_baskets_df = spark.range(-2, 0).selectExpr(
        "id", "sequence(0L, 99999L) AS items"
    )
    pair_baskets_df = spark.range(50_000).selectExpr(
        "id", "array(2 * id, 2 * id + 1) AS items"
    )
    itemsets_df = find_frequent_itemsets(
        wide_baskets_df.union(pair_baskets_df), min_count=3, max_size=2
    )
    assert_rows(itemsets_df, [([2 * n, 2 * n + 1], 3) for n in range(50_000)])


def test_wide_baskets_requiring_expansion_are_joined_in_blocks(spark, monkeypatch):
    max_group_sizes = []

    def lookup_spy(df, lookup_df, on, how="inner"):
        if "basket" in on:
            max_group_sizes.append(
                lookup_df.groupBy(*on).count().agg(F.max("count")).first()[0]
            )
        return lookup(df, lookup_df, on, how)

    monkeypatch.setattr("larder.operators.itemsets.lookup", lookup_spy)
    itemsets_df = find_frequent_itemsets(
        spark.range(3).selectExpr("id", "sequence(1, 500) AS items"),
        min_count=3,
        max_size=2,
    )
    assert_rows(itemsets_df.groupBy("basket_cnt").count(), [(3, 500 * 499 // 2)])
    assert max(max_group_sizes) < 200


@pytest.mark.parametrize(("threshold", "block"), [(0.5, 1000), (0.5, 7), (0.8, 7)])
def test_similar_pairs_match_brute_force_jaccard(
    spark, many_slices, monkeypatch, threshold, block
):
    monkeypatch.setattr("larder.operators.similarity.SETS_PER_BLOCK", block)
    rng = random.Random(5)
    sets = [{0, *rng.sample(range(14), rng.randrange(13))} for _ in range(90)] + [
        {0, 1, 2, 3}
    ] * 30
    memberships = [(owner, item) for owner, items in enumerate(sets) for item in items]
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(
            [owner for owner, items in enumerate(sets) if len(items) >= 3], 2
        )
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert_rows(
        similar_pairs(
            make_df(spark, "owner int, item int", memberships * 2),
            threshold,
            min_size=3,
        ),
        expected,
    )
