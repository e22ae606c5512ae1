import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from larder.llm import queries
from larder.llm.sharding import (
    MAX_TIES_IN_RUN,
    assign_shards,
    equal_weights,
    rendezvous_shard,
)
from tests.comparing import assert_rows
from tests.llm.corpus import documents, fetch_sql_rows

NUM_KEYS = 40_000


def count_shard_moves(spark, before, after):
    shards_df = spark.range(NUM_KEYS).select(
        rendezvous_shard(col("id"), before), rendezvous_shard(col("id"), after)
    )
    return {
        (old, new): count
        for old, new, count in shards_df.toDF("old", "new")
        .groupBy("old", "new")
        .count()
        .collect()
    }


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 5: 2, 9: 5, 11: 0}
    shares = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, weights, weights).items()
    }
    assert shares == pytest.approx({0: 1 / 8, 5: 2 / 8, 9: 5 / 8}, abs=0.01)


@pytest.mark.parametrize(
    ("change", "share"),
    [({8: 1.0}, 1 / 9), ({3: 2.0}, 2 / 9 - 1 / 8), ({3: 0.0}, 1 / 8)],
)
def test_rebalancing_only_moves_keys_to_or_from_changed_shard(spark, change, share):
    counts = count_shard_moves(spark, equal_weights(8), equal_weights(8) | change)
    moved = {(old, new): count for (old, new), count in counts.items() if old != new}
    assert all(change.keys() & set(pair) for pair in moved)
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(share, abs=0.01)


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(lit(1), weights)


def test_slots_are_contiguous_and_deterministic_with_hot_null_and_duplicate_keys(
    spark, many_slices
):
    rows = [(n if n % 3 else 7, f"text {n}") for n in range(900)] + [
        (None, None),
        (None, None),
        (1, "x" * 100_000),
    ]
    docs_df = documents(
        spark, rows, clashing=["Shard", "slot", "row", "run", "rank", "count"]
    )
    sharded_df = assign_shards(docs_df, "doc_id", equal_weights(3), ["text"])
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "row",
        "run",
        "rank",
        "count",
        "shard",
        "slot",
    ]
    actual = sharded_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(dict(rows))
    assert_contiguous_slots(actual)
    assert_rows(
        assign_shards(docs_df.coalesce(1), "doc_id", equal_weights(3), ["text"]), actual
    )
    assert assign_shards(documents(spark, []), "doc_id", equal_weights(3)).isEmpty()


def test_heavily_duplicated_row_is_distributed_across_its_shard(spark):
    num_duplicates = 2 * MAX_TIES_IN_RUN
    df = spark.range(3 * num_duplicates).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id", "map('a', 1) AS salt", "2 AS crowd"
    )
    sharded_df = assign_shards(df, "doc_id", equal_weights(2))
    actual = sharded_df.collect()
    assert_rows(
        sharded_df.select("doc_id", "crowd", "slot"),
        [(row.doc_id, row.crowd, row.slot) for row in actual],
    )
    assert len(actual) == 3 * num_duplicates
    assert all(row.salt == {"a": 1} and row.crowd == 2 for row in actual)
    assert_contiguous_slots(actual)
    hot_key_rows = [row for row in actual if row.doc_id == -1]
    assert (len(hot_key_rows), len({row.shard for row in hot_key_rows})) == (
        num_duplicates,
        1,
    )
    assert (
        max(row.slot for row in hot_key_rows) - min(row.slot for row in hot_key_rows)
        > 1.5 * num_duplicates
    )


def test_query_distributes_hot_key_across_its_shard(spark, tmp_path):
    rows = [(n if n % 3 else None, f"text {n}") for n in range(3000)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.assign_document_shards(spark, str(tmp_path)).collect()
    assert_contiguous_slots(actual)
    # Slots are numbered per range partition, so consecutive slots would mean one task processed the hot key.
    slots = [row.slot for row in actual if row.doc_id is None]
    assert max(slots) - min(slots) > len(slots) + 50


def test_query_runs_in_jvm_and_scale_out_only_moves_rows_to_new_shard(
    spark, data_dir, capsys
):
    sharded_df = queries.assign_document_shards(spark, data_dir)
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "SinglePartition")
    )
    actual = sharded_df.collect()
    contents = fetch_sql_rows("SELECT doc_id, encode(text) FROM documents", data_dir)
    assert sorted(row[:3] for row in actual) == sorted(
        (key, len(raw) + 1, zlib.crc32(raw)) for key, raw in contents
    )
    assert_contiguous_slots(actual)
    assert {row.shard for row in actual} == set(range(16))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {16}
