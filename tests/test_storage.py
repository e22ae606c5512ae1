"""Tests for storage layers, load validation, compaction, topics and the database export."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from larder.operators.constraints import ConstraintViolation
from larder.plans import certification, vault
from larder.plans.daily_orders import ORDERS_BY_DAY, merge_orders
from larder.plans.inherited import migrate_tables
from larder.plans.model import (
    H_ORDER,
    H_USER,
    L_ORDER_USER,
    S_USER_NAMES,
    UNADOPTED_ROWS,
    USER_CATEGORY_COUNTERS,
    USER_PRODUCT_COUNTERS,
)
from larder.queries import tables, tables_sql
from larder.schemas import ENRICHED_ORDER_SCHEMA, MESSAGE_SCHEMA
from larder.sources import kafka
from larder.sources.compaction import compact, find_obsolete_folders
from larder.sources.layer import Layer, Table
from larder.sources.topics import FolderTopic
from tests.builders import (
    OPEN_END,
    SECOND,
    timestamp_at,
    make_df,
    make_topic_rows,
    make_enriched_order,
)
from tests.comparing import assert_rows, run_sql

OWNERS = Table("owners", {"owner": "string"}, key=("owner",))
STOCK = Table(
    "stock",
    {"item": "int", "owner": "string", "amount": "int"},
    key=("item",),
    mutable=True,
    live_if="amount != 0",
    non_negative=("amount",),
    parents=(OWNERS,),
)


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "a layer"), [OWNERS, STOCK])


def make_table_df(spark, table, rows):
    return make_df(
        spark,
        ", ".join(f"{name} {dtype}" for name, dtype in table.columns.items()),
        rows,
    )


def append(layer, changes, certified=False):
    with layer.begin() as load:
        load.append_all(
            {
                table: make_table_df(layer.spark, table, rows)
                for table, rows in changes.items()
            }
        )
        if certified:
            certification.certify(load, layer.tables)
        return load.commit()


def test_load_is_visible_only_after_commit_and_old_snapshots_remain_readable(
    spark, layer
):
    assert layer.read(STOCK).dtypes == list(STOCK.columns.items())
    append(layer, {OWNERS: [("a",)], STOCK: [(1, "a", 5), (2, "a", 5)]})
    with layer.begin() as uncommitted_load:
        uncommitted_load.append(STOCK, make_table_df(spark, STOCK, [(9, "a", 9)]))
        assert layer.read(STOCK).count() == 2
    append(layer, {STOCK: [(1, "a", 6), (2, "a", 0)]})

    assert_rows(layer.read(STOCK), [(1, "a", 6)])
    assert_rows(layer.snapshot(1).read(STOCK), [(1, "a", 5), (2, "a", 5)])
    assert append(layer, {STOCK: []}).load_no == layer.create().snapshot().load_no == 2


def test_rewind_restores_earlier_snapshot_only_if_its_files_exist(spark, layer):
    first_snapshot = append(layer, {OWNERS: [("a",)], STOCK: [(1, "a", 1)]})
    append(layer, {OWNERS: [("b",)], STOCK: [(2, "b", 1)]})
    with layer.begin() as load:
        assert not load.rewind(
            replace(first_snapshot, folders={"stock": {"stock/removed": 1}}), [STOCK]
        )
        assert load.rewind(first_snapshot, [STOCK])
        load.append(STOCK, make_table_df(spark, STOCK, [(3, "b", 1)]))
        load.commit()
    assert_rows(layer.read(STOCK), [(1, "a", 1), (3, "b", 1)])
    assert layer.read(OWNERS).count() == 2


def test_conflicting_concurrent_commit_is_rejected(spark, layer):
    with layer.begin() as stale_load:
        stale_load.append(OWNERS, make_table_df(spark, OWNERS, [("slow",)]))
        append(layer, {OWNERS: [("quick",)]})
        with pytest.raises(FileExistsError):
            stale_load.commit()
    assert_rows(layer.read(OWNERS), [("quick",)])


def test_files_are_sorted_by_key_and_temp_tables_are_cleaned_up(spark, layer):
    with layer.begin() as load:
        materialized_df = load.keep(
            spark.range(0, 50, 1, 1).selectExpr(
                "id * 7 % 50 AS item", "'a' AS owner", "1 AS amount"
            )
        )
        (temp_file,) = materialized_df.inputFiles()
        load.append(STOCK, materialized_df)
        load.commit()
    assert [row.item for row in layer.read(STOCK).collect()] == list(range(50))
    assert not Path(urlparse(temp_file).path).exists()


def test_constraint_violation_aborts_entire_load(layer):
    append(layer, {OWNERS: [("a",)], STOCK: [(1, "a", 1)]}, certified=True)
    with pytest.raises(ConstraintViolation) as exc_info:
        append(
            layer,
            {
                OWNERS: [("a",), ("b",)],
                STOCK: [(2, "b", -1), (2, "c", 1), (3, "a", None)],
            },
            certified=True,
        )
    violated_rules = [
        "owners: key",
        "stock: key",
        "stock: key in owners",
        "stock: non-negative amount",
        "stock: not null",
    ]
    assert exc_info.value.violations == dict.fromkeys(violated_rules, 1)
    assert_rows(layer.read(OWNERS), [("a",)])


def test_check_constraints_raises_on_violations_when_enforced(spark, data_dir):
    with pytest.raises(ConstraintViolation) as exc_info:
        tables.check_constraints(spark, data_dir, refuse=True)
    report = run_sql(tables_sql.RULE_VIOLATIONS, data_dir)[1]
    assert exc_info.value.violations == {
        rule: violations for rule, _, violations in report if violations
    }


def test_analyze_replaces_only_target_table_statistics(spark, layer):
    words_df = make_df(spark, "word string", [("🙂é",), ("",), ("",), (None,)])
    certification.analyze(layer, "kept", words_df, ["word"])
    certification.analyze(layer, "emptied", words_df, ["word"])
    certification.analyze(layer, "emptied", words_df.limit(0), ["word"])
    assert_rows(
        certification.table_statistics(layer.snapshot()),
        [("kept", "word", 4, 1, 2, 2), ("emptied", "word", 0, 0, None, 0)],
    )


def test_compaction_preserves_rows_and_skips_large_base_folder(spark, layer):
    with layer.begin() as load:
        load.append(
            STOCK,
            spark.range(5000).selectExpr(
                "id AS item", "md5(string(id)) AS owner", "1 AS amount"
            ),
        )
        (base_folder,) = load.commit().folders_of(STOCK)
    for change in [(1, "a", 2), (2, "a", 0), (1, "a", 3)]:
        append(layer, {STOCK: [change]})
    expected = layer.read(STOCK).collect()

    assert compact(layer).load_no == 4
    partially_compacted = compact(layer, max_folders=3)
    assert (
        base_folder in partially_compacted.folders_of(STOCK)
        and len(partially_compacted.folders_of(STOCK)) == 2
    )
    assert_rows(partially_compacted.read(STOCK), expected)
    fully_compacted = compact(layer, max_folders=1)
    assert_rows(fully_compacted.scan(STOCK).select(*STOCK.columns), expected)


def test_compaction_skips_folders_above_size_limit(spark, layer):
    for amount in (1, 2):
        append(layer, {STOCK: [(item, str(item), amount) for item in range(5000)]})
    large_folders = layer.snapshot().folders_of(STOCK)
    for amount in (3, 4):
        append(layer, {STOCK: [(1, "a", amount)]})
    compacted = compact(
        layer, max_folders=1, max_folder_bytes=min(large_folders.values()) - 1
    )
    assert list(compacted.folders_of(STOCK))[:-1] == list(large_folders)
    assert_rows(compacted.read(STOCK).groupBy("amount").count(), [(2, 4999), (4, 1)])


def test_merge_on_read_does_not_shuffle_base_data(layer, capsys):
    append(layer, {STOCK: [(item, "a", 1) for item in range(100)]})
    append(layer, {STOCK: [(1, "a", 2)]}).read(STOCK).explain()
    plan_above_base_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert "LeftAnti" in plan_above_base_scan and "Exchange" not in plan_above_base_scan


def test_obsolete_folders_exclude_retained_snapshots_and_open_loads(spark, layer):
    with layer.begin() as failed_load:
        failed_load.append(STOCK, make_table_df(spark, STOCK, [(9, "a", 9)]))
    for amount in (1, 2):
        append(layer, {STOCK: [(1, "a", amount)]})
    (compacted_folder,) = compact(layer, max_folders=1).folders_of(STOCK)
    with layer.begin() as open_load:
        open_load.append(STOCK, make_table_df(spark, STOCK, [(2, "a", 1)]))
        assert len(find_obsolete_folders(layer, keep_loads=2)) == 1
        obsolete = find_obsolete_folders(layer, keep_loads=1)
    assert len(obsolete) == 3
    assert not (layer.folder / compacted_folder).startswith(tuple(obsolete))


def test_merge_orders_moves_updated_order_and_rewrites_only_affected_partitions(
    spark, tmp_path, capsys
):
    def merge_and_commit(*orders):
        rows = [
            (
                arrival,
                timestamp_at("12:00"),
                timestamp_at("12:00"),
                order_id,
                "order",
                timestamp_at("12:00"),
                day_offset and {"date": timestamp_at("02:30") + timedelta(day_offset)},
            )
            for arrival, order_id, day_offset in orders
        ]
        with Layer(spark, str(tmp_path), [ORDERS_BY_DAY]).begin() as load:
            merge_orders(load, make_df(spark, ENRICHED_ORDER_SCHEMA, rows))
            return load.commit()

    before = merge_and_commit((10, 1, 1), (11, 2, 2), (12, 3, None))
    after = merge_and_commit((20, 1, 3), (5, 2, 4), (21, 4, None))
    assert_rows(
        after.read(ORDERS_BY_DAY).select("object_id", "order_day"),
        [(1, date(2024, 3, 13)), (2, date(2024, 3, 12)), (3, None), (4, None)],
    )
    assert len(after.folders_of(ORDERS_BY_DAY)) == 3
    unchanged_folders = (
        after.folders_of(ORDERS_BY_DAY).keys() & before.folders_of(ORDERS_BY_DAY).keys()
    )
    assert list(unchanged_folders) == before.partition_folders(
        ORDERS_BY_DAY, [date(2024, 3, 12)]
    )
    assert unchanged_folders.pop().endswith("/order_day=2024-03-12")
    after.read(ORDERS_BY_DAY).where("order_day = DATE '2024-03-12'").explain()
    assert "PartitionFilters: [isnotnull(order_day" in capsys.readouterr().out


@pytest.fixture(scope="module")
def adopted(spark, tmp_path_factory):
    t1 = timestamp_at("01:00")
    t2 = timestamp_at("02:00")
    legacy_rows = {
        H_USER: [("user-b", "u1", t1, "legacy"), ("user-a", "u1", t2, "legacy")],
        H_ORDER: [("order", 7, t1, t1, "legacy")],
        L_ORDER_USER: [
            ("link", "order", "user-b", t2, "legacy"),
            ("lost", "order", "user-a", t1, "legacy"),
        ],
        S_USER_NAMES: [
            ("name-a", "user-b", "Brief", "ann", "legacy", t2, t2 - SECOND),
            ("name-b", "user-b", "Stale", "ann", "legacy", t1, OPEN_END),
            ("name-c", "user-b", "Current", "ann", "legacy", t2, OPEN_END),
        ],
    }
    with Layer(
        spark, str(tmp_path_factory.mktemp("vault")), vault.TABLES
    ).begin() as load:
        migrate_tables(
            load,
            {
                table: make_table_df(spark, table, rows)
                for table, rows in legacy_rows.items()
            },
        )
        return load.commit()


def test_migration_preserves_keys_and_versions_and_quarantines_orphans_and_duplicates(
    adopted,
):
    assert_rows(
        vault.with_business_keys(adopted, L_ORDER_USER).select("order_id", "user_id"),
        [(7, "u1")],
    )
    assert_rows(
        adopted.read(S_USER_NAMES).select("username"), [("Brief",), ("Current",)]
    )
    quarantined_df = adopted.read(UNADOPTED_ROWS)
    assert_rows(
        quarantined_df.select("row_pk", "reason", "kept_pk"),
        [
            ("user-a", "duplicate", "user-b"),
            ("lost", "orphan", None),
            ("name-b", "duplicate", "name-c"),
        ],
    )
    assert (
        '"username":"Stale"'
        in quarantined_df.where("row_pk = 'name-b'").first().content
    )
    assert vault.loaded_until(adopted) == timestamp_at("02:00")


def test_incremental_load_extends_migrated_history_using_legacy_keys(spark, adopted):
    with adopted.layer.begin() as load:
        vault.load_orders(
            load,
            make_df(
                spark,
                ENRICHED_ORDER_SCHEMA,
                [make_enriched_order(1, "12:00", order_id=7)],
            ),
        )
        assert_rows(
            load.after.read(L_ORDER_USER).select(*L_ORDER_USER.key),
            [("order", "user-b")],
        )
        assert_rows(
            load.after.read(S_USER_NAMES)
            .where("h_user_pk = 'user-b'")
            .select("username", "end_dt"),
            [
                ("Brief", timestamp_at("01:59:59")),
                ("Current", timestamp_at("11:59:59")),
                ("Ann", OPEN_END),
            ],
        )


@pytest.mark.parametrize(
    ("table", "row", "rule"),
    [
        (
            S_USER_NAMES,
            ("new", "user-b", "B", "b", "x", timestamp_at("03:00"), OPEN_END),
            "unique h_user_pk, end_dt",
        ),
        (
            S_USER_NAMES,
            (
                "name-c",
                "user-b",
                "B",
                "b",
                "x",
                timestamp_at("03:00"),
                timestamp_at("04:00"),
            ),
            "unique hk_user_names_pk",
        ),
        (
            S_USER_NAMES,
            ("new", "user-a", "B", "b", "x", timestamp_at("03:00"), OPEN_END),
            "key in h_user",
        ),
        (H_USER, ("new", "u1", timestamp_at("03:00"), "x"), "unique user_id"),
    ],
)
def test_constraints_are_checked_against_previously_loaded_rows(
    adopted, table, row, rule
):
    with pytest.raises(ConstraintViolation) as exc_info:
        append(adopted.layer, {table: [row]}, certified=True)
    assert exc_info.value.violations == {f"{table.name}: {rule}": 1}


def test_topic_publishes_batches_atomically(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    batch_df = make_df(spark, MESSAGE_SCHEMA, make_topic_rows(["a", "b"]))
    with pytest.raises(Exception, match="made-up failure"):
        topic.publish(
            spark.range(0, 8, 1, 8).selectExpr(
                "if(id = 7, raise_error('made-up failure'), 'x') AS body"
            )
        )
    assert topic.read().isEmpty()
    topic.publish(batch_df)
    assert_rows(topic.read(), batch_df.collect())


def test_backlog_is_streamed_in_bounded_micro_batches_in_arrival_order(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), trigger_bytes=1)
    micro_batches = []
    topic.publish_in_order(
        make_df(spark, MESSAGE_SCHEMA, make_topic_rows(["a"] * 40)[::-1]), file_cnt=5
    )
    writer = topic.stream().writeStream.foreachBatch(
        lambda batch_df, _: micro_batches.append(sorted(batch_df.collect()))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert len(micro_batches) == 5
    assert [row.arrival for batch in micro_batches for row in batch] == list(
        range(1, 41)
    )


def test_kafka_round_trip_preserves_key_body_arrival_and_batch_ts(spark):
    producer_df = kafka.to_records(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            [(77, timestamp_at("01:00"), timestamp_at("01:00"), "5", '{"a": "Чай"}')],
        )
    )
    consumer_df = producer_df.selectExpr(
        "*",
        "3 AS partition",
        "2L AS offset",
        "TIMESTAMP '2024-03-10 02:30:00.000001Z' AS timestamp",
    )
    assert_rows(
        kafka.from_records(consumer_df).select("batch_ts"), [(timestamp_at("01:00"),)]
    )
    headerless_df = consumer_df.selectExpr(
        "* EXCEPT (headers)", "slice(headers, 1, 0) AS headers"
    )
    assert_rows(
        kafka.from_records(consumer_df.unionByName(headerless_df)).drop("batch_ts"),
        [
            (arrival, timestamp_at("02:30:00.000001"), "5", '{"a": "Чай"}')
            for arrival in (77, 2 * kafka.MAX_PARTITIONS + 3)
        ],
    )
