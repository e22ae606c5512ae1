"""Tests for the shuffle volume and output size of loads. All orders, names and texts are synthetic."""

import pytest
from pyspark.sql.functions import col, expr

from larder.functions.keys import pack_keys, unpack_keys
from larder.operators import constraints
from larder.operators.constraints import ConstraintViolation, Unique
from larder.operators.joins import KeySet, lookup
from larder.operators.picking import with_row_id
from larder.plans import marts, model, staging, vault
from larder.plans.documents import Documents
from larder.plans.enrichment import look_up_orders
from larder.plans.inherited import migrate_tables
from larder.plans.warehouse import Warehouse
from larder.schemas import ENRICHED_ORDER_SCHEMA, INPUT_SCHEMAS
from larder.sources import inputs
from larder.sources.files import stored
from larder.sources.layer import Layer, Table
from tests.builders import (
    RESTAURANTS,
    USERS,
    timestamp_at,
    make_df,
    make_enriched_order,
)
from tests.comparing import assert_rows, measure_shuffle_bytes


def test_unique_check_shuffles_valid_keys_once_as_single_hash(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 2).selectExpr("md5(string(id)) AS code")
    checks = [(df, [Unique("code", ("code",), df)])]
    assert (
        measure_shuffle_bytes(
            spark, lambda: constraints.enforce_constraints(checks), tmp_path
        )
        < 20 * 50_000
    )


def test_only_current_versions_of_different_rows_violate_unique_constraint(spark):
    versions_df = make_df(
        spark,
        "id int, code string, current boolean",
        [(1, "a", False), (1, "a", True), (2, "a", False)],
    )

    def enforce_unique(df):
        constraints.enforce_constraints(
            [(df, [Unique("code", ("code",), versions=(versions_df, ("id",)))])]
        )

    enforce_unique(versions_df.where("current"))
    with pytest.raises(ConstraintViolation, match=r"code \(1\)"):
        enforce_unique(versions_df.where("current OR id = 2"))


def test_inexact_key_set_over_broadcast_limit_uses_range_filter(spark):
    keys = KeySet(spark.range(1000, 1600, 2), "id", max_broadcast_bytes=1, exact=False)
    assert_rows(keys.restrict(spark.range(2000)), [(key,) for key in range(1000, 1599)])


def test_repartitions_only_scans_that_leave_cores_idle(spark):
    num_cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(0, 100 * num_cores, 1, num_cores)
    assert inputs.repartition_small_scan(balanced_df) is balanced_df
    assert (
        inputs.repartition_small_scan(balanced_df.where("id < 100"))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == num_cores
    )


def long_text_sql(seed_col):
    """Return a SQL expression for 2,048 poorly compressible characters derived from `seed_col`."""
    return f"array_join(transform(sequence(1, 16), part -> sha2(concat({seed_col}, '-', part), 512)), '')"


def generate_closed_orders(spark, count, **overrides):
    """Generate closed orders, each with three products and a distinct user.

    `overrides` maps payload fields to the SQL expressions that replace them.
    """
    template_df = make_df(
        spark,
        ENRICHED_ORDER_SCHEMA,
        [make_enriched_order(0, "12:00", products=("p1", "p2", "p3"))],
    )
    payload = col("payload").withField("user.id", expr("concat('u', arrival)"))
    for name, sql_expr in overrides.items():
        payload = payload.withField(name, expr(sql_expr))
    messages_df = template_df.withColumn(
        "arrival", expr(f"explode(sequence(1L, {count}L))")
    )
    return messages_df.withColumns({"object_id": col("arrival"), "payload": payload})


def test_key_packing_round_trips_any_key(spark):
    uuid = "00ff10ab-0000-4c1d-9e2f-0123456789ab"
    other_keys = [
        uuid.upper(),
        uuid.replace("-", ""),
        f"{uuid}\n",
        "sixteen letters!",
        "",
        " ",
        "ключ",
    ]
    packed_df = pack_keys(
        make_df(
            spark,
            "key string, text string",
            [(key, key) for key in (uuid, *other_keys, None)],
        ),
        "key",
    )
    assert_rows(packed_df.where("length(key) <= 16").select("text"), [(uuid,)])
    assert_rows(
        unpack_keys(packed_df, "key"), [(key, key) for key in (uuid, *other_keys, None)]
    )


def test_vault_load_does_not_shuffle_full_messages(spark, tmp_path):
    items_sql = f"array(struct('p1' AS id, {long_text_sql('arrival')} AS name, 'Soup' AS category))"
    orders_df = generate_closed_orders(spark, 1000, order_items=items_sql)
    with Warehouse(spark, str(tmp_path)).vault.begin() as load:
        tables = vault.with_hubs(model.L_ORDER_PRODUCT)
        assert (
            measure_shuffle_bytes(
                spark, lambda: vault.load_orders(load, orders_df, tables), tmp_path
            )
            < 500 * 1000
        )
        assert load.after.read(model.L_ORDER_PRODUCT).count() == 1000


def test_staging_upsert_does_not_shuffle_new_order_messages(
    spark, tmp_path, eager_skew_handling
):
    columns = {
        "object_id": expr("arrival % 400"),
        "message": expr(long_text_sql("arrival")),
    }
    with Warehouse(spark, str(tmp_path)).staging.begin() as load:
        orders_df = load.keep(
            with_row_id(
                generate_closed_orders(spark, 1000).withColumns(columns).repartition(3)
            )
        )
        assert (
            measure_shuffle_bytes(
                spark, lambda: staging.upsert_orders(load, orders_df), tmp_path
            )
            < 200 * 1000
        )
        assert_rows(
            load.after.read(model.ORDER_EVENTS).select("arrival"),
            [(arrival,) for arrival in range(601, 1001)],
        )


def test_lookups_do_not_shuffle_item_names(spark, tmp_path, eager_skew_handling):
    items_sql = f"transform(array('p3', 'p9', 'p1', 'p3'), id -> struct(id AS id, {long_text_sql('arrival')} AS name))"
    orders_df = stored(
        generate_closed_orders(spark, 1000, order_items=items_sql), "orders"
    )
    users_df = make_df(spark, INPUT_SCHEMAS["user_docs"], USERS)
    result_df = look_up_orders(
        orders_df,
        Documents(
            users_df, make_df(spark, INPUT_SCHEMAS["restaurant_docs"], RESTAURANTS)
        ),
    )
    assert measure_shuffle_bytes(spark, result_df.collect, tmp_path) < 500 * 1000
    assert_rows(
        result_df.where("arrival IN (2, 3)").select(
            "user_name", "user_found", "categories", "unknown_item_cnt"
        ),
        [
            (name, bool(name), ["Drink", None, "Soup", "Drink"], 1)
            for name in ("Bo", None)
        ],
    )


def test_migration_shuffles_keys_but_not_attributes(
    spark, tmp_path, eager_skew_handling
):
    timestamp_sql = "TIMESTAMP_NTZ '2024-01-01 00:00:00'"
    products_df = spark.range(998).selectExpr(
        "concat('key', id)", "concat('p', id)", timestamp_sql, "'legacy'"
    )
    names_df = spark.range(1000).selectExpr(
        "concat('name', id)",
        "concat('key', id % 999)",
        long_text_sql("id"),
        "'legacy'",
        timestamp_sql,
        timestamp_sql,
    )
    tables = {model.H_PRODUCT: products_df, model.S_PRODUCT_NAMES: names_df}
    tables = {table: df.toDF(*table.columns) for table, df in tables.items()}
    with Warehouse(spark, str(tmp_path)).vault.begin() as load:
        assert (
            measure_shuffle_bytes(spark, lambda: migrate_tables(load, tables), tmp_path)
            < 1000 * 1000
        )
        rejected_df = load.after.read(model.UNADOPTED_ROWS).select(
            "row_pk", "reason", "kept_pk"
        )
        assert_rows(
            rejected_df,
            [("name998", "orphan", None), ("name999", "duplicate", "name0")],
        )


def test_mart_rebuild_shuffles_few_bytes_per_purchase(
    spark, tmp_path, eager_skew_handling
):
    item_sql = "struct(string((arrival * 7 + i * 31) % 997) AS id, 'Tea' AS name, 'Drink' AS category)"
    items_sql = f"transform(sequence(0, 9), i -> {item_sql})"
    warehouse = Warehouse(spark, str(tmp_path))
    mart = model.USER_PRODUCT_COUNTERS
    with warehouse.vault.begin() as load:
        vault.load_orders(
            load,
            generate_closed_orders(spark, 2000, order_items=items_sql),
            marts.required_vault_tables(mart),
        )
        vault_snapshot = load.commit()
    with warehouse.marts.begin() as load:
        assert (
            measure_shuffle_bytes(
                spark,
                lambda: marts.rebuild(
                    load, vault_snapshot, timestamp_at("12:00"), [mart]
                ),
                tmp_path,
            )
            < 160 * 20_000
        )
        assert_rows(
            load.after.read(mart).groupBy("product_name", "order_cnt").count(),
            [("Tea", 1, 20_000)],
        )


def test_lookup_has_low_shuffle_overhead_over_plain_join(
    spark, tmp_path_factory, eager_skew_handling
):
    df = spark.range(0, 50_000, 1, 2)
    lookup_df = spark.range(0, 50_000, 2, 2)
    join_bytes, lookup_bytes = (
        measure_shuffle_bytes(spark, joined_df.count, tmp_path_factory.mktemp("events"))
        for joined_df in (df.join(lookup_df, "id"), lookup(df, lookup_df, ["id"]))
    )
    assert lookup_bytes < 1.5 * join_bytes


def test_keys_have_low_storage_overhead(spark, tmp_path):
    table = Table("keys", {"code": "string"}, key=("code",))
    with Layer(spark, str(tmp_path), [table]).begin() as load:
        load.append(
            table, spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS code")
        )
        assert sum(load.after.folders_of(table).values()) < 20 * 20_000
