"""Test loads, monitors and reports on random messages with ties, nulls and out-of-order batches."""

import random

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence

from larder.plans import marts, vault
from larder.plans.certification import row_counts
from larder.plans.model import (
    USER_CATEGORY_COUNTERS,
    USER_PRODUCT_COUNTERS,
    VAULT_TABLES,
    Hub,
    Satellite,
)
from larder.plans.warehouse import Warehouse
from larder.queries import (
    audits,
    audits_sql,
    monitors_sql,
    reports,
    reports_sql,
    staging,
    staging_sql,
    tables,
    tables_sql,
    vault_sql,
)
from larder.queries.vault import load_s_order_status, revenue_restatements
from larder.schemas import ENRICHED_ORDER_SCHEMA
from larder.sources import inputs
from larder.sources.compaction import compact
from larder.streaming import order_monitors as monitors
from tests.builders import (
    OPEN_END,
    SECOND,
    timestamp_at,
    make_df,
    make_enriched_order,
    generate_random_orders,
    write_inputs,
)
from tests.comparing import assert_matches_sql, assert_rows, measure_rows_scanned
from tests.row_by_row import RowByRowWarehouse


def load_vault(warehouse, messages):
    with warehouse.vault.begin() as txn:
        vault.load_orders(txn, messages)
        txn.commit()


def load_marts(warehouse, messages):
    with warehouse.marts.begin() as txn:
        requests = marts.decode_events(vault.build_closed_events(messages)).selectExpr(
            "payload.user_id", "batch_ts AS as_of"
        )
        marts.recount(txn, warehouse.vault.snapshot(), requests)
        txn.commit()


def read_with_business_keys(snapshot, table):
    df = vault.with_business_keys(snapshot, table)
    if isinstance(table, Hub):
        return df.drop(table.pk, "load_src")
    value_columns = (
        [*table.attributes, "start_dt", "end_dt"]
        if isinstance(table, Satellite)
        else ["load_dt"]
    )
    return df.select(*(hub.business_key for hub in table.parents), *value_columns)


@pytest.mark.parametrize(("seed", "batches_per_load"), [(1, [6]), (2, [1, 3, 2])])
def test_any_batch_grouping_matches_row_by_row_load(
    spark, tmp_path, seed, batches_per_load
):
    messages = generate_random_orders(seed)
    batch_timestamps = iter(sorted({message["batch_ts"] for message in messages}))
    groups = [
        {next(batch_timestamps) for _ in range(size)} for size in batches_per_load
    ]
    batch_dfs = [
        make_df(
            spark,
            ENRICHED_ORDER_SCHEMA,
            [m for m in messages if m["batch_ts"] in group],
        )
        for group in groups
    ]

    # Load the marts after the vault is fully loaded and compacted to force point-in-time counts.
    warehouse = Warehouse(spark, str(tmp_path))
    for batch_df in batch_dfs:
        load_vault(warehouse, batch_df)
    compact(warehouse.vault, max_folders=1)
    for batch_df in batch_dfs:
        load_marts(warehouse, batch_df)
    assert_matches_row_by_row(warehouse, messages)


def test_single_user_recount_scans_small_fraction_of_vault(
    spark, tmp_path, many_slices
):
    template = make_df(
        spark,
        ENRICHED_ORDER_SCHEMA,
        [make_enriched_order(0, "12:00", products=("p1", "p2", "p3"))],
    )
    messages = template.withColumn(
        "arrival", explode(sequence(lit(0), lit(39_999)))
    ).repartition(8)
    payload = col("payload").withField("user.id", expr("concat('u', arrival % 8000)"))
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.vault.begin() as txn:
        orders = messages.withColumns({"object_id": col("arrival"), "payload": payload})
        vault.load_orders(
            txn, orders, marts.required_vault_tables(USER_CATEGORY_COUNTERS)
        )
        snapshot = txn.commit()

    request = make_df(
        spark, "user_id string, as_of timestamp_ntz", [("u77", timestamp_at("12:00"))]
    )
    with warehouse.marts.begin() as txn:
        rows_scanned = measure_rows_scanned(
            spark,
            lambda: marts.recount(txn, snapshot, request, [USER_CATEGORY_COUNTERS]),
            tmp_path,
        )
        txn.commit()
    assert_rows(
        warehouse.counters(USER_CATEGORY_COUNTERS),
        [("u77", "Soup", 5), ("u77", "Drink", 5)],
    )
    # The order link and status tables contain 200,000 rows.
    assert 0 < rows_scanned < 10_000


def assert_matches_row_by_row(warehouse, messages):
    snapshot = warehouse.vault.snapshot()
    expected = RowByRowWarehouse(messages)
    for table in VAULT_TABLES:
        assert_rows(read_with_business_keys(snapshot, table), expected.rows(table.name))
    assert_rows(
        row_counts(snapshot, VAULT_TABLES),
        [(t.name, len(expected.rows(t.name))) for t in VAULT_TABLES],
    )
    expected_counters = {
        USER_PRODUCT_COUNTERS: expected.product_counters,
        USER_CATEGORY_COUNTERS: expected.category_counters,
    }
    for mart, rows in expected_counters.items():
        assert len(rows) > 30
        assert_rows(
            warehouse.counters(mart), [(*key, *values) for key, values in rows.items()]
        )


def test_status_after_open_end_date_does_not_block_load(spark, tmp_path):
    message = next(
        m
        for m in generate_random_orders(seed=1)
        if RowByRowWarehouse([m]).rows("h_order")
    )
    message["payload"]["statuses"] = [
        {"status": "OPEN", "dttm": timestamp_at("01:00")},
        {"status": "X", "dttm": OPEN_END + SECOND},
    ]
    statuses = load_s_order_status(
        spark, write_inputs(tmp_path, enriched_orders=[message])
    )
    assert_rows(
        statuses.select("status", "end_dt"), [("X", "4000-01-01 00:00:00.000000")]
    )


MONITORS = {
    monitors.hourly_closed_job: (
        lambda s: s.read(monitors.HOURLY_CLOSED_ORDERS),
        monitors_sql.HOURLY_CLOSED_ORDERS,
    ),
    monitors.restaurant_totals_job: (
        lambda s: s.read(monitors.RESTAURANT_TOTALS),
        monitors_sql.RESTAURANT_TOTALS,
    ),
    monitors.close_latency_job: (
        lambda s: s.read(monitors.CLOSE_LATENCIES),
        monitors_sql.CLOSE_LATENCIES,
    ),
    monitors.unfinished_orders_job: (
        monitors.stalled_orders,
        monitors_sql.STALLED_ORDERS,
    ),
    monitors.user_sessions_job: (
        lambda s: s.read(monitors.USER_SESSIONS),
        monitors_sql.USER_SESSIONS,
    ),
}


@pytest.mark.parametrize("monitor", MONITORS)
def test_monitor_matches_sql_after_each_batch_and_restart(spark, tmp_path, monitor):
    read_result, sql = MONITORS[monitor]
    messages = generate_random_orders(seed=3)
    random.Random(3).shuffle(messages)
    for batch in (messages[:25], messages[25:40], messages[40:]):
        input_dir = write_inputs(tmp_path / "input", enriched_orders=batch)
        state = monitor(
            inputs.stream(spark, input_dir, "enriched_orders"), str(tmp_path / "state")
        ).catch_up()
        assert_matches_sql(read_result(state), sql, input_dir)


REPORTS = {
    staging.load_order_events: staging_sql.STAGING_CHANGE_COUNTS,
    revenue_restatements: vault_sql.RESTATEMENTS,
    tables.sink_orders_by_day: tables_sql.DAILY_ORDER_TOTALS,
    audits.message_lateness_profile: audits_sql.LATENESS_PROFILE,
    audits.late_overwrite_audit: audits_sql.LATE_OVERWRITES,
    audits.closed_status_mismatch: audits_sql.CLOSED_MISMATCHES,
    audits.stale_link_audit: audits_sql.STALE_LINKS,
    reports.sort_counters: reports_sql.LEADERBOARD,
    reports.user_favourite_categories: reports_sql.FAVOURITE_CATEGORIES,
    reports.top_products_per_category: reports_sql.TOP_PRODUCTS,
    reports.restaurant_daily_revenue: reports_sql.DAILY_REVENUE,
    reports.user_spend_summary: reports_sql.SPEND_SUMMARY,
    reports.status_transition_times: reports_sql.TRANSITION_TIMES,
    reports.orders_in_status_hourly: reports_sql.HOURLY_STATUS_COUNTS,
}


@pytest.mark.parametrize("query", REPORTS)
def test_report_matches_sql(spark, tmp_path, many_slices, query):
    input_dir = write_inputs(
        tmp_path, enriched_orders=generate_random_orders(seed=4, count=1500)
    )
    assert_matches_sql(query(spark, input_dir), REPORTS[query], input_dir)
