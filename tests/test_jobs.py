"""End-to-end tests of the staging, vault and mart jobs on handcrafted data, including failure and recovery."""

import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from larder import cli
from larder.plans import model, staging, vault
from larder.plans.warehouse import Warehouse
from larder.queries import monitors_sql
from larder.schemas import MESSAGE_SCHEMA
from larder.sources import inputs
from larder.sources.compaction import MAX_FOLDERS
from larder.sources.layer import Layer, Table
from larder.sources.topics import FolderTopic
from larder.streaming import drills, topic_monitors
from larder.streaming.runner import StreamJob, make_topic_publisher
from tests.builders import (
    MENU,
    OPEN_END,
    RESTAURANTS,
    USERS,
    timestamp_at,
    make_df,
    make_raw_order,
    make_topic_rows,
    write_inputs,
)
from tests.comparing import assert_matches_sql, assert_rows

SOUP_ORDER = make_raw_order(
    1, items=[("p1", "Borscht"), ("p1", "Borscht"), ("p2", "Ramen")]
)
OPEN_LUNCH_ORDER = make_raw_order(
    2,
    items=[("p1", "Borscht"), ("p3", "Чай")],
    timeline=[("OPEN", "11:00")],
    cost=12.5,
    payment=0,
)
CLOSED_LUNCH_ORDER = make_raw_order(
    2,
    items=[("p1", "Red borscht"), ("p3", "Чай")],
    timeline=[("OPEN", "11:00"), ("CLOSED", "12:30")],
    cost=12.5,
    payment=12.5,
)
EMPTY_ORDER = make_raw_order("3", user="u2", items=[])
PING_MESSAGE = {"object_id": 1, "object_type": "ping"}


class CliHarness:
    """Test harness that runs CLI commands against an input directory and a warehouse."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.input = write_inputs(
            folder / "input",
            user_docs=USERS,
            restaurant_docs=RESTAURANTS,
            document_writes=[],
        )
        self.path = str(folder / "warehouse")
        self.warehouse = Warehouse(spark, self.path)

    def receive(self, batch_time, first_arrival, *bodies):
        write_inputs(
            self.input,
            order_messages=make_topic_rows(bodies, batch_time, first_arrival),
        )

    def messages(self):
        return inputs.stream(self.spark, self.input, "order_messages")

    def command(self, *args):
        cli.main([*args, "--warehouse", self.path], self.spark)

    def run(self, *args):
        self.command("run", *args, "--once", "--input", self.input)

    def load_numbers(self):
        return [layer.snapshot().load_no for layer in self.warehouse.layers.values()]

    def table_folders(self):
        return {
            path
            for path in Path(self.path).glob("*/*/*")
            if path.parent.name != "_checkpoint"
        }

    def sql(self, statement):
        self.warehouse.register_views()
        return self.spark.sql(statement)


@pytest.fixture
def site(spark, tmp_path):
    return CliHarness(spark, tmp_path)


def test_staging_keeps_latest_arrival_with_out_of_order_batches(site):
    site.receive("12:00", 1, OPEN_LUNCH_ORDER)
    site.run("staging")
    initial_folders = site.warehouse.staging.snapshot().folders_of(model.ORDER_EVENTS)
    for arrival, body in [
        (9, dict(reversed(OPEN_LUNCH_ORDER.items()))),
        (5, CLOSED_LUNCH_ORDER),
    ]:
        site.receive("13:00", arrival, body)
        site.run("staging")
    assert (
        site.warehouse.staging.snapshot().folders_of(model.ORDER_EVENTS)
        == initial_folders
    )
    assert site.warehouse.enriched.read().count() == 3


def test_malformed_message_fails_strict_job_and_is_otherwise_quarantined(site):
    # The truncated JSON body is synthetic test data.
    site.receive("12:00", 1, SOUP_ORDER, '{"object_id": 4, "obj')
    with pytest.raises(
        StreamingQueryException, match="'malformed': 1}, first rejected at arrival 2"
    ):
        site.run("staging", "--strict")
    assert site.load_numbers() == [0, 0, 0]
    assert site.warehouse.enriched.read().isEmpty()

    site.run("staging")
    assert_rows(
        site.sql("SELECT body, verdict FROM stg_rejected_messages"),
        [('{"object_id": 4, "obj', "malformed")],
    )
    assert_rows(site.sql("SELECT object_id FROM stg_order_events"), [(1,)])


def test_message_released_from_quarantine_reaches_vault_unless_superseded(site):
    unknown_user_orders = {
        order_id: make_raw_order(order_id, user="u3") for order_id in (1, 7)
    }
    site.receive(
        "12:00",
        1,
        unknown_user_orders[1],
        SOUP_ORDER,
        unknown_user_orders[7],
        make_raw_order(8, user="u3", items=[("p9", "Pie")]),
        make_raw_order(9, user="u4"),
    )
    site.run("staging", "vault")
    writes = [
        (1, timestamp_at("13:00"), "user", "u3", '{"name": "Cy", "login": "cy"}'),
        (2, timestamp_at("13:00"), "user", "u4", "{}"),
    ]
    write_inputs(site.input, document_writes=writes)
    site.command("retry-quarantine", "--input", site.input)
    site.run("vault")

    assert_rows(
        site.warehouse.staging.read(staging.LAST_RETRY).select("arrival", "staged"),
        [(1, False), (3, True), (4, False), (5, True)],
    )
    assert_rows(
        site.sql("SELECT arrival, verdict FROM stg_rejected_messages"),
        [(4, "unknown_product")],
    )
    assert_rows(
        site.sql("SELECT object_id, payload.user.name FROM stg_order_events"),
        [(1, "Ann"), (7, "Cy"), (9, None)],
    )
    assert_rows(
        site.sql("SELECT order_id, load_dt FROM dds_h_order"),
        [(1, timestamp_at("12:00")), (7, timestamp_at("12:00:01"))],
    )
    assert_rows(
        site.sql("SELECT object_id, reason FROM dds_unusable_messages"),
        [(9, "incomplete_user")],
    )


def test_backfill_is_idempotent(site, capsys):
    site.receive("12:00", 1, SOUP_ORDER, OPEN_LUNCH_ORDER, None)
    site.receive("13:00", 5, CLOSED_LUNCH_ORDER)
    for _ in range(2):
        site.command("backfill", "--input", site.input)
        assert site.load_numbers() == [1, 1, 1]
    site.command("check-tables")
    assert "l_order_product: key in h_product: 0 of 4 fail" in capsys.readouterr().out
    assert_rows(
        site.warehouse.counters(model.USER_CATEGORY_COUNTERS),
        [("u1", "Soup", 2), ("u1", "Drink", 1)],
    )


@pytest.mark.parametrize("arrivals", [(9, 5), (5, 9)])
def test_superseded_message_in_separate_trigger_leaves_no_vault_rows(site, arrivals):
    bodies = {
        5: make_raw_order(items=[("p3", "Tea")], payment=11),
        9: make_raw_order(payment=99),
    }
    for arrival in arrivals:
        site.receive("12:00", arrival, bodies[arrival])
        site.run("staging", "vault")
    versions_df = site.warehouse.vault.read(model.S_ORDER_COST).select(
        "payment", "start_dt", "end_dt"
    )
    assert_rows(versions_df, [(99, timestamp_at("12:00"), OPEN_END)])
    assert_rows(
        site.warehouse.vault.read(model.H_PRODUCT).select("product_id"), [("p1",)]
    )


def test_cli_runs_predefined_query_by_name(site):
    cli.main(
        [
            "query",
            "map_menu_categories",
            "--input",
            site.input,
            "--output",
            f"{site.path}/menus",
        ],
        site.spark,
    )
    assert_rows(
        site.spark.read.parquet(f"{site.path}/menus"),
        [("r1", *entry, 1) for entry in MENU.items()],
    )


COPIES = Table("copies", {"arrival": "bigint"}, key=("arrival",))


@pytest.fixture
def copying(spark, tmp_path):
    """Return a job and its sink. The job appends and publishes without deduplicating, exposing replayed batches."""

    def process_batch(load, batch_df):
        load.append(COPIES, batch_df)
        load.send(batch_df)

    source = FolderTopic(spark, str(tmp_path / "in"))
    sink = FolderTopic(spark, str(tmp_path / "out"))
    job = StreamJob(
        "copy",
        source.stream(),
        Layer(spark, str(tmp_path / "layer"), [COPIES]),
        process_batch,
        make_topic_publisher(sink),
    )
    source.publish(make_df(spark, MESSAGE_SCHEMA, make_topic_rows(["first"])))
    job.catch_up()
    source.publish(
        make_df(spark, MESSAGE_SCHEMA, make_topic_rows(["second"], first_arrival=2))
    )
    return job, sink


def fail_before_delivery(job):
    return drills.fail_before_progress(replace(job, publish=None))


@pytest.mark.parametrize(
    ("crash", "stored", "delivered"),
    [
        (drills.fail_before_commit, 1, 1),
        (fail_before_delivery, 2, 1),
        (drills.fail_before_progress, 2, 2),
    ],
)
def test_processes_exactly_once_after_crash_at_any_step(
    copying, crash, stored, delivered
):
    job, sink = copying
    assert crash(job)
    assert (job.layer.read(COPIES).count(), sink.read().count()) == (stored, delivered)
    for _ in range(2):
        assert job.catch_up().load_no == 2
    assert_rows(job.layer.read(COPIES), [(1,), (2,)])
    assert_rows(sink.read().select("body"), [("first",), ("second",)])


@pytest.mark.parametrize(
    ("monitor", "table", "sql"),
    [
        (
            topic_monitors.batch_log_job,
            topic_monitors.BATCH_LOG,
            monitors_sql.BATCH_COUNTS,
        ),
        (
            topic_monitors.deduplication_job,
            topic_monitors.DISTINCT_MESSAGES,
            monitors_sql.DEDUPLICATED_MESSAGES,
        ),
    ],
    ids=["batch log", "deduplication"],
)
def test_stateful_monitors_preserve_state_across_triggers_and_crash(
    site, monitor, table, sql
):
    site.receive("12:00", 20, SOUP_ORDER, "Чай", None)
    site.receive("13:00", 30, SOUP_ORDER, PING_MESSAGE, "")
    site.receive("12:00", 10, "Чай", "чай", SOUP_ORDER)
    reader = site.spark.readStream.schema(MESSAGE_SCHEMA).option(
        "maxFilesPerTrigger", 1
    )
    job = monitor(
        reader.parquet(f"{site.input}/order_messages.parquet"), f"{site.path}/monitor"
    )
    assert drills.fail_before_progress(job)
    snapshot = job.catch_up()
    assert snapshot.load_no == 3
    assert_matches_sql(snapshot.read(table).drop("digest"), sql, site.input)


def test_long_running_job_compacts_small_folders(site):
    for arrival in range(MAX_FOLDERS + 2):
        site.receive("12:00", arrival, PING_MESSAGE)
    reader = site.spark.readStream.schema(MESSAGE_SCHEMA).option(
        "maxFilesPerTrigger", 1
    )
    source_df = reader.parquet(f"{site.input}/order_messages.parquet")
    layer = Layer(site.spark, site.path, [COPIES])
    snapshot = StreamJob(
        "copy", source_df, layer, lambda load, batch_df: load.append(COPIES, batch_df)
    ).catch_up()
    assert len(snapshot.folders_of(COPIES)) == 2
    assert_rows(
        snapshot.read(COPIES), [(arrival,) for arrival in range(MAX_FOLDERS + 2)]
    )


def test_rejects_tables_loaded_by_another_stream(copying):
    job, _ = copying
    with job.layer.begin() as load:
        load.progress["stream"] = {**load.progress["stream"], "id": "another"}
        load.commit(even_if_empty=True)
    with pytest.raises(StreamingQueryException, match="ProgressMismatch"):
        job.catch_up()
