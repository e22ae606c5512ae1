"""The command line: `python -m larder <command> ...`."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from larder.plans.documents import Documents, DocumentStore
from larder.plans.model import MARTS
from larder.plans.warehouse import Warehouse
from larder.queries import catalog
from larder.session import build_session
from larder.sources import inputs
from larder.sources.compaction import compact, find_obsolete_folders
from larder.sources.database import Database
from larder.sources.kafka import KafkaTopic
from larder.streaming.jobs import DEFAULT_INTERVAL, JOB_NAMES, FreeRunning, job_named


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    args.command(spark or build_session(), args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one or more of the streaming jobs."""
    warehouse = _build_warehouse(spark, args)
    documents = DocumentStore(args.input, args.follow_writes) if args.input else None
    messages = _read_raw_messages(spark, args) if "staging" in args.jobs else None
    jobs = [
        job_named(
            name,
            warehouse,
            messages,
            documents,
            args.strict,
            args.reread_staging,
            _build_database(spark, args),
        )
        for name in JOB_NAMES
        if name in args.jobs
    ]
    if args.once:
        for job in jobs:
            job.catch_up()
    else:
        FreeRunning(jobs, args.every).wait()


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an archive of raw messages through all three layers at once."""
    messages = inputs.read(spark, args.input, "order_messages")
    _build_warehouse(spark, args).backfill(
        messages, DocumentStore(args.input, args.follow_writes), args.strict
    )


def retry_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry the quarantined lookup misses against the documents as the write log now has them."""
    documents = Documents.read(spark, args.input).refreshed(
        inputs.read(spark, args.input, "document_writes")
    )
    _build_warehouse(spark, args).retry_quarantine(documents)


def rebuild_marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recount both marts for all users, clearing stale counters."""
    _build_warehouse(spark, args).rebuild_marts(args.as_of)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the database that serves the marts up to date."""
    database = _build_database(spark, args)
    if database is None:
        raise SystemExit('export needs --connections with a "database" entry')
    database.create(MARTS).export(_build_warehouse(spark, args).marts.snapshot(), MARTS)


def compact_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge every table into a single folder."""
    for layer in _build_warehouse(spark, args).layers.values():
        compact(layer, max_folders=1)


def check_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check all stored rows against their tables' rules, and fail if any is broken."""
    report = _build_warehouse(spark, args).audit().orderBy("rule").collect()
    for rule, checked, violations in report:
        print(f"{rule}: {violations} of {checked} fail")
    if any(row.violation_cnt for row in report):
        raise SystemExit(1)


def list_obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the table folders that recent states no longer need, for a retention job to remove."""
    for layer in _build_warehouse(spark, args).layers.values():
        for folder in find_obsolete_folders(layer, args.keep_loads):
            print(folder)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the warehouse with Spark SQL; tables are named like dds_h_order."""
    _build_warehouse(spark, args).register_views()
    _output_result(spark.sql(args.statement), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made load, report, audit or model over a folder of input tables."""
    _output_result(catalog.get_queries_by_name()[args.name](spark, args.input), args)


def _build_parser() -> argparse.ArgumentParser:
    warehouse, validation, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    warehouse.add_argument(
        "--connections",
        type=_json_file,
        default={},
        help="JSON file with Kafka and JDBC settings",
    )
    warehouse.add_argument(
        "--trigger-bytes",
        type=int,
        help="what a job takes from a folder at a time, rounded up",
    )
    validation.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad message instead of quarantining it",
    )
    validation.add_argument(
        "--follow-writes",
        action="store_true",
        help="apply document_writes to the documents",
    )
    output.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are printed",
    )

    parser = argparse.ArgumentParser(
        prog="larder", description="A streaming Data Vault for restaurant orders."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    running = add(run, warehouse, validation)
    running.add_argument("jobs", nargs="+", choices=JOB_NAMES)
    running.add_argument(
        "--input", help="folder with the documents and, without Kafka, order_messages"
    )
    running.add_argument(
        "--every",
        default=DEFAULT_INTERVAL,
        help="timer of each job (default: %(default)s)",
    )
    running.add_argument(
        "--once", action="store_true", help="process what is there now, then stop"
    )
    running.add_argument(
        "--reread-staging",
        action="store_true",
        help="load the vault from staging's current rows",
    )

    querying = add(query, output)
    querying.add_argument(
        "name",
        choices=sorted(catalog.get_queries_by_name()),
        metavar="name",
        help="one of: %(choices)s",
    )
    for reading in (
        add(backfill, warehouse, validation),
        add(retry_quarantine, warehouse),
        querying,
    ):
        reading.add_argument(
            "--input", required=True, help="folder with the input tables"
        )

    add(rebuild_marts, warehouse).add_argument(
        "--as-of", type=datetime.fromisoformat, help="default: the last load"
    )
    add(sql, warehouse, output).add_argument("statement")
    add(export, warehouse)
    add(compact_tables, warehouse)
    add(check_tables, warehouse)
    add(list_obsolete, warehouse).add_argument(
        "--keep-loads", type=int, default=1440, help="default: %(default)s"
    )
    return parser


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    topics = _build_kafka_topic(spark, args, "enriched"), _build_kafka_topic(
        spark, args, "closed"
    )
    return Warehouse(spark, args.warehouse, *topics, args.trigger_bytes)


def _read_raw_messages(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    if topic := _build_kafka_topic(spark, args, "orders"):
        return topic.stream()
    return (
        inputs.stream(spark, args.input, "order_messages", args.trigger_bytes)
        if args.input
        else None
    )


def _build_kafka_topic(
    spark: SparkSession, args: argparse.Namespace, role: str
) -> KafkaTopic | None:
    name = args.connections.get("topics", {}).get(role)
    batch_size = args.connections.get(
        "max_messages_per_trigger", KafkaTopic.max_messages_per_trigger
    )
    return (
        KafkaTopic(spark, name, args.connections["kafka"], batch_size) if name else None
    )


def _build_database(spark: SparkSession, args: argparse.Namespace) -> Database | None:
    return (
        Database(spark, **args.connections["database"])
        if "database" in args.connections
        else None
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
