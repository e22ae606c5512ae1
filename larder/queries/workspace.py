"""Shared query helpers for reading inputs and creating scratch storage in the shared work directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.times import format_timestamp
from larder.plans import vault
from larder.plans.decoding import decode
from larder.plans.documents import Documents
from larder.plans.enrichment import validate_and_enrich
from larder.plans.model import VaultTable
from larder.plans.warehouse import Warehouse
from larder.schemas import MESSAGE_SCHEMA
from larder.session import new_work_dir
from larder.sources import inputs
from larder.sources.files import stored
from larder.sources.layer import Layer, Snapshot, Table
from larder.sources.topics import FolderTopic


def read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic, repartitioning small inputs so that parsing uses all cores."""
    return inputs.repartition_small_scan(inputs.read(spark, data_dir, "order_messages"))


def read_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw message with its validation result and enriched payload."""
    return validate_and_enrich(
        stored(decode(read_raw_messages(spark, data_dir)), "decoded"),
        Documents.read(spark, data_dir),
    )


def build_vault(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[VaultTable],
    extra_tables: Sequence[Table] = (),
) -> Snapshot:
    """Load all batches of the enriched topic into the given tables and their hubs, in a new vault."""
    tables = vault.with_hubs(*tables)
    with new_layer(spark, [*tables, *extra_tables]).begin() as transaction:
        vault.load_orders(
            transaction, inputs.read(spark, data_dir, "enriched_orders"), tables
        )
        return transaction.commit()


def new_warehouse(spark: SparkSession, trigger_bytes: int | None = None) -> Warehouse:
    return Warehouse(
        spark, new_work_dir(spark, "warehouse"), trigger_bytes=trigger_bytes
    ).create()


def new_layer(spark: SparkSession, tables: Sequence[Table]) -> Layer:
    return Layer(spark, new_work_dir(spark, "layer"), tables)


def new_topic(
    spark: SparkSession, schema: str = MESSAGE_SCHEMA, trigger_bytes: int | None = None
) -> FolderTopic:
    return FolderTopic(spark, new_work_dir(spark, "topic"), schema, trigger_bytes)


def with_validity_as_text(versions: DataFrame) -> DataFrame:
    """Format `start_dt` and `end_dt` as strings, since the open-end sentinel exceeds the pandas timestamp range."""
    return versions.withColumns(
        {name: format_timestamp(col(name)) for name in ("start_dt", "end_dt")}
    )
