"""The warehouse, stored under a single root directory, and the batch jobs that span its layers."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import instant
from larder.operators.joins import union_all
from larder.plans import certification, marts, staging, vault
from larder.plans.documents import Documents, DocumentStore
from larder.plans.model import MARTS, ORDER_EVENTS, VAULT_TABLES
from larder.session import run_concurrently
from larder.sources.inputs import default_trigger_bytes
from larder.sources.layer import Layer, Table
from larder.sources.topics import FolderTopic, Topic

_RELEASED = "released_from_quarantine"
_ORDER_TO_EVENT_SIZE_RATIO = 3


class Warehouse:
    """Three layers (`stg`, `dds`, `cdm`) and the two topics that connect them.

    By default, the topics are directories alongside the layers. `trigger_bytes` limits how much the vault
    job reads from its directory per trigger, and the mart job reads events for roughly as many orders.
    Both limits are rounded up to whole upstream batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        enriched: Topic | None = None,
        closed: Topic | None = None,
        trigger_bytes: int | None = None,
    ):
        self.spark = spark
        self.staging = Layer(spark, f"{path}/stg", staging.TABLES)
        self.vault = Layer(spark, f"{path}/dds", vault.TABLES)
        self.marts = Layer(spark, f"{path}/cdm", marts.TABLES)
        order_bytes = trigger_bytes or default_trigger_bytes(spark)
        event_bytes = -(-order_bytes // _ORDER_TO_EVENT_SIZE_RATIO)
        self.enriched = enriched or FolderTopic(
            spark, f"{path}/topics/enriched_orders", trigger_bytes=order_bytes
        )
        self.closed = closed or FolderTopic(
            spark, f"{path}/topics/closed_orders", trigger_bytes=event_bytes
        )

    @property
    def layers(self) -> dict[str, Layer]:
        return {"stg": self.staging, "dds": self.vault, "cdm": self.marts}

    def create(self) -> Warehouse:
        """Create the layers and their tables if they do not exist."""
        for layer in self.layers.values():
            layer.create()
        return self

    def register_views(self) -> None:
        """Register the current snapshot of every table as a temporary view, e.g. `dds_h_order`."""
        for prefix, layer in self.layers.items():
            snapshot = layer.snapshot()
            for table in layer.tables:
                snapshot.read(table).createOrReplaceTempView(f"{prefix}_{table.name}")

    def counters(self, mart: Table) -> DataFrame:
        """Read a mart, replacing hub keys with business IDs."""
        # Read the mart first: the vault commits before it, so a later vault snapshot has every key it references.
        mart_df = self.marts.read(mart)
        return marts.with_business_ids(self.vault.snapshot(), mart_df)

    def audit(self) -> DataFrame:
        """Check all rows of the seventeen certified tables against their declared rules and return the results."""
        certified_tables = {
            self.staging: [ORDER_EVENTS],
            self.vault: VAULT_TABLES,
            self.marts: MARTS,
        }
        return union_all(
            certification.audit(layer.snapshot(), tables)
            for layer, tables in certified_tables.items()
        )

    def backfill(
        self, messages: DataFrame, documents: DocumentStore, strict: bool = False
    ) -> None:
        """Load an archive of raw messages through all three layers and recompute counters for all its users.

        The backfill is idempotent, so a failed run can safely be retried.
        """
        with self.create().staging.begin() as load:
            accepted = staging.load_messages(load, messages, documents, strict)
            load.commit()
            self._load_as_one_batch(
                accepted,
                last_batch_time(messages),
                recount=vault.filter_usable_messages(accepted),
            )

    def backfill_enriched(self, orders: DataFrame) -> None:
        """Load an archive of typed, enriched messages as the vault and mart jobs would load a single batch."""
        self.create()._load_as_one_batch(
            orders,
            last_batch_time(orders),
            recount=vault.filter_closed_messages(orders),
        )

    def retry_quarantine(self, documents: Documents) -> None:
        """Retry the quarantined lookup misses with newer documents, and forward those that get staged."""
        self._forward_released()
        with self.staging.begin() as load:
            staging.forward(load, staging.retry_quarantine(load, documents))
            load.progress[_RELEASED] = load.outbox
            load.commit()
        self._forward_released()

    def rebuild_marts(self, as_of: datetime | None = None) -> None:
        """Fully recompute and replace both marts. `as_of` defaults to the vault's latest load time."""
        vault_snapshot = self.vault.snapshot()
        with self.marts.begin() as load:
            marts.rebuild(
                load, vault_snapshot, as_of or vault.loaded_until(vault_snapshot)
            )
            load.commit()

    def _forward_released(self) -> None:
        """Deliver the outbox committed by a retry, including one left by a run that crashed before delivery."""
        with self.staging.begin() as load:
            if outbox := load.progress.pop(_RELEASED, None):
                self.enriched.deliver(outbox)
                load.commit(even_if_empty=True)

    def _load_as_one_batch(
        self, orders: DataFrame, batch_time: datetime | None, recount: DataFrame
    ) -> None:
        if batch_time is None:
            return
        with self.vault.begin() as load:
            # Satellite history requires strictly increasing load times.
            last_load_time = vault.loaded_until(load.before)
            load_time = (
                last_load_time + timedelta(seconds=1)
                if last_load_time and last_load_time >= batch_time
                else batch_time
            )
            batch = orders.withColumn("batch_ts", instant(load_time))
            run_concurrently(
                self.spark,
                [
                    partial(vault.load_orders, load, batch),
                    partial(vault.quarantine, load, batch),
                ],
            )
            vault_snapshot = load.commit()
        timestamp_columns = {
            "as_of": instant(batch_time),
            "known_at": instant(load_time),
        }
        with self.marts.begin() as load:
            marts.recount(
                load,
                vault_snapshot,
                recount.selectExpr("payload.user.id AS user_id").withColumns(
                    timestamp_columns
                ),
            )
            load.commit()


def last_batch_time(messages: DataFrame) -> datetime | None:
    """Return the maximum `batch_ts`, or None if there are no messages."""
    return messages.agg(F.max("batch_ts")).first()[0]
