"""User and restaurant documents used to enrich orders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    max_by,
    posexplode,
    struct,
)

from larder.functions.json_values import with_json_struct
from larder.operators.joins import KeySet
from larder.operators.merge import get_latest_records
from larder.schemas import MENU_SCHEMA
from larder.sources import inputs

_DOCUMENT_SCHEMAS = {
    "user": "name: string, login: string",
    "restaurant": f"name: string, menu: {MENU_SCHEMA}",
}


@dataclass(frozen=True)
class Documents:
    """Lookup tables for `users` (`_id, name, login`) and `restaurants` (`_id, name, menu`), one row per `_id`.

    Versioned documents have one row per `_id` and `batch_ts` instead. In that case each restaurant
    references a `version`, and `menus` holds one menu per referenced version.
    """

    users: DataFrame
    restaurants: DataFrame
    menus: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Documents:
        """Read the snapshot from `user_docs` and `restaurant_docs`."""
        return cls(
            inputs.read(spark, folder, "user_docs"),
            inputs.read(spark, folder, "restaurant_docs"),
        )

    @property
    def scope(self) -> tuple[str, ...]:
        """Join keys between an order and its documents, in addition to the id."""
        return () if self.menus is None else ("batch_ts",)

    @property
    def menu_scope(self) -> tuple[str, ...]:
        """Join keys between a restaurant and its menu, in addition to the id."""
        return () if self.menus is None else ("version",)

    def refreshed(self, write_log: DataFrame) -> Documents:
        """Apply a write log and return the latest version of each document with its `write_seq`."""

        def apply_writes(snapshot: DataFrame, doc_type: str) -> DataFrame:
            return get_latest_records(
                _document_versions(snapshot, write_log, doc_type), ["_id"], "version"
            ).drop("version", "written_at")

        return Documents(
            apply_writes(self.users, "user"),
            apply_writes(self.restaurants, "restaurant"),
        )

    def menu_categories(self) -> DataFrame:
        """Return `restaurant_id, product_id, category, entry_cnt`, using the category of each product's last menu entry."""
        menus = self.restaurants if self.menus is None else self.menus
        return (
            menus.select(
                col("_id").alias("restaurant_id"), *self.menu_scope, posexplode("menu")
            )
            .where("col._id IS NOT NULL")
            .groupBy(
                "restaurant_id", col("col._id").alias("product_id"), *self.menu_scope
            )
            .agg(
                max_by("col.category", "pos").alias("category"),
                count("*").alias("entry_cnt"),
            )
        )


@dataclass(frozen=True)
class DocumentStore:
    """A folder of documents that a streaming job reloads for every batch.

    With `follow_writes`, the folder's `document_writes` log is applied on top of the snapshot.
    """

    folder: str
    follow_writes: bool = False

    def for_orders(self, orders: DataFrame) -> Documents:
        """Load only the documents referenced by `orders`, which should be decoded and materialized.

        Filtering first avoids exploding unrelated menus and parsing unrelated writes.
        """
        spark = orders.sparkSession
        references = {
            doc_type: orders.select(
                col(f"payload.{doc_type}.id").alias("_id"), "batch_ts"
            )
            for doc_type in _DOCUMENT_SCHEMAS
        }
        keys = {
            doc_type: KeySet(references[doc_type], "_id")
            for doc_type in _DOCUMENT_SCHEMAS
        }
        snapshots = {
            doc_type: keys[doc_type].restrict(
                inputs.read(spark, self.folder, f"{doc_type}_docs")
            )
            for doc_type in _DOCUMENT_SCHEMAS
        }
        if not self.follow_writes:
            return Documents(snapshots["user"], snapshots["restaurant"])

        write_log = inputs.read(spark, self.folder, "document_writes").withColumn(
            "_id", col("doc_key")
        )
        versions = {
            doc_type: _document_versions(
                snapshots[doc_type], keys[doc_type].restrict(write_log), doc_type
            )
            for doc_type in _DOCUMENT_SCHEMAS
        }
        users, restaurants = (
            _versions_as_of_batches(
                versions[doc_type].drop("menu"), references[doc_type]
            )
            for doc_type in _DOCUMENT_SCHEMAS
        )
        menus = versions["restaurant"].join(
            restaurants, ["_id", "version"], "left_semi"
        )
        return Documents(users, restaurants, menus)


def parse_document_writes(write_log: DataFrame, doc_type: str) -> DataFrame:
    """Parse writes of `doc_type` into full documents with `write_seq` and `written_at`, dropping malformed ones."""
    writes = with_json_struct(
        write_log.where(col("doc_type") == doc_type),
        "body",
        _DOCUMENT_SCHEMAS[doc_type],
        "document",
    )
    return writes.where("document IS NOT NULL").selectExpr(
        "doc_key AS _id", "document.*", "write_seq", "written_at"
    )


def menu_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the current, added and removed menu products for each restaurant in `after`."""
    product_ids = coalesce(array_distinct(array_compact("menu._id")), array())
    old_ids = coalesce("old_ids", array())
    return (
        after.withColumn("new_ids", product_ids)
        .join(before.select("_id", product_ids.alias("old_ids")), "_id", "left")
        .select(
            col("_id").alias("restaurant_id"),
            "name",
            "write_seq",
            array_size("new_ids").cast("bigint").alias("product_cnt"),
            array_size(array_except("new_ids", old_ids))
            .cast("bigint")
            .alias("added_cnt"),
            array_size(array_except(old_ids, "new_ids"))
            .cast("bigint")
            .alias("removed_cnt"),
        )
    )


def _document_versions(
    snapshot: DataFrame, write_log: DataFrame, doc_type: str
) -> DataFrame:
    """Union the snapshot with the logged writes and add a `version` that sorts in write order, snapshot first."""
    documents = snapshot.unionByName(
        parse_document_writes(write_log, doc_type), allowMissingColumns=True
    )
    return documents.withColumn("version", struct("write_seq"))


def _versions_as_of_batches(versions: DataFrame, references: DataFrame) -> DataFrame:
    """For each `_id, batch_ts` in `references`, return the highest version written at or before `batch_ts`.

    This as-of join uses a union and a window per document, so the row count is the sum of its writes
    and batches rather than their product.
    """
    fields = [
        name
        for name in versions.columns
        if name not in ("_id", "version", "write_seq", "written_at")
    ]
    writes = versions.selectExpr(
        "_id",
        "written_at AS batch_ts",
        f"struct(version, {', '.join(fields)}) AS written",
    )
    timeline = writes.unionByName(
        references.dropna().distinct(), allowMissingColumns=True
    )
    as_of_window = Window.partitionBy("_id").orderBy("batch_ts")
    matched = timeline.withColumn("seen", F.max("written").over(as_of_window)).where(
        "written IS NULL AND seen IS NOT NULL"
    )
    return matched.select("_id", "batch_ts", "seen.*")
