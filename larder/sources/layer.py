"""A layer: a group of Parquet tables that are updated in a single atomic commit.

A load writes only its new and changed rows, each table into a new folder, and then appends one small
entry to the layer's commit log. The entry lists the folders that make up every table, together with
the progress of the job that wrote it. Readers use the latest entry, so they never see a partial
load or the orphaned files of a failed one. Table files are never overwritten or deleted, which also
keeps earlier snapshots readable. A layer supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from larder.functions.keys import unpack_keys
from larder.operators.joins import KeySet, anti_join
from larder.operators.merge import ACTION, INSERTED, OPENED, get_latest_records
from larder.session import configure, run_concurrently
from larder.sources.files import COMPRESSION, Folder, spooled

# Metadata columns on every row: the load that wrote it, and whether its key was new to the table.
LOAD_NO = "_load_no"
IS_NEW = "_is_new"

# Keep pages small, as a page is the smallest unit that Parquet reads for a key lookup.
_PAGE_SETTINGS = {"parquet.page.row.count.limit": "2000"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False)
class Table:
    """The schema, storage layout and constraints of a table.

    Attributes:
        columns: Column names and SQL types.
        key: The primary key columns.
        mutable: Whether rows are upserted by key. If not, the table is insert-only and keys never repeat.
        revised_at: A timestamp column that orders a key's versions. Superseded versions are kept as history.
        live_if: A SQL predicate; a row that fails it is a tombstone for its key.
        partitioned_by: A date or integer partition column.
        clustered: Whether each load's files are range-partitioned by key.
        nullable, unique, non_negative, parents: The constraints that loads must satisfy. Columns not in
            `nullable` are NOT NULL, and a parent's key columns are a foreign key.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    mutable: bool = False
    revised_at: str | None = None
    live_if: str | None = None
    partitioned_by: str | None = None
    clustered: bool = False
    nullable: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    non_negative: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name not in self.key]


class Layer:
    """A group of tables stored under `path` that share a commit log."""

    def __init__(self, spark: SparkSession, path: str, tables: Sequence[Table]):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.tables = tuple(tables)

    def create(self) -> Layer:
        """Create the layer with empty tables if it does not exist."""
        if not self.folder.exists(_log_entry_path(0)):
            Snapshot(self, 0, {table.name: {} for table in self.tables}).record()
        return self

    def snapshot(self, load_no: int | None = None) -> Snapshot:
        """Return the snapshot as of the given load, or the latest one by default."""
        if load_no is None:
            load_no = self._newest_load_no()
        if load_no == 0:
            return Snapshot(self, 0)
        return Snapshot(
            self, load_no, **json.loads(self.folder.read_text(_log_entry_path(load_no)))
        )

    def read(self, table: Table) -> DataFrame:
        """Read the current rows of one table. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().read(table)

    def begin(self) -> Load:
        """Start a load. Use it as a context manager and call `commit` inside the block."""
        return Load(self.create().snapshot())

    def _newest_load_no(self) -> int:
        # Load numbers are contiguous, so an exponential search avoids listing a long log.
        latest, step = 0, 1
        while step:
            if self.folder.exists(_log_entry_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


@dataclass(frozen=True)
class Snapshot:
    """A consistent point-in-time view of all tables in a layer.

    `replaced_at` maps each table to the load that last fully overwrote it, for consumers that
    read it incrementally.
    """

    layer: Layer
    load_no: int
    folders: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)
    replaced_at: Mapping[str, int] = field(default_factory=dict)

    def folders_of(self, table: Table) -> Mapping[str, int]:
        """Return the table's folders, oldest first, with their sizes in bytes."""
        return self.folders.get(table.name, {})

    def partition_folders(self, table: Table, values: Collection[object]) -> list[str]:
        """Return the table's folders for the given partition values."""
        partitions = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        return [
            folder
            for folder in self.folders_of(table)
            if folder.rpartition("=")[2] in partitions
        ]

    def read(self, table: Table, key_filter: KeySet | None = None) -> DataFrame:
        """Read the current rows. Rows outside `key_filter`, a set of values for one key column, may be pruned."""
        folders = list(self.folders_of(table))
        if not table.mutable or len(folders) < (1 if table.revised_at else 2):
            df = self.scan(table, key_filter)
        elif key_filter:
            df = get_latest_rows(table, self.scan(table, key_filter))
        else:
            # Shuffle only the potential updates. The much larger base is just filtered with an anti join.
            if table.revised_at:
                base, updates = (
                    self.scan(table).where(f"{negation} {IS_NEW}")
                    for negation in ("", "NOT")
                )
            else:
                base = self.scan(table, folders=folders[:1])
                updates = self.scan(table, folders=folders[1:])
            df = anti_join(base, updates, table.key).unionByName(
                get_latest_rows(table, updates)
            )
        return (df.where(table.live_if) if table.live_if else df).selectExpr(
            *table.columns
        )

    def scan(
        self,
        table: Table,
        key_filter: KeySet | None = None,
        folders: Collection[str] | None = None,
    ) -> DataFrame:
        """Like `read`, but include superseded rows and metadata columns, optionally from the given folders only."""
        spark = self.layer.spark
        folders = self.folders_of(table) if folders is None else folders
        columns = {**table.columns, LOAD_NO: "bigint", IS_NEW: "boolean"}.items()
        if not folders:
            return spark.sql(
                f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {col}' for col, dtype in columns)} LIMIT 0"
            )
        reader = spark.read.schema(
            ", ".join(f"{col} {dtype}" for col, dtype in columns)
        )
        paths = [self.layer.folder / folder for folder in folders]
        if table.partitioned_by:
            df = (
                reader.option("basePath", self.layer.folder / table.name)
                .parquet(*paths)
                .drop("load")
            )
        else:
            df = reader.parquet(*paths)
        return key_filter.restrict(df) if key_filter else df

    def record(self) -> None:
        """Append this snapshot to the commit log. Fails if another writer has committed the same load number."""
        entry = {
            "folders": self.folders,
            "progress": self.progress,
            "replaced_at": self.replaced_at,
        }
        self.layer.folder.write_text(
            _log_entry_path(self.load_no), json.dumps(entry, indent=1)
        )


class Load(ExitStack):
    """A transaction on a layer, invisible to readers until `commit`. Tables may be written concurrently."""

    def __init__(self, before: Snapshot):
        super().__init__()
        self.before = before
        self.layer = before.layer
        self.load_no = before.load_no + 1
        self.progress = dict(before.progress)
        self.outbox: str | None = None
        self._folders = dict(before.folders)
        self._replaced_at = dict(before.replaced_at)
        self._focus: dict[str, KeySet] = {}

    @property
    def after(self) -> Snapshot:
        """The snapshot that committing now would produce."""
        return Snapshot(
            self.layer,
            self.load_no,
            dict(self._folders),
            self.progress,
            self._replaced_at,
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for reuse until the load's `with` block exits."""
        return self.enter_context(spooled(df, self.layer.spark, COMPRESSION))

    def focus(self, df: DataFrame, *columns: str, exact: bool = True) -> None:
        """Set key filters, declaring that the load affects only the values of these key columns in `df`.

        If `exact` is false, pruning is best-effort and never shuffles the stored rows.
        """
        self._focus.update(
            {
                column: KeySet(df, column, keep=self.keep, exact=exact)
                for column in columns
            }
        )

    def rewind(self, snapshot: Snapshot, tables: Sequence[Table]) -> bool:
        """Roll `tables` back to `snapshot`, or return False if its files are gone. Call before writing to them."""
        restored = {table.name: snapshot.folders_of(table) for table in tables}
        dropped = (
            path
            for table in tables
            for path in restored[table.name].keys() - self.before.folders_of(table)
        )
        if not all(map(self.layer.folder.exists, dropped)):
            return False
        self.before = replace(self.before, folders={**self.before.folders, **restored})
        self._folders.update(restored)
        return True

    def stored(self, table: Table) -> DataFrame:
        """Read the table as it was before the load. Rows outside the load's key filter may be pruned."""
        return self.before.read(table, self.keys_for(table))

    def merged(self, table: Table) -> DataFrame:
        """Like `stored`, but include the load's uncommitted writes."""
        return self.after.read(table, self.keys_for(table))

    def written(self, table: Table) -> DataFrame:
        """Read back the rows that this load has written to the table."""
        new_folders = (
            self.after.folders_of(table).keys() - self.before.folders_of(table).keys()
        )
        return self.after.scan(table, folders=new_folders)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append inserts and, for a mutable table, updates, as marked by a merge's `action`. Keys may be packed."""
        self.replace(table, df, folders=())

    def append_all(self, changes: Mapping[Table, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.layer.spark,
            [partial(self.append, table, df) for table, df in changes.items()],
        )

    def replace(
        self, table: Table, df: DataFrame, folders: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given folders, with `df`."""
        current = self.after.folders_of(table)
        if folders is None:
            folders = current
            self._replaced_at[table.name] = self.load_no
        retained = {
            folder: size for folder, size in current.items() if folder not in folders
        }
        self._folders[table.name] = retained | self._write(
            table.name, self._laid_out(table, df), table.partitioned_by
        )

    def send(self, messages: DataFrame) -> None:
        """Stage messages in the load's `outbox` for delivery to a topic after the commit."""
        for folder in self._write(
            "_outbox", messages.selectExpr("*", f"'{uuid.uuid4().hex}' AS part")
        ):
            self.outbox = self.layer.folder / folder

    def commit(self, even_if_empty: bool = False) -> Snapshot:
        """Commit all writes atomically. By default, a load with no changes or messages adds no log entry."""
        changed = any(
            folders != self.before.folders.get(name, {})
            for name, folders in self._folders.items()
        )
        if not (changed or self.outbox or even_if_empty):
            return self.before
        self.after.record()
        return self.after

    def keys_for(self, table: Table) -> KeySet | None:
        """Return the load's key filter for the table, or None if none applies or the table was empty before."""
        if not self.before.folders_of(table):
            return None
        return next(
            (self._focus[column] for column in table.key if column in self._focus), None
        )

    def _laid_out(self, table: Table, df: DataFrame) -> DataFrame:
        input_types = dict(df.dtypes)
        packed = [
            col
            for col in table.key
            if input_types.get(col) == "binary" and table.columns[col] == "string"
        ]
        metadata_exprs = {
            LOAD_NO: f"{self.load_no}L",
            IS_NEW: (
                f"{ACTION} IN ('{INSERTED}', '{OPENED}')"
                if ACTION in input_types
                else "true"
            ),
        }
        df = df.selectExpr(
            *(
                col if col in packed else f"CAST({col} AS {dtype}) AS {col}"
                for col, dtype in table.columns.items()
            ),
            *(
                col if col in input_types else f"{expr} AS {col}"
                for col, expr in metadata_exprs.items()
            ),
            *([] if table.partitioned_by else ["'all' AS part"]),
        )
        if table.partitioned_by:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            df = df.hint("rebalance", table.partitioned_by)
        elif table.clustered:
            df = df.repartitionByRange(*table.key)
        # Sorting narrows each page's key range, which enables data skipping in later loads.
        return unpack_keys(df, *packed).sortWithinPartitions(
            table.partitioned_by or "part", *table.key
        )

    def _write(
        self, parent: str, df: DataFrame, partitioned_by: str | None = None
    ) -> dict[str, int]:
        """Write one folder per partition or `part` value (none if `df` is empty) and return their sizes."""
        # Partition discovery requires every level of the path to have the form name=value.
        prefix = "load=" if partitioned_by else ""
        root = self.layer.folder
        attempt_dir = f"{parent}/{prefix}{self.load_no:08d}-{uuid.uuid4().hex}"
        writer = df.write.options(**_PAGE_SETTINGS, compression=COMPRESSION)
        writer.parquet(root / attempt_dir, partitionBy=partitioned_by or "part")
        return {
            f"{attempt_dir}/{part}": root.size(f"{attempt_dir}/{part}")
            for part in root.subfolders(attempt_dir)
        }


def get_latest_rows(table: Table, df: DataFrame) -> DataFrame:
    """Deduplicate scanned rows to the latest version per key. Immutable tables are returned unchanged."""
    return (
        get_latest_records(df, table.key, table.revised_at or LOAD_NO)
        if table.mutable
        else df
    )


def _log_entry_path(load_no: int) -> str:
    return f"_log/{load_no:012d}.json"
